"""End-to-end warehouse jobs: a full refresh from raw inputs, or an incremental update."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from footfall.catalog.ingest import ingest_responses
from footfall.catalog.snapshots import read_snapshot_lines
from footfall.functions.dates import resolve_as_of_date
from footfall.operators.counting import count_table_rows
from footfall.plans.incremental import extend_dimensions, merge_facts
from footfall.reports.churn import churn_report
from footfall.reports.customers import customer_purchase_report
from footfall.reports.engagement import engagement_report
from footfall.reports.products import product_performance_report
from footfall.reports.traffic import traffic_source_report
from footfall.session import run_concurrently
from footfall.sources.inputs import input_fingerprint, read_input
from footfall.sources.warehouse import Warehouse
from footfall.star.schema import TABLES, DerivedStar, store_star

REPORTS = {
    "churn_report": churn_report,
    "customer_purchase_report": customer_purchase_report,
    "product_performance_report": product_performance_report,
    "traffic_source_report": traffic_source_report,
    "engagement_report": engagement_report,
}


def store_reports(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Build and write the five reports from the stored star schema, using the same as-of date.

    Skips any report already written for this date and the current star schema table versions.
    """
    as_of = resolve_as_of_date(as_of)
    idempotency_token = f"{as_of} on {[warehouse.version(name) for name in TABLES]}"

    def store_report(name: str) -> None:
        if not warehouse.has_applied(name, idempotency_token):
            warehouse.replace(
                name, REPORTS[name](warehouse, as_of), token=idempotency_token
            )

    run_concurrently(
        warehouse.spark, *(partial(store_report, name) for name in REPORTS)
    )


def refresh_warehouse(
    data_dir: str, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Build every output from the raw inputs and return the stored row count of each.

    Star schema tables record a fingerprint of their input files. A rerun after an interruption
    therefore builds only what is missing, and new input triggers a rebuild of dependent outputs.
    """
    spark = warehouse.spark

    def store_star_and_reports() -> None:
        fingerprint = input_fingerprint(spark, data_dir, "web_sessions")
        store_star(DerivedStar.of_folder(spark, data_dir), warehouse, token=fingerprint)
        store_reports(warehouse, as_of)

    responses = read_input(spark, data_dir, "catalog_fetches")
    run_concurrently(
        spark, store_star_and_reports, partial(ingest_responses, responses, warehouse)
    )

    outputs = {name: warehouse.read(name) for name in (*TABLES, *REPORTS)}
    return count_table_rows(
        {"catalog_ingest": read_snapshot_lines(warehouse.root), **outputs},
        "output_name",
    )


def update_warehouse(
    updates: DataFrame, warehouse: Warehouse, as_of: date | None = None
) -> None:
    """Merge re-exported sessions into all star schema tables, then refresh the reports.

    Dimensions are loaded before facts to preserve referential integrity for readers. A later full
    refresh rebuilds from the session export and discards any updates not included in it.
    """
    extend_dimensions(warehouse, updates)
    merge_facts(warehouse, updates)
    store_reports(warehouse, as_of)
