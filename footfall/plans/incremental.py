"""Incremental updates of the star schema tables from re-exported sessions."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from footfall.functions.dates import days_of_month, month_label, month_of
from footfall.functions.exact import cast_decimals_to_double
from footfall.operators.flatten import VERSION_ORDER, session_rows
from footfall.operators.merging import insert_missing, semi_join, replace_rows
from footfall.operators.ranking import latest_per_key
from footfall.operators.sifting import split_by_key_bitmap
from footfall.reports.traffic import monthly_traffic
from footfall.session import run_concurrently
from footfall.sources.scratch import Scratch, materialize
from footfall.sources.warehouse import BUILD, Warehouse, collect_distinct_dates
from footfall.star.schema import DIMENSIONS, FACTS

# Columns that identify the source session row in every fact table.
FACT_KEY = ["session_id", "user_id", "date_id"]
EXPORT_KEY = ["fullVisitorId", "visitId", "date"]

MONTHLY_TRAFFIC = "monthly_traffic"


def _merge_fact(
    warehouse: Warehouse, name: str, latest: DataFrame, scratch: Scratch
) -> None:
    # The version log is scoped to one build of one table; a rebuild starts with an empty log.
    log_table = f"_applied_versions/{name}-{warehouse.mark(name, BUILD)}"
    # The log is small and narrow, so partition it by month.
    warehouse.create(
        log_table, latest.select(*FACT_KEY, "month", "version").schema, dated_by="month"
    )
    accepted = unlogged = latest
    if not warehouse.is_blank(log_table):
        log_entries = warehouse.read_days(
            log_table, collect_distinct_dates(latest, "month")
        )
        max_version = F.max("version").alias("logged")
        logged_versions = (
            semi_join(log_entries, latest, FACT_KEY).groupBy(*FACT_KEY).agg(max_version)
        )
        joined = latest.join(logged_versions, FACT_KEY, "left")
        accepted = scratch.keep(joined.filter("logged IS NULL OR version >= logged"))
        unlogged = accepted.filter("NOT version <=> logged")
    warehouse.append(log_table, unlogged)
    replace_rows(
        warehouse,
        name,
        "date_id",
        accepted.select(*FACT_KEY),
        FACTS[name].build(accepted),
    )


def merge_facts(
    warehouse: Warehouse, updates: DataFrame, table_names: Iterable[str] = FACTS
) -> None:
    """Upsert the latest version of each re-exported session row, replacing its existing facts.

    Each table logs versions before applying them and skips any older than the logged version. The
    merge is therefore idempotent and independent of batching and arrival order, and rerunning it
    completes an interrupted merge. Date partitions without updates are not touched.
    """
    latest = latest_per_key(session_rows(updates), FACT_KEY, VERSION_ORDER)
    latest = latest.withColumns(
        {"version": struct(*VERSION_ORDER), "month": month_of("date_id")}
    )
    with Scratch(warehouse.spark) as scratch:
        merge_table = partial(
            _merge_fact, warehouse, latest=scratch.keep(latest), scratch=scratch
        )
        run_concurrently(
            warehouse.spark, *(partial(merge_table, name) for name in table_names)
        )


def apply_session_updates(raw_sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw export with the latest version of each re-exported row upserted.

    Only rows that may have an update are shuffled, and only once, however often the result is read.
    """
    latest = materialize(
        latest_per_key(updates, EXPORT_KEY, VERSION_ORDER).drop(*VERSION_ORDER)
    )
    candidates, unmatched = split_by_key_bitmap(raw_sessions, latest, *EXPORT_KEY)
    retained = materialize(candidates.join(latest, EXPORT_KEY, "left_anti"))
    return retained.unionByName(unmatched).unionByName(latest)


def extend_dimensions(warehouse: Warehouse, updates: DataFrame) -> None:
    """Insert the new dimension rows found in ``updates`` into each dimension table."""
    sessions = session_rows(updates)

    def extend_dimension(name: str) -> None:
        dimension_rows = DIMENSIONS[name].build(sessions)
        insert_missing(warehouse, name, dimension_rows, dimension_rows.columns)

    run_concurrently(
        warehouse.spark, *(partial(extend_dimension, name) for name in DIMENSIONS)
    )


def store_monthly_traffic(warehouse: Warehouse) -> None:
    """Aggregate all session facts by month and traffic ID, and overwrite the summary table."""
    warehouse.replace(
        MONTHLY_TRAFFIC, monthly_traffic(warehouse.read("fact_sessions")), "month"
    )


def refresh_monthly_traffic(warehouse: Warehouse, updates: DataFrame) -> None:
    """Recompute the summary for the months affected by ``updates``, which must already be merged.

    Distinct counts are not additive, so the affected months are recomputed in full.
    """
    months = collect_distinct_dates(session_rows(updates), month_of("date_id"))
    days = [day for month in months for day in days_of_month(month)]
    summary = monthly_traffic(warehouse.read_days("fact_sessions", days))
    warehouse.replace_days(MONTHLY_TRAFFIC, months, summary)


def read_monthly_traffic(warehouse: Warehouse) -> DataFrame:
    """Read the monthly traffic summary, with months as labels and revenue cast to double."""
    summary = cast_decimals_to_double(warehouse.read(MONTHLY_TRAFFIC))
    return summary.select(month_label("month").alias("year_month"), "*").drop("month")
