"""Named queries that run a load job on a data directory and return its output.

Tables are written to ``output_dir``, or to scratch storage if it is not set. Incremental jobs first
build their table from the session export if it does not yet exist in ``output_dir``.
"""

from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.counting import count_table_rows
from footfall.plans import incremental
from footfall.plans.refresh import refresh_warehouse, update_warehouse
from footfall.plans.shard_load import add_loaded_sessions, load_shards
from footfall.session import run_concurrently
from footfall.sources.inputs import CLOSING_DATE, read_input
from footfall.sources.warehouse import Warehouse
from footfall.star import audit
from footfall.star.schema import (
    DIMENSIONS,
    TABLES,
    DerivedStar,
    store_missing,
    store_star,
)


def _upsert_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    store_missing(DerivedStar.of_folder(spark, data_dir), warehouse, [name])
    incremental.merge_facts(
        warehouse, read_input(spark, data_dir, "session_updates"), [name]
    )
    return warehouse.read(name)


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace all eight star schema tables and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    store_star(DerivedStar.of_folder(spark, data_dir), warehouse)
    return count_table_rows(warehouse.register_views(TABLES), "table_name")


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Write the catalogue snapshots, star schema and five reports, and return their row counts."""
    return refresh_warehouse(data_dir, Warehouse(spark, output_dir), as_of)


def warehouse_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Merge re-exported sessions, refresh the reports and return the star schema row counts."""
    warehouse = Warehouse(spark, output_dir)
    store_missing(DerivedStar.of_folder(spark, data_dir), warehouse, TABLES)
    update_warehouse(read_input(spark, data_dir, "session_updates"), warehouse, as_of)
    return count_table_rows(
        {name: warehouse.read(name) for name in TABLES}, "table_name"
    )


def session_shard_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed session lines by date, quarantine invalid ones and return each line's status."""
    lines = read_input(spark, data_dir, "session_lines")
    return load_shards(lines, Warehouse(spark, output_dir))


def shard_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed session lines into the star schema and report growth relative to the export."""
    baseline_star = DerivedStar.of_folder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store_missing(baseline_star, warehouse, TABLES),
        lambda: load_shards(read_input(spark, data_dir, "session_lines"), warehouse),
    )
    add_loaded_sessions(warehouse)
    return audit.compute_table_growth(baseline_star, warehouse)


def star_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish star schema views, load session updates and profile the views in a new SparkSession."""
    warehouse = Warehouse(spark, output_dir)
    database = database or f"star_{crc32(warehouse.root.address().encode()):08x}"
    warehouse.export_views(database)
    store_missing(DerivedStar.of_folder(spark, data_dir), warehouse, TABLES)
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("web_sessions", "session_updates")
    )
    store_star(
        DerivedStar.of_sessions(incremental.apply_session_updates(*inputs)), warehouse
    )
    return audit.profile_published_columns(spark.newSession(), database)


def fact_sessions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-exported sessions into the session fact table."""
    return _upsert_and_read(spark, data_dir, output_dir, "fact_sessions")


def fact_pageviews_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-exported sessions into the pageview fact table."""
    return _upsert_and_read(spark, data_dir, output_dir, "fact_pageviews")


def fact_transactions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-exported sessions into the product-level transaction fact table."""
    return _upsert_and_read(spark, data_dir, output_dir, "fact_transactions")


def dimensions_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new rows from re-exported sessions into the five dimensions and count the inserts."""
    warehouse = Warehouse(spark, output_dir)
    store_missing(DerivedStar.of_folder(spark, data_dir), warehouse, DIMENSIONS)

    def count_dimension_rows(count_col: str) -> DataFrame:
        return count_table_rows(
            {name: warehouse.read(name) for name in DIMENSIONS}, "table_name", count_col
        )

    # Reads are pinned to the current table version, so later writes do not affect these counts.
    counts_before = count_dimension_rows("rows_before")
    incremental.extend_dimensions(
        warehouse, read_input(spark, data_dir, "session_updates")
    )
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    counts = counts_before.join(count_dimension_rows("rows_after"), "table_name")
    return counts.select("table_name", "rows_before", rows_added, "rows_after")


def monthly_traffic_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly traffic summary from re-exported sessions."""
    warehouse = Warehouse(spark, output_dir)
    store_missing(DerivedStar.of_folder(spark, data_dir), warehouse, ["fact_sessions"])
    if not warehouse.exists(incremental.MONTHLY_TRAFFIC):
        incremental.store_monthly_traffic(warehouse)
    updates = read_input(spark, data_dir, "session_updates")
    incremental.merge_facts(warehouse, updates, ["fact_sessions"])
    incremental.refresh_monthly_traffic(warehouse, updates)
    return incremental.read_monthly_traffic(warehouse)
