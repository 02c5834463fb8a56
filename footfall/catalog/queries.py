"""Named queries over the catalogue inputs in a data directory.

Snapshots and tables are written to ``output_dir``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import history, ingest, matching, snapshots
from footfall.sources.inputs import read_input, read_session_rows
from footfall.sources.warehouse import Warehouse


def catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest fetched responses into timestamped snapshots and read the products back."""
    warehouse = Warehouse(spark, output_dir)
    ingest.ingest_responses(read_input(spark, data_dir, "catalog_fetches"), warehouse)
    return snapshots.read_fetched_products(warehouse.root)


def catalog_ndjson_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored snapshot lines as newline-delimited JSON and read them back."""
    root = Warehouse(spark, output_dir).root
    snapshots.export_products(read_input(spark, data_dir, "catalog_snapshots"), root)
    return snapshots.read_exported_products(root)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert snapshots into the products table and return each product's current state."""
    warehouse = Warehouse(spark, output_dir)
    history.merge_products(read_input(spark, data_dir, "catalog_snapshots"), warehouse)
    return history.read_current_products(warehouse)


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's price periods."""
    return history.price_history(read_input(spark, data_dir, "catalog_snapshots"))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products added, removed or changed in each snapshot."""
    return history.snapshot_diff(read_input(spark, data_dir, "catalog_snapshots"))


def catalog_sales_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the latest catalogue to web sales by product name."""
    fields = ("product_name", "quantity", "line_micros")
    session_rows = read_session_rows(spark, data_dir, *fields)
    return matching.match_catalog_to_sales(
        read_input(spark, data_dir, "catalog_snapshots"), session_rows
    )


def list_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid each month with the catalogue prices at the time of sale."""
    session_rows = read_session_rows(
        spark, data_dir, "product_name", "quantity", "price_micros"
    )
    return matching.price_realisation(
        read_input(spark, data_dir, "catalog_snapshots"), session_rows
    )
