"""Named queries that build a star table from a data directory or audit the star schema.

Tables are written under ``output_dir``, or to scratch space if none is given, and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.inputs import read_session_rows
from footfall.sources.warehouse import Warehouse
from footfall.star import audit, dimensions, facts
from footfall.star.schema import TABLES, DerivedStar, store_missing, store_star


def _store_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    return store_star(DerivedStar.of_folder(spark, data_dir), warehouse, [name]).read(
        name
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension."""
    return _store_and_read(spark, data_dir, output_dir, "dim_date")


def dim_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user dimension, with each user's devices and locations."""
    return _store_and_read(spark, data_dir, output_dir, "dim_user")


def dim_traffic_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the traffic source dimension."""
    return _store_and_read(spark, data_dir, output_dir, "dim_traffic_source")


def dim_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the page dimension."""
    return _store_and_read(spark, data_dir, output_dir, "dim_page")


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    return _store_and_read(spark, data_dir, output_dir, "dim_product")


def fact_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session fact table."""
    return _store_and_read(spark, data_dir, output_dir, "fact_sessions")


def fact_pageviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pageview fact table."""
    return _store_and_read(spark, data_dir, output_dir, "fact_pageviews")


def fact_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product-level shopping fact table."""
    return _store_and_read(spark, data_dir, output_dir, "fact_transactions")


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order-level fact table, which counts each order's revenue once."""
    rows = read_session_rows(spark, data_dir, "quantity")
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("fact_orders", facts.fact_orders(rows), dated_by="date_id")
    return warehouse.read("fact_orders")


def dim_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 user dimension with its validity ranges."""
    rows = read_session_rows(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("dim_user_history", dimensions.dim_user_history(rows))
    return warehouse.read("dim_user_history")


def star_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and duplicate keys per star table, using stored tables if ``output_dir`` is set."""
    star = DerivedStar.of_folder(spark, data_dir)
    if output_dir:
        star = store_missing(star, Warehouse(spark, output_dir), TABLES)
    return audit.audit_keys(star)


def session_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the session rows whose totals do not match their hits."""
    return audit.reconcile_totals(read_session_rows(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue across orders, sessions, line items and reports."""
    rows = read_session_rows(spark, data_dir, "quantity", "line_micros")
    return audit.reconcile_revenue(rows)
