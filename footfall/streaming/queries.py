"""Named streaming queries that process the files in a data directory and return the output table.

Tables and checkpoints are written under ``output_dir``, so a later call with the same directory
reads only new files. If it is omitted, they are written to scratch space. Given a trigger interval
``every``, such as ``"5 minutes"``, a query keeps polling for new files until it is stopped.
"""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import month_label
from footfall.functions.exact import cast_decimals_to_double
from footfall.sources.inputs import stream_input
from footfall.sources.warehouse import Warehouse
from footfall.streaming import carts, pageviews, responses, retention, sales, visits


def _run_stream(
    job: ModuleType,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
    product_fields: list[str] | None = None,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    source_df = stream_input(spark, data_dir, job.INPUT, product_fields)
    job.start(source_df, warehouse, every).awaitTermination()
    return warehouse.read(job.TABLE)


def stream_fact_pageviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append page hits from incoming sessions with exactly-once semantics."""
    return _run_stream(pageviews, spark, data_dir, output_dir, every)


def stream_product_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily units and revenue per product."""
    return cast_decimals_to_double(
        _run_stream(
            sales, spark, data_dir, output_dir, every, ["quantity", "line_micros"]
        )
    )


def stream_monthly_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly active, retained and churned user counts."""
    return _run_stream(retention, spark, data_dir, output_dir, every).select(
        month_label("month").alias("year_month"),
        "active_users",
        "previous_active_users",
        "retained_users",
        "churned_users",
        "churn_rate",
    )


def stream_visitor_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming hits into visits using a 30-minute idle timeout."""
    return _run_stream(visits, spark, data_dir, output_dir, every).drop("end_date")


def stream_cart_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track whether each product added to a cart is purchased within 24 hours."""
    return _run_stream(
        carts, spark, data_dir, output_dir, every, product_fields=[]
    ).drop("day")


def stream_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest catalogue responses into their snapshots and count them by outcome."""
    return _run_stream(responses, spark, data_dir, output_dir, every)
