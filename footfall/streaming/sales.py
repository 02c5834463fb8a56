"""Incrementally update daily units and revenue per product from session rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import millis_to_utc_timestamp
from footfall.functions.exact import (
    to_decimal,
    exact_sum,
    micros_to_currency,
    coalesce_zero,
)
from footfall.operators.flatten import ROW_KEY, purchase_lines, session_rows
from footfall.sources.warehouse import Warehouse, collect_distinct_dates
from footfall.streaming.runner import Batch, Ledger, start_stream

INPUT = "web_sessions"
TABLE = "live_product_sales"
LEDGER = Ledger(
    "live_product_sales_ledger", (*ROW_KEY, "hit_index", "entry_index"), "date_id"
)


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("sale_date", "product_id").agg(
        F.sum("lines").alias("lines"),
        coalesce_zero(F.sum("units")).alias("units"),
        coalesce_zero(exact_sum("revenue")).alias("revenue"),
    )


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate purchase lines by product and by the UTC date of the purchase hit itself.

    Revenue is stored as a decimal, so the totals stay exact across any number of batches.
    """
    event_time = millis_to_utc_timestamp(
        col("start_time") * 1000 + coalesce_zero("hit_time")
    )
    lines_df = purchase_lines(session_rows(raw_df), "hit_time").select(
        *LEDGER.key,
        event_time.cast("date").alias("sale_date"),
        "product_id",
        lit(1).alias("lines"),
        col("quantity").alias("units"),
        to_decimal(micros_to_currency("line_micros")).alias("revenue"),
    )
    warehouse.create(TABLE, _aggregate_totals(lines_df).schema, dated_by="sale_date")

    def process_batch(batch: Batch) -> None:
        sale_dates = collect_distinct_dates(batch.rows, "sale_date")
        combined_df = warehouse.read_days(TABLE, sale_dates).unionByName(
            batch.rows.drop(*LEDGER.key)
        )
        warehouse.replace_days(
            TABLE, sale_dates, _aggregate_totals(combined_df), batch.token
        )

    return start_stream(lines_df, warehouse, TABLE, process_batch, every, LEDGER)
