"""Incrementally update monthly active, retained and churned user counts from session rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import month_of, months_before
from footfall.operators.activity import with_churn
from footfall.operators.flatten import session_rows
from footfall.sources.warehouse import Warehouse, collect_distinct_dates
from footfall.streaming.runner import Batch, Ledger, start_stream

INPUT = "web_sessions"
TABLE = "live_monthly_retention"
MEMBERS_LEDGER = Ledger("live_visitor_months", ("user_id", "month"), "month")


def _compute_count_deltas(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the increments to each month's counts from new (user, month) pairs.

    A user counts as retained once both of two adjacent months are seen, in either arrival order.
    """
    history_df = existing_df.join(new_df.select("user_id"), "user_id", "left_semi")
    user_months_df = history_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    users_df = user_months_df.groupBy("user_id").agg(
        collect_set("month").alias("months"),
        collect_set(when(col("is_new"), col("month"))).alias("new_months"),
    )
    month = col("month")
    previous_month = add_months("month", -1)
    pair_is_new = arrays_overlap("new_months", array(month, previous_month))
    return users_df.withColumn("month", explode("months")).select(
        "month",
        array_contains("new_months", month).cast("long").alias("active_users"),
        (array_contains("months", previous_month) & pair_is_new)
        .cast("long")
        .alias("retained_users"),
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("active_users", "retained_users"))
    return with_churn(df.groupBy("month").agg(*agg_exprs))


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each new (user, month) pair to the stored counts.

    A late-arriving row updates both its own month and the next. Previously seen pairs are used
    only for lookups and are never counted twice.
    """
    user_months_df = session_rows(raw_df).select(
        "user_id", month_of("date_id").alias("month")
    )
    empty_df = warehouse.spark.createDataFrame([], user_months_df.schema)
    warehouse.create(
        TABLE, _aggregate_totals(_compute_count_deltas(empty_df, empty_df)).schema
    )

    def process_batch(batch: Batch) -> None:
        months = collect_distinct_dates(batch.rows, "month")
        adjacent_months = {
            months_before(month, offset) for month in months for offset in (-1, 1)
        }
        deltas_df = _compute_count_deltas(
            batch.rows, warehouse.read_days(MEMBERS_LEDGER.table, adjacent_months)
        )
        combined_df = (
            warehouse.read(TABLE).select(*deltas_df.columns).unionByName(deltas_df)
        )
        warehouse.replace(TABLE, _aggregate_totals(combined_df), token=batch.token)

    return start_stream(
        user_months_df, warehouse, TABLE, process_batch, every, MEMBERS_LEDGER
    )
