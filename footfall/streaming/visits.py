"""Sessionize streaming hits into visits that end after 30 minutes of inactivity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import millis_to_utc_timestamp
from footfall.operators.flatten import ROW_KEY, hit_list, session_rows
from footfall.operators.merging import replace_rows
from footfall.sources.schemas import PAGE_HIT, PURCHASE
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse, collect_distinct_dates
from footfall.streaming.runner import Batch, Ledger, start_stream

INPUT = "web_sessions"
TABLE = "live_visits"
LEDGER = Ledger("live_visits_ledger", ROW_KEY, "date_id")
IDLE_TIMEOUT_MINUTES = 30
COUNT_COLUMNS = ("hits", "pageviews", "purchase_hits")


def _idle_timeout() -> Column:
    return make_dt_interval(mins=lit(IDLE_TIMEOUT_MINUTES))


def _build_visit_fragments(sessions_df: DataFrame) -> DataFrame:
    """Pre-aggregate hits per user into 30-minute tumbling windows.

    Hits in the same window always belong to the same visit. The time range bounds the number of
    windows per user, so even the most active user causes little skew downstream.
    """
    event_time_ms = col("start_time") * 1000 + col("hit_time")
    time_bucket = floor(event_time_ms / (IDLE_TIMEOUT_MINUTES * 60_000))
    return (
        sessions_df.select("user_id", "start_time", inline("hits"))
        .filter(col("hit_time").isNotNull())
        .groupBy("user_id", time_bucket.alias("slot"))
        .agg(
            millis_to_utc_timestamp(F.min(event_time_ms)).alias("started_at"),
            millis_to_utc_timestamp(F.max(event_time_ms)).alias("ended_at"),
            count("*").alias("hits"),
            count_if(col("hit_type") == PAGE_HIT).alias("pageviews"),
            count_if(col("action_type") == PURCHASE).alias("purchase_hits"),
        )
        .drop("slot")
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge each user's fragments that overlap or fall within the idle timeout of each other."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments_df.withColumn(
            "opens", col("started_at") > max_previous_end + _idle_timeout()
        )
        .withColumn("visit", count_if("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
        .withColumn("end_date", col("ended_at").cast("date"))
        .drop("visit")
    )


def _explode_days(first: str, last: str) -> Column:
    return explode(sequence(col(first).cast("date"), col(last).cast("date")))


def _find_affected_visits(
    warehouse: Warehouse, fragments_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return stored visits within the idle timeout of a new fragment, joining on user and day."""
    if warehouse.is_blank(TABLE):
        return warehouse.read(TABLE)
    ranges_df = fragments_df.select(
        col("user_id").alias("visitor"),
        (col("started_at") - _idle_timeout()).alias("reach_from"),
        (col("ended_at") + _idle_timeout()).alias("reach_to"),
    )
    ranges_by_day_df = scratch.keep(
        ranges_df.withColumn("reach_day", _explode_days("reach_from", "reach_to"))
    )
    existing_df = warehouse.read(
        TABLE,
        since=min(
            collect_distinct_dates(ranges_by_day_df, "reach_day"), default=date.max
        ),
    )
    overlaps = expr("ended_at >= reach_from AND started_at <= reach_to")
    join_condition = expr("user_id = visitor AND day = reach_day") & overlaps
    visits_by_day_df = existing_df.withColumn(
        "day", _explode_days("started_at", "ended_at")
    )
    return scratch.keep(
        visits_by_day_df.join(ranges_by_day_df, join_condition, "left_semi")
        .drop("day")
        .distinct()
    )


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each batch's hits into the stored visits; a late-arriving row may merge two visits.

    Visits are partitioned by end date, so on-time rows only touch the latest partitions.
    """
    hits = hit_list("hit_time", "hit_type", "action_type").alias("hits")
    sessions_df = session_rows(raw_df).select(*ROW_KEY, "start_time", hits)
    empty_df = warehouse.spark.createDataFrame([], sessions_df.schema)
    warehouse.create(
        TABLE,
        _merge_fragments(_build_visit_fragments(empty_df)).schema,
        dated_by="end_date",
    )

    def process_batch(batch: Batch) -> None:
        fragments_df = batch.scratch.keep(_build_visit_fragments(batch.rows))
        affected_df = _find_affected_visits(warehouse, fragments_df, batch.scratch)
        visits_df = batch.scratch.keep(
            _merge_fragments(affected_df.drop("end_date").unionByName(fragments_df))
        )
        keys_df = affected_df.unionByName(visits_df).select(
            "user_id", "started_at", "end_date"
        )
        replace_rows(warehouse, TABLE, "end_date", keys_df, visits_df, batch.token)

    return start_stream(sessions_df, warehouse, TABLE, process_batch, every, LEDGER)
