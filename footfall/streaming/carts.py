"""Cart conversion tracking: whether a user buys a product within 24 hours of adding it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import is_in_dates, millis_to_utc_timestamp
from footfall.operators.flatten import product_rows, session_rows
from footfall.operators.merging import semi_join, anti_join, replace_rows
from footfall.operators.sequences import walk
from footfall.operators.skew import detect_hot_keys
from footfall.sources.schemas import ADD_TO_CART, PURCHASE
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse, collect_distinct_dates
from footfall.streaming.runner import Batch, start_stream

INPUT = "web_sessions"
TABLE = "live_cart_followup"
EVENTS_TABLE = "live_cart_events"
CART_KEY = ("user_id", "product_id")
ONE_DAY = timedelta(days=1)


def extract_cart_events(raw_df: DataFrame) -> DataFrame:
    """Return one row per product in each add-to-cart or purchase hit with a non-null hit time."""
    line_items = product_rows(session_rows(raw_df), [ADD_TO_CART, PURCHASE], "hit_time")
    event_time = millis_to_utc_timestamp(col("start_time") * 1000 + col("hit_time"))
    return line_items.filter(col("hit_time").isNotNull()).select(
        "user_id",
        "product_id",
        event_time.alias("moment"),
        (col("action_type") == PURCHASE).alias("is_purchase"),
        event_time.cast("date").alias("day"),
    )


def compute_cart_outcomes(
    events: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Match each distinct add-to-cart event to the first purchase of that product within 24 hours.

    To avoid joining additions to purchases, each user's events are ordered by product and time,
    and each addition looks ahead to the next purchase.
    """
    event_time = col("moment")
    is_purchase = col("is_purchase")
    next_purchase = col("sale")
    sequenced_events = walk(
        events.distinct(),
        "user_id",
        ["product_id", "moment", "is_purchase"],
        detect_hot_keys(events, "user_id"),
        following={"sale": when(is_purchase, struct("product_id", "moment"))},
        scratch=scratch,
    )
    deadline = timestamp_add("HOUR", lit(24), event_time)
    is_converted = (next_purchase["product_id"] == col("product_id")) & (
        next_purchase["moment"] <= deadline
    )
    return sequenced_events.filter(~is_purchase).select(
        "user_id",
        "product_id",
        event_time.alias("added_at"),
        when(is_converted, next_purchase["moment"]).alias("purchased_at"),
        when(is_converted, "purchased").otherwise("not_purchased").alias("status"),
        "day",
    )


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming cart events and recompute outcomes for the affected user-product pairs.

    Only date partitions with new or changed outcomes are written.
    """
    events = extract_cart_events(raw_df)
    warehouse.create(EVENTS_TABLE, events.schema, dated_by="day")
    warehouse.create(
        TABLE,
        compute_cart_outcomes(warehouse.read_days(EVENTS_TABLE, [])).schema,
        dated_by="day",
    )

    def process_batch(batch: Batch) -> None:
        warehouse.append(EVENTS_TABLE, batch.rows, batch.token)
        batch_dates = collect_distinct_dates(batch.rows, "day")
        affected_dates = batch_dates | {day - ONE_DAY for day in batch_dates}
        candidate_events = warehouse.read_days(
            EVENTS_TABLE, affected_dates | {day + ONE_DAY for day in affected_dates}
        )
        matched_events = batch.scratch.keep(
            semi_join(candidate_events, batch.rows, CART_KEY)
        )
        outcomes = compute_cart_outcomes(matched_events, batch.scratch).filter(
            is_in_dates("day", affected_dates)
        )
        updates = batch.scratch.keep(outcomes)
        if not warehouse.is_blank(TABLE):
            existing_outcomes = warehouse.read_days(TABLE, affected_dates)
            updates = batch.scratch.keep(
                anti_join(updates, existing_outcomes, updates.columns)
            )
        keys = updates.select(*CART_KEY, "added_at", "day")
        replace_rows(warehouse, TABLE, "day", keys, updates, batch.token)

    return start_stream(events, warehouse, TABLE, process_batch, every)
