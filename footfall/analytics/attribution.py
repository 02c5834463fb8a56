"""Attribution of conversions to marketing channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from footfall.functions.exact import (
    cast_decimals_to_double,
    to_decimal,
    coalesce_zero,
    safe_divide,
)
from footfall.operators.chains import solve_markov_chain
from footfall.operators.flatten import ROW_KEY, VISIT_ORDER, deduplicate_rows
from footfall.operators.sequences import walk
from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.sources.scratch import materialize

LOOKBACK_SECONDS = 30 * 24 * 3600
DIRECT_SOURCE = "(direct)"
ATTRIBUTION_METRICS = (
    "first_touch_revenue",
    "last_non_direct_revenue",
    "linear_revenue",
    "linear_conversions",
)

# Event types in a visitor's timeline: touches, and the start and end of each lookback window.
_OPENING, _TOUCH, _CLOSING = -1, 0, 1
# A window's start sorts before all touches in the same second; its end, right after the conversion.
_TIMELINE_ORDER = ("at", "is_open", "visit_id", "date_id", "kind")
# Shares are added at window start and subtracted at window end; decimals make them cancel exactly.
_SHARE_TYPE = "decimal(36,16)"


def _build_timeline(events: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add timeline sort columns to touch and window boundary events based on their ``kind``."""
    is_open = col("kind") != _OPENING
    event_time = col("start_time") - when(is_open, 0).otherwise(lookback_seconds)
    return events.withColumns({"at": event_time, "is_open": is_open})


def _summarize_conversions(
    touches: DataFrame, lookback_seconds: int, hot_keys: Column | None
) -> DataFrame:
    """Return each conversion's revenue, touch count, and first and last non-direct channels."""
    event_types = when(col("converted"), lit([_OPENING, _TOUCH])).otherwise(
        lit([_TOUCH])
    )
    is_touch = col("kind") == _TOUCH
    channel = struct("source", "medium")
    non_direct_touch = when(
        is_touch & ~col("source").eqNullSafe(DIRECT_SOURCE),
        struct("start_time", channel.alias("channel")),
    )
    timeline = walk(
        _build_timeline(
            touches.withColumn("kind", explode(event_types)), lookback_seconds
        ),
        "user_id",
        _TIMELINE_ORDER,
        hot_keys,
        totals={"position": is_touch.cast("int")},
        previous={"earlier_referral": non_direct_touch},
        following={"next_channel": when(is_touch, channel)},
    )
    last_non_direct = coalesce(non_direct_touch, "earlier_referral")
    in_window = last_non_direct["start_time"] >= col("start_time") - lookback_seconds
    closing_channel = when(in_window, last_non_direct["channel"]).otherwise(channel)
    by_conversion = timeline.filter("converted").groupBy(*ROW_KEY, "start_time")
    return by_conversion.agg(
        coalesce_zero(F.max("revenue")).alias("worth"),
        (F.max("position") - F.min("position")).alias("touches"),
        F.max(when(~is_touch, col("next_channel"))).alias("first"),
        F.max(when(is_touch, closing_channel)).alias("closing"),
    )


def _allocate_linear_credit(
    touches: DataFrame,
    conversions: DataFrame,
    lookback_seconds: int,
    hot_keys: Column | None,
) -> DataFrame:
    """Return touches within any lookback window, with linear credit summed over those windows."""
    share_delta = when(col("kind") == _OPENING, 1).otherwise(-1) / col("touches")
    boundaries = conversions.select(
        "*", explode(lit([_OPENING, _CLOSING])).alias("kind")
    )
    events = touches.withColumn("kind", lit(_TOUCH)).unionByName(
        boundaries, allowMissingColumns=True
    )
    timeline = walk(
        _build_timeline(events, lookback_seconds),
        "user_id",
        _TIMELINE_ORDER,
        hot_keys,
        totals={
            "linear_revenue": (share_delta * col("worth")).cast(_SHARE_TYPE),
            "linear_conversions": share_delta.cast(_SHARE_TYPE),
        },
    )
    return timeline.filter((col("kind") == _TOUCH) & (col("linear_conversions") > 0))


def channel_attribution(
    rows: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute first-touch, last non-direct and linear revenue attribution per source and medium.

    Avoids joining conversions to their touches, which would be quadratic for very active visitors.
    One pass over each buyer's timeline summarizes the lookback windows, and a second keeps a
    running total of the shares from all open windows.
    """
    hot_keys = detect_hot_keys(rows, "user_id")
    buyers = materialize(
        rows.filter(col("transactions") > 0).select("user_id").distinct()
    )
    visits = deduplicate_rows(
        rows, "start_time", "converted", "revenue", "source", "medium"
    )
    touches = materialize(
        salted_join(visits, buyers, ["user_id"], "visit_id", hot_keys)
    )
    conversions = materialize(
        _summarize_conversions(touches, lookback_seconds, hot_keys)
    )

    credits = _allocate_linear_credit(touches, conversions, lookback_seconds, hot_keys)
    for channel_col, metric in (
        ("first", "first_touch_revenue"),
        ("closing", "last_non_direct_revenue"),
    ):
        single_touch_credits = conversions.select(
            f"{channel_col}.*", to_decimal("worth").alias(metric)
        )
        credits = credits.unionByName(single_touch_credits, allowMissingColumns=True)
    totals = (
        coalesce_zero(F.sum(metric)).alias(metric) for metric in ATTRIBUTION_METRICS
    )
    return cast_decimals_to_double(credits.groupBy("source", "medium").agg(*totals))


def markov_attribution(rows: DataFrame) -> DataFrame:
    """Attribute conversions to each medium by its removal effect (the share lost without it).

    Journeys end at a conversion and form a first-order Markov chain over the media. Removing a
    medium loses exactly the journeys that reach it and then convert, so the chain is solved only
    once: ``touches / visits`` journeys reach a medium and convert with probability ``success``.
    """
    touches = deduplicate_rows(rows, "start_time", "medium", "converted")
    journeys = walk(
        touches,
        "user_id",
        VISIT_ORDER,
        detect_hot_keys(rows, "user_id"),
        previous={"before": struct("medium", "converted")},
    )
    prev_state = when(~col("before.converted"), _medium_to_state(col("before.medium")))
    transition_counts = materialize(
        journeys.groupBy(prev_state.alias("state"), "medium").agg(
            count("*").alias("steps"), count_if("converted").alias("conversions")
        )
    )
    states = materialize(
        transition_counts.groupBy("medium")
        .agg(F.sum("steps").alias("touches"), F.sum("conversions").alias("conversions"))
        .withColumns(
            {
                "state": _medium_to_state(col("medium")),
                "wins": safe_divide("conversions", "touches"),
            }
        )
    )
    transition_probs = transition_counts.join(
        states.select("state", "touches"), "state"
    ).select(
        "state",
        _medium_to_state(col("medium")).alias("next"),
        safe_divide("steps", "touches").alias("chance"),
    )
    removal_losses = states.join(
        solve_markov_chain(states, transition_probs), "state"
    ).withColumn("lost", col("touches") / col("visits") * col("success"))
    total_conversions = states.agg(F.sum("conversions")).scalar()
    total_lost = removal_losses.agg(F.sum("lost")).scalar()
    return removal_losses.select(
        "medium",
        "touches",
        safe_divide("lost", total_conversions).alias("removal_effect"),
        (total_conversions * safe_divide("lost", total_lost)).alias(
            "attributed_conversions"
        ),
    )


def _medium_to_state(medium: Column) -> Column:
    """Map a medium to a non-null state name, so that a null medium gets its own state."""
    return coalesce(concat(lit("medium "), medium), lit("unknown"))
