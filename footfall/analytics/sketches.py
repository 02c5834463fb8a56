"""Approximate metrics from compact sketches that can be stored and merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    trunc,
    xxhash64,
)

from footfall.functions.dates import month_label, month_of
from footfall.functions.exact import safe_divide
from footfall.operators.flatten import filter_date_range, page_hits
from footfall.reports import churn, engagement
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse
from footfall.star.schema import StarSource

DAILY_SKETCHES = "daily_visitor_sketches"
MONTHLY_SKETCHES = "monthly_visitor_sketches"

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
# A proportion estimated from a sample of this size has a standard error below 0.004.
VISITOR_SAMPLE_SIZE = 16_384

PERCENTILES = (33, 50, 67, 90, 99)

# A page is frequent if it has at least 1% of monthly views. With MAX_TRACKED_PAGES counters the
# count error is under 0.05% of views, so a 0.9% threshold has no false negatives.
MIN_VIEW_SHARE = 0.009
MAX_TRACKED_PAGES = 10_000


def store_daily_sketches(session_rows: DataFrame, warehouse: Warehouse) -> None:
    """Store one HyperLogLog sketch of visitors per day."""
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION).alias("visitors")
    warehouse.replace(DAILY_SKETCHES, session_rows.groupBy("date_id").agg(sketch))


def active_users(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct visitors per day, month, quarter and overall from the stored sketches."""
    day = col("date_id")
    period_starts = {
        "day": day,
        "month": month_of(day),
        "quarter": trunc(day, "quarter"),
        "all": None,
    }
    periods = [
        struct(lit(grain).alias("grain"), lit(start).cast("date").alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        warehouse.read(DAILY_SKETCHES)
        .select("*", inline(array(*periods)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("active_users"),
        )
        .drop("start")
    )


def store_monthly_sketches(session_rows: DataFrame, warehouse: Warehouse) -> None:
    """Store each month's estimated visitor count, visitor sample and retained sample members.

    Each month is hash-sampled at its own rate, and the next month's rows are joined to that sample,
    so a small month loses no accuracy when followed by a much larger one. Only the samples, about
    ``VISITOR_SAMPLE_SIZE`` visitors per month, are shuffled or broadcast.
    """
    month = month_of("date_id").alias("month")
    visitor = xxhash64("user_id").alias("visitor")
    visits = session_rows.select(month, visitor)
    estimate = hll_sketch_estimate(hll_sketch_agg("visitor", HLL_PRECISION))
    normalized_hash = col("visitor") / 2.0**64 + 0.5
    with Scratch(warehouse.spark) as scratch:
        visitor_counts = scratch.keep(
            visits.groupBy("month").agg(estimate.alias("visitors"))
        )
        sampled_visits = visits.join(broadcast(visitor_counts), "month").filter(
            normalized_hash * col("visitors") <= VISITOR_SAMPLE_SIZE
        )
        sample = scratch.keep(sampled_visits.distinct())
        next_month_visits = visits.withColumn("month", add_months("month", -1))
        return_visits = next_month_visits.join(broadcast(sample), ["month", "visitor"])
        combined = sample.unionByName(
            return_visits.withColumn("again", col("visitor")), True
        )
        summaries = combined.groupBy("month", "visitors").agg(
            collect_set("visitor").alias("sample"),
            collect_set("again").alias("returned"),
        )
        warehouse.replace(MONTHLY_SKETCHES, summaries)


def churn_rate(
    session_rows: DataFrame, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Store the monthly sketches and use them to estimate month-over-month churn."""
    store_monthly_sketches(
        filter_date_range(session_rows, since=churn.window_start(as_of)), warehouse
    )
    monthly_sketches = warehouse.read(MONTHLY_SKETCHES)
    previous_months = monthly_sketches.select(
        add_months("month", 1).alias("month"),
        month_label("month").alias("previous_month"),
        col("visitors").alias("previous_active_users"),
        (1 - safe_divide(size("returned"), size("sample"))).alias("churn_rate"),
    )
    return monthly_sketches.join(previous_months, "month").select(
        month_label("month").alias("current_month"),
        "previous_month",
        "previous_active_users",
        col("visitors").alias("current_active_users"),
        "churn_rate",
    )


def engagement_cutoffs(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Estimate percentiles of the three engagement measures in one pass, without sorting."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("users"),
            percentile_approx(col(name).cast("double"), quantiles).alias("cutoffs"),
        )
        for name in engagement.MEASURES
    ]
    return (
        engagement.user_engagement(star, as_of)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(PERCENTILES))).alias("index", "percentile"))
        .select(
            "metric", "percentile", "users", get("cutoffs", "index").alias("cutoff")
        )
    )


def frequent_pages(session_rows: DataFrame) -> DataFrame:
    """Find pages with about 1% or more of monthly views, without shuffling the long tail."""
    views = page_hits(session_rows, "page_path").filter(col("page_path").isNotNull())
    max_tracked = lit(MAX_TRACKED_PAGES)
    top_k = lit(int(1 / MIN_VIEW_SHARE) + 1)
    daily_sketches = views.groupBy("date_id").agg(
        count("*").alias("views"),
        call_function("approx_top_k_accumulate", col("page_path"), max_tracked).alias(
            "sketch"
        ),
    )
    monthly_sketches = daily_sketches.groupBy(
        month_label("date_id").alias("year_month")
    ).agg(
        F.sum("views").alias("month_pageviews"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_pages = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    estimates = monthly_sketches.select(
        "year_month",
        top_pages.alias("page_id", "estimated_pageviews"),
        "month_pageviews",
    )
    return estimates.filter(
        col("estimated_pageviews") >= col("month_pageviews") * MIN_VIEW_SHARE
    )
