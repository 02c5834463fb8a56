"""Retention and churn metrics by month, cohort, channel and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from footfall.functions.dates import month_label, month_of, months_apart
from footfall.functions.exact import to_decimal, exact_sum, safe_divide
from footfall.operators.activity import aggregate_visitor_months, fill_period_gaps
from footfall.operators.flatten import VISIT_ORDER, filter_date_range, deduplicate_rows
from footfall.operators.ranking import compute_medians
from footfall.reports import churn
from footfall.sources.scratch import materialize

ROLLING_WINDOWS = {"daily_users": 1, "users_7d": 7, "users_30d": 30}


def _latest_month(rows: DataFrame) -> Column:
    return rows.agg(month_of(F.max("date_id"))).scalar()


def user_month_activity(rows: DataFrame) -> DataFrame:
    """Classify each visitor's active months as new, retained or returning.

    An inactive month directly after an active one is marked as churned.
    """
    month = col("month")
    next_month = add_months("month", 1)
    user_window = Window.partitionBy("user_id").orderBy("month")
    prev_active = lag(month).over(user_window)
    next_active = lead(month).over(user_window)
    user_months = (
        rows.groupBy("user_id", month_of("date_id").alias("month"))
        .agg(count_distinct("visit_id").alias("sessions"))
        .withColumns(
            {
                "status": when(prev_active.isNull(), "new")
                .when(prev_active == add_months(month, -1), "retained")
                .otherwise("returning"),
                "lapses": ~next_active.eqNullSafe(next_month),
            }
        )
    )
    active_record = struct("month", "status", "sessions")
    churn_record = when(
        col("lapses") & (month < _latest_month(rows)),
        struct(
            next_month.alias("month"),
            lit("churned").alias("status"),
            lit(0).cast("long").alias("sessions"),
        ),
    )
    statuses = user_months.select(
        "user_id", array(active_record, churn_record).alias("entries")
    )
    return (
        statuses.select("user_id", inline("entries"))
        .filter(month.isNotNull())
        .select(
            "user_id", month_label("month").alias("year_month"), "status", "sessions"
        )
    )


def _fill_missing_cohort_ages(
    cohort_stats: DataFrame, cohort_keys: list[str], metric: str, rows: DataFrame
) -> DataFrame:
    """Fill in each cohort's months with no activity, up to the latest month in ``rows``."""
    with_latest_month = cohort_stats.withColumn("latest", _latest_month(rows))
    filled = fill_period_gaps(
        with_latest_month, cohort_keys, "age", months_apart("cohort", "latest"), metric
    )
    return filled.withColumnRenamed("age", "months_since")


def cohort_retention(rows: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate, starting from its acquisition month."""
    cohort_month = array_min("months")
    cohort_stats = (
        aggregate_visitor_months(rows)
        .groupBy(
            cohort_month.alias("cohort"),
            months_apart(cohort_month, "month").alias("age"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return _fill_missing_cohort_ages(
        cohort_stats, ["cohort"], "active_users", rows
    ).select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_users",
        safe_divide("active_users", "cohort_size").alias("retention_rate"),
    )


def cohort_revenue(rows: DataFrame) -> DataFrame:
    """Compute cumulative revenue per acquired visitor, by first-session month and medium."""
    first_session = F.min(struct("date_id", "start_time", "visit_id", "medium"))
    user_cohorts = rows.groupBy("user_id").agg(
        month_of(first_session["date_id"]).alias("cohort"),
        first_session["medium"].alias("medium"),
    )
    user_revenue = (
        deduplicate_rows(rows.filter(col("revenue_micros").isNotNull()), "revenue")
        .groupBy("user_id", month_of("date_id").alias("month"))
        .agg(to_decimal(exact_sum("revenue")).alias("revenue"))
        .groupBy("user_id")
        .agg(
            collect_list(struct("month", "revenue", lit(0).alias("joins"))).alias(
                "spent"
            )
        )
    )
    acquisition = array(
        struct(
            col("cohort").alias("month"),
            to_decimal(lit(0)).alias("revenue"),
            lit(1).alias("joins"),
        )
    )
    cohort_keys = ["cohort", "medium"]
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age")
    cohort_stats = (
        user_cohorts.join(user_revenue, "user_id", "left")
        .select(
            *cohort_keys, inline(coalesce(concat(acquisition, "spent"), acquisition))
        )
        .groupBy(*cohort_keys, months_apart("cohort", "month").alias("age"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("joins").alias("joins"))
        .withColumn("cohort_size", F.sum("joins").over(cumulative_window))
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
    )
    return _fill_missing_cohort_ages(cohort_stats, cohort_keys, "revenue", rows).select(
        month_label("cohort").alias("cohort_month"),
        "medium",
        "months_since",
        "cohort_size",
        col("revenue").cast("double"),
        col("cumulative_revenue").cast("double"),
        safe_divide("cumulative_revenue", "cohort_size").alias("revenue_per_user"),
    )


def churn_by_channel(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute monthly churn by source, medium and device.

    Visitors are segmented by their last session in the previous month.
    """
    recent_rows = filter_date_range(rows, since=churn.window_start(as_of))
    channel_cols = ("source", "medium", "device_category")
    next_month = add_months("month", 1)
    next_active = lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    user_count = count("*")
    retained_count = count_if("returns")
    return (
        recent_rows.groupBy("user_id", month_of("date_id").alias("month"))
        .agg(F.max(struct(*VISIT_ORDER, *channel_cols)).alias("last"))
        .select(
            "last.*",
            next_month.alias("current"),
            (next_active == next_month).alias("returns"),
        )
        .groupBy("current", *channel_cols)
        .agg(
            user_count.alias("previous_active_users"),
            retained_count.alias("retained_users"),
            (user_count - retained_count).alias("churned_users"),
            safe_divide(user_count - retained_count, user_count).alias("churn_rate"),
        )
        .join(
            recent_rows.select(month_of("date_id").alias("current")).distinct(),
            "current",
            "semi",
        )
        .select(month_label("current").alias("current_month"), "*")
        .drop("current")
    )


def rolling_active_users(rows: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users for every date in the data's range.

    A visit counts from its date until the window expires or the user is next active, whichever
    comes first. Users can therefore be pre-aggregated by date and gap to their next active date,
    and only that small table, bounded by the date range, is exploded across the windows.
    """
    max_window_days = max(ROLLING_WINDOWS.values())
    next_active = lead("date_id").over(Window.partitionBy("user_id").orderBy("date_id"))
    gap_counts = (
        rows.select("user_id", "date_id")
        .distinct()
        .withColumn(
            "gap", least(datediff(next_active, "date_id"), lit(max_window_days))
        )
        .groupBy(col("date_id").alias("day"), "gap")
        .agg(count("*").alias("users"))
    )
    exploded = gap_counts.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
    active_counts = exploded.groupBy(date_add("day", "age").alias("date_id")).agg(
        *(
            F.sum(when(col("age") < days, col("users"))).alias(name)
            for name, days in ROLLING_WINDOWS.items()
        )
    )
    date_range = rows.agg(sequence(F.min("date_id"), F.max("date_id")).alias("days"))
    return (
        date_range.select(explode("days").alias("date_id"))
        .join(active_counts, "date_id", "left")
        .fillna(0)
        .withColumn("stickiness", safe_divide("daily_users", "users_30d"))
    )


def repeat_purchases(rows: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate and days to next purchase by purchase number.

    A buyer's purchases on the same day count as one.
    """
    user_window = Window.partitionBy("user_id").orderBy("date_id")
    purchase_intervals = materialize(
        rows.filter(col("transactions") > 0)
        .select("user_id", "date_id")
        .distinct()
        .select(
            row_number().over(user_window).cast("long").alias("purchase_number"),
            datediff(lead("date_id").over(user_window), "date_id").alias("days"),
        )
    )
    totals = purchase_intervals.groupBy("purchase_number").agg(
        count("*").alias("buyers"),
        count("days").alias("repeat_buyers"),
        safe_divide(count("days"), count("*")).alias("repeat_rate"),
        avg("days").alias("avg_days_to_next"),
    )
    medians = compute_medians(purchase_intervals, "purchase_number", "days")
    return totals.join(
        medians.withColumnRenamed("median", "median_days_to_next"),
        "purchase_number",
        "left",
    )
