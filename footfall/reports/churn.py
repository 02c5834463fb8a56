"""Monthly churn and retention of active users, with the top channels for each month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    lag,
    struct,
    when,
)

from footfall.functions.dates import (
    month_label,
    month_of,
    months_before,
    resolve_as_of_date,
)
from footfall.operators.activity import (
    compute_monthly_retention,
    aggregate_visitor_months,
)
from footfall.operators.skew import detect_hot_keys_by_column, salted_join
from footfall.sources.scratch import materialize
from footfall.star.schema import StarSource

WINDOW_MONTHS = 13
SMOOTHING_MONTHS = 3


def window_start(as_of: date | None) -> date:
    """Return the inclusive start date of the lookback window."""
    return months_before(resolve_as_of_date(as_of), WINDOW_MONTHS)


def _read_recent_sessions(star: StarSource, as_of: date | None) -> DataFrame:
    return star.read("fact_sessions", window_start(as_of))


def monthly_active_users(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Return one row per user for each month in which they had a session."""
    user_months = aggregate_visitor_months(_read_recent_sessions(star, as_of))
    return user_months.select(month_label("month").alias("year_month"), "user_id")


def active_user_counts(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Count active users per month."""
    by_month = monthly_active_users(star, as_of).groupBy("year_month")
    return by_month.agg(count("*").alias("active_users"))


def user_retention(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Count retained and churned users for each pair of consecutive months with sessions."""
    retention = compute_monthly_retention(_read_recent_sessions(star, as_of))
    return retention.filter(col("previous_active_users") > 0).select(
        month_label("month").alias("current_month"),
        month_label(add_months("month", -1)).alias("previous_month"),
        "previous_active_users",
        col("active_users").alias("current_active_users"),
        "retained_users",
        "churned_users",
        "churn_rate",
    )


def monthly_channel_sessions(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Count distinct sessions per month, source, medium, device category and country.

    A session counts under every device and country its user ever had and every source that shares
    its traffic source id. Both dimensions are first deduplicated on the required columns, and
    sessions are pre-aggregated per user before the join fans out by device and country.
    """
    sessions = _read_recent_sessions(star, as_of).withColumn(
        "month", month_of("date_id")
    )
    profiles = (
        star.read("dim_user").select("user_id", "device_category", "country").distinct()
    )
    # Materialize the channels so Spark knows their size when deciding whether to broadcast them.
    channels = materialize(
        star.read("dim_traffic_source")
        .select("traffic_source_id", "source", "medium")
        .distinct()
    )
    is_hot_source, is_hot_user = detect_hot_keys_by_column(
        sessions, "traffic_source_id", "user_id"
    )
    by_user = (
        salted_join(
            sessions, channels, ["traffic_source_id"], "session_id", is_hot_source
        )
        .groupBy("month", "user_id", "source", "medium")
        .agg(count_distinct("session_id").alias("sessions"))
    )
    group_columns = ("source", "medium", "device_category", "country")
    return (
        salted_join(by_user, profiles, ["user_id"], "source", is_hot_user)
        .groupBy("month", *group_columns)
        .agg(F.sum("sessions").alias("sessions"))
        .select(month_label("month").alias("year_month"), *group_columns, "sessions")
    )


def monthly_channel_leaders(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Return each month's top source and device category by session count.

    Ties are broken by the smallest value.
    """
    totals = (
        monthly_channel_sessions(star, as_of)
        .unpivot(
            ["year_month", "sessions"], ["source", "device_category"], "facet", "value"
        )
        .groupBy("year_month", "facet", "value")
        .agg(F.sum("sessions").alias("sessions"))
    )
    sort_key = struct(-col("sessions"), "value")
    facet_by_alias = {
        "top_traffic_source": "source",
        "top_device_category": "device_category",
    }
    return totals.groupBy("year_month").agg(
        *(
            F.min(when(col("facet") == facet, sort_key))["value"].alias(alias)
            for alias, facet in facet_by_alias.items()
        )
    )


def churn_report(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Report monthly churn, retention and growth, with the trend and the top source and device."""
    as_of = resolve_as_of_date(as_of)
    previous = col("previous_active_users")
    current = col("current_active_users")
    # The input has only one row per month, so an unpartitioned window is safe.
    month_window = Window.orderBy("current_month")
    churn_delta = col("churn_rate") - lag("churn_rate").over(month_window)
    metrics = user_retention(star, as_of).withColumns(
        {
            "retention_rate": col("retained_users") / previous,
            "new_users": current - col("retained_users"),
            "growth_rate": (current - previous) / previous,
            "churn_trend": when(churn_delta > 0, "Increasing Churn")
            .when(churn_delta < 0, "Decreasing Churn")
            .otherwise("Stable Churn"),
            "rolling_avg_churn_rate": avg("churn_rate").over(
                month_window.rowsBetween(1 - SMOOTHING_MONTHS, Window.currentRow)
            ),
        }
    )
    leaders = monthly_channel_leaders(star, as_of).withColumnRenamed(
        "year_month", "current_month"
    )
    return metrics.join(leaders, "current_month", "left").orderBy("current_month")
