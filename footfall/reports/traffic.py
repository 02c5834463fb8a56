"""Conversion rates by traffic source and their month-over-month changes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lit, struct

from footfall.functions.dates import (
    month_label,
    month_of,
    months_before,
    resolve_as_of_date,
)
from footfall.functions.exact import (
    Fraction,
    to_decimal,
    exact_sum,
    percent_change,
    safe_divide,
)
from footfall.operators.skew import get_salt_count, salted_join
from footfall.reports.trends import TrendScale
from footfall.star.schema import StarSource

WINDOW_MONTHS = 6
MIN_SESSIONS = 100
CONVERSION_SCALE = TrendScale(5, 15, "Moderate Improvement", "Strong Improvement")

# Cap the salt count because every monthly row is replicated once per salt.
MAX_DIMENSION_SALTS = 32


def window_start(as_of: date | None) -> date:
    """Return the inclusive start date of the lookback window."""
    return months_before(resolve_as_of_date(as_of), WINDOW_MONTHS)


def monthly_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate distinct sessions, conversions and exact revenue by month and traffic source id.

    Takes ``fact_sessions`` rows. Grouping by session first distributes a skewed source across all
    tasks and yields both distinct counts from one shuffle.
    """
    return (
        sessions.groupBy(
            month_of("date_id").alias("month"), "traffic_source_id", "session_id"
        )
        .agg(
            bool_or(col("transactions") > 0).alias("converted"),
            exact_sum("transaction_revenue").alias("revenue"),
        )
        .groupBy("month", "traffic_source_id")
        .agg(
            count("*").alias("sessions"),
            count_if("converted").alias("converting_sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _get_monthly_traffic_with_previous(
    star: StarSource, as_of: date | None
) -> DataFrame:
    """Return recent monthly traffic with the counts from each source id's previous active month."""
    sessions = star.read("fact_sessions", window_start(as_of))
    source_window = Window.partitionBy("traffic_source_id").orderBy("month")
    previous = lag(struct("sessions", "converting_sessions")).over(source_window)
    return monthly_traffic(sessions).withColumns(
        {"year_month": month_label("month"), "previous": previous}
    )


def _rate_changes() -> tuple[Fraction, Fraction]:
    """Return the conversion rate change in percentage points and as a relative percentage."""
    current = to_decimal("converting_sessions") * col("previous.sessions")
    previous = to_decimal("previous.converting_sessions") * col("sessions")
    common_denominator = to_decimal("sessions") * col("previous.sessions")
    point_change = Fraction((current - previous) * 100, common_denominator)
    return point_change, percent_change(current, previous)


def conversion_trends(star: StarSource, as_of: date | None = None) -> DataFrame:
    """Return six months of unrounded conversion rates and changes for every traffic source id.

    No minimum session threshold is applied.
    """
    rate = safe_divide("converting_sessions", "sessions")
    previous_rate = safe_divide("previous.converting_sessions", "previous.sessions")
    _, relative_change = _rate_changes()
    return _get_monthly_traffic_with_previous(star, as_of).select(
        "year_month",
        "traffic_source_id",
        "sessions",
        "converting_sessions",
        col("revenue").cast("double"),
        rate.alias("conversion_rate"),
        safe_divide("revenue", "sessions").alias("revenue_per_session"),
        previous_rate.alias("prev_month_conversion_rate"),
        (rate - previous_rate).alias("conversion_rate_change"),
        relative_change.value().alias("conversion_rate_pct_change"),
    )


def traffic_source_report(
    star: StarSource, as_of: date | None = None, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Report six months of conversion rates and revenue by traffic source, highest rate first.

    A month below ``min_sessions`` is filtered out but still serves as the next month's baseline.
    A month appears once per matching ``dim_traffic_source`` row. A search engine has a row for
    each keyword, so that join is salted to mitigate skew.
    """
    eligible = _get_monthly_traffic_with_previous(star, as_of).filter(
        col("sessions") >= min_sessions
    )
    sources = star.read("dim_traffic_source")
    num_salts = min(get_salt_count(sources), MAX_DIMENSION_SALTS)
    joined = salted_join(
        sources, eligible, ["traffic_source_id"], "keyword", lit(True), num_salts
    )

    rate_pct = Fraction(to_decimal("converting_sessions") * 100, to_decimal("sessions"))
    point_change, relative_change = _rate_changes()
    ordered = joined.orderBy(
        rate_pct.value().desc(),
        "source",
        "medium",
        "year_month",
        "traffic_source_id",
        "keyword",
    )
    return ordered.select(
        "year_month",
        "source",
        "medium",
        "campaign",
        "sessions",
        "converting_sessions",
        rate_pct.rounded().alias("conversion_rate_pct"),
        Fraction(col("revenue"), to_decimal("sessions"))
        .rounded()
        .alias("revenue_per_session"),
        point_change.rounded().alias("conversion_rate_pct_point_change"),
        relative_change.rounded().alias("conversion_rate_pct_change"),
        CONVERSION_SCALE.label(relative_change).alias("conversion_trend"),
    )
