"""Anomaly detection for daily traffic spikes and drops per medium."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    unix_date,
    when,
)

from footfall.operators.activity import fill_period_gaps
from footfall.operators.flatten import deduplicate_rows

BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# An alert must meet both thresholds: the factor of change and the number of standard deviations.
MIN_FACTOR = 2
MIN_DEVIATIONS = 5


def traffic_alerts(rows: DataFrame) -> DataFrame:
    """Flag days whose session count is far from the same-weekday median of the preceding weeks.

    A spike in one-time visitors distorts the next month's churn, and a missing tracking tag looks
    like a failing channel. Days without sessions are zero-filled so full outages are detected too.
    """
    epoch_day = unix_date("date_id")
    counts = (
        deduplicate_rows(rows, "medium")
        .groupBy("medium", epoch_day.alias("day"))
        .agg(count("*").alias("sessions"))
    )
    daily_sessions = fill_period_gaps(
        counts, ["medium"], "day", rows.agg(F.max(epoch_day)).scalar(), "sessions"
    )

    baseline_window = (
        Window.partitionBy("medium", pmod("day", lit(7)))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    sessions = col("sessions")
    expected = col("expected_sessions")
    baseline = when(
        count("*").over(baseline_window) >= MIN_BASELINE_WEEKS,
        percentile(sessions, 0.5).over(baseline_window),
    )
    z_score = (sessions - expected) / sqrt(expected + 1)
    return (
        daily_sessions.withColumn("expected_sessions", baseline)
        .filter(F.abs(z_score) >= MIN_DEVIATIONS)
        .filter(greatest(sessions, expected) >= MIN_FACTOR * least(sessions, expected))
        .select(
            date_from_unix_date("day").alias("date_id"),
            "medium",
            when(z_score > 0, "spike").otherwise("drop").alias("alert"),
            "sessions",
            "expected_sessions",
            z_score.alias("deviations"),
        )
    )
