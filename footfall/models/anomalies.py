"""Anomaly scoring for visitors who do not behave like an individual shopper."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from footfall.functions.exact import coalesce_zero
from footfall.models.learning import damped
from footfall.operators.flatten import deduplicate_rows
from footfall.sources.scratch import materialize
from footfall.star.dimensions import dim_user

SIGNALS = (
    "sessions",
    "peak_daily_sessions",
    "peak_session_hits",
    "hits_per_minute",
    "profiles",
)
# Each log signal is scaled by its median-to-p99 range, with a minimum of log(2), i.e. a doubling.
BASELINE_QUANTILES = [0.5, 0.99]
MIN_SCALE = math.log(2)
ANOMALY_THRESHOLD = 1.75


def _build_visitor_features(df: DataFrame) -> DataFrame:
    sessions = deduplicate_rows(df, "total_hits", "time_on_site")
    daily_stats = sessions.groupBy("user_id", "date_id").agg(
        count("*").alias("sessions"),
        F.max("total_hits").alias("peak_hits"),
        F.sum("total_hits").alias("hits"),
        F.sum(greatest("time_on_site", lit(60))).alias("seconds"),
    )
    visitors = daily_stats.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.max("sessions").alias("peak_daily_sessions"),
        coalesce_zero(F.max("peak_hits")).alias("peak_session_hits"),
        (60 * coalesce_zero(F.sum("hits")) / F.sum("seconds")).alias("hits_per_minute"),
    )
    profile_counts = dim_user(df).groupBy("user_id").agg(count("*").alias("profiles"))
    return visitors.join(profile_counts, "user_id")


def compute_anomaly_scores(
    df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each visitor's anomaly score, anomaly flag, top signal and raw signal values.

    Session and device profile counts detect shared terminals; hit counts and rates detect bots.
    Purchase volume is not a signal, as that would exclude the best customers. Each signal is
    log-transformed and scaled so that the median is 0 and the 99th percentile is 1; both are robust
    to outliers. The score is the visitor's highest scaled signal.
    """
    visitors = materialize(_build_visitor_features(df))
    quantiles = visitors.agg(
        *(percentile_approx(damped(name), BASELINE_QUANTILES) for name in SIGNALS)
    )
    signal_scores = []
    for name, baseline in zip(SIGNALS, quantiles.first()):
        median, p99 = baseline or (0.0, 0.0)
        scaled = (damped(name) - median) / max(p99 - median, MIN_SCALE)
        signal_scores.append(struct(scaled.alias("score"), lit(name).alias("signal")))

    score = greatest("strongest.score", lit(0.0))
    return visitors.withColumn("strongest", greatest(*signal_scores)).select(
        "user_id",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomalous"),
        when(score > 0, col("strongest.signal")).alias("main_signal"),
        *SIGNALS,
    )
