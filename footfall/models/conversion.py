"""Predict at the start of a session whether it will end in a purchase."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, sqrt

from footfall.functions.exact import coalesce_zero
from footfall.models.learning import damped, fit_logistic_regression
from footfall.operators.flatten import deduplicate_rows
from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.sources.scratch import materialize

VISITOR_DAY_KEY = ("user_id", "date_id")
CATEGORICAL_FEATURES = ("medium", "device_category", "browser", "country")
# Cap on the visit number: higher values add no signal, and shared terminals would be outliers.
REGULAR_VISITS = 10
# Pseudo-count of non-converting sessions that shrinks a visitor's conversion rate towards zero.
PRIOR_SESSIONS = 4


def _build_visitor_history(rows: DataFrame) -> DataFrame:
    """Count sessions and orders on strictly earlier days, for each visitor and active day."""
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_day = deduplicate_rows(rows, "converted").groupBy(*VISITOR_DAY_KEY)
    return by_day.agg(
        coalesce_zero(F.sum(count("*")).over(history_window)).alias("earlier_sessions"),
        coalesce_zero(F.sum(count_if("converted")).over(history_window)).alias(
            "earlier_orders"
        ),
    )


def predict_session_conversion(rows: DataFrame, since: date) -> DataFrame:
    """Return the conversion probability and actual outcome of each session row from ``since`` on.

    Trains on earlier rows. To avoid leakage, a row's own totals and hits are never its features.
    """
    deduplicated = deduplicate_rows(
        rows, "session_id", "visit_number", "converted", *CATEGORICAL_FEATURES
    )
    is_hot_user = detect_hot_keys(rows, "user_id")
    sessions = materialize(
        salted_join(
            deduplicated,
            _build_visitor_history(rows),
            VISITOR_DAY_KEY,
            "visit_id",
            is_hot_user,
        )
    )
    earlier_sessions = col("earlier_sessions")
    earlier_orders = col("earlier_orders")
    features = [
        coalesce_zero("visit_number") > 1,
        damped(least(coalesce_zero("visit_number"), lit(REGULAR_VISITS))),
        damped(earlier_sessions),
        earlier_orders > 0,
        sqrt(earlier_orders / (earlier_sessions + PRIOR_SESSIONS)),
    ]
    is_training = col("date_id") < since
    predict = fit_logistic_regression(
        sessions.filter(is_training), col("converted"), features, CATEGORICAL_FEATURES
    )
    scored = predict(sessions.filter(~is_training), "conversion_probability")
    return scored.select("session_id", "date_id", "conversion_probability", "converted")
