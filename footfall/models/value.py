"""Predict future revenue for each recently active visitor."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, greatest, lit, when

from footfall.functions.exact import coalesce_zero, safe_divide
from footfall.models.learning import (
    damped,
    fit_logistic_regression,
    aggregate_visitor_days,
)
from footfall.sources.scratch import materialize

# A period covers its end date and the preceding 90 days, as in the engagement report.
PERIOD_DAYS = 91
TRAINING_PERIODS = 3


def _build_period_features(rows: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build features and next-period revenue for the recently active visitors at each cut-off."""
    age_days = datediff("cutoff", "date_id")
    in_history = age_days >= 0
    in_last_period = age_days.between(0, PERIOD_DAYS - 1)
    in_next_period = age_days.between(-PERIOD_DAYS, -1)

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(name))))

    return (
        aggregate_visitor_days(rows)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .filter(in_history | in_next_period)
        .groupBy("user_id", "cutoff")
        .agg(
            *(
                sum_if(name, in_last_period).alias(name)
                for name in ("sessions", "pageviews", "orders")
            ),
            sum_if("sessions", in_history).alias("all_sessions"),
            sum_if("orders", in_history).alias("all_orders"),
            F.max(when(in_history, col("visit_number"))).alias("visit_number"),
            F.min(when(in_history, age_days)).alias("idle_days"),
            sum_if("revenue", in_next_period).cast("double").alias("actual_revenue"),
        )
        .filter(col("sessions") > 0)
    )


def predict_customer_value(rows: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual revenue in the period after ``cutoff`` for recent visitors.

    The prediction is the purchase probability times the visitor's recent order count (at least
    one) times an order value calibrated to match total revenue in the training periods.
    """
    cutoffs = [
        cutoff - timedelta(PERIOD_DAYS * offset)
        for offset in range(TRAINING_PERIODS + 1)
    ]
    period_features = materialize(_build_period_features(rows, cutoffs))
    training = period_features.filter(col("cutoff") < cutoff)

    count_cols = (
        "sessions",
        "pageviews",
        "orders",
        "all_sessions",
        "all_orders",
        "visit_number",
    )
    features = [
        *map(damped, count_cols),
        damped("idle_days"),
        col("idle_days") / PERIOD_DAYS,
    ]
    predict = fit_logistic_regression(training, col("actual_revenue") > 0, features)

    expected_orders = col("buys") * greatest("orders", lit(1))
    revenue_per_order = safe_divide(F.sum("actual_revenue"), F.sum(expected_orders))
    order_value = max(
        predict(training, "buys").agg(coalesce_zero(revenue_per_order)).first()[0], 0.0
    )
    return predict(period_features.filter(col("cutoff") == cutoff), "buys").select(
        "user_id",
        (expected_orders * order_value).alias("predicted_revenue"),
        "actual_revenue",
    )
