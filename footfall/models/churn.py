"""Monthly visitor churn prediction."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    lag,
    last_day,
    lead,
    row_number,
)

from footfall.functions.dates import month_of
from footfall.models.learning import (
    damped,
    fit_logistic_regression,
    aggregate_visitor_days,
)
from footfall.sources.scratch import materialize

_COUNT_FEATURES = (
    "sessions",
    "active_days",
    "pageviews",
    "visit_number",
    "earlier_months",
    "earlier_sessions",
    "orders_so_far",
)


def _build_monthly_features(df: DataFrame) -> DataFrame:
    """Build features as of month end, plus the churn label, for each visitor and active month."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    by_user_month = aggregate_visitor_days(df).groupBy(
        "user_id", month_of("date_id").alias("month")
    )
    return by_user_month.agg(
        *(F.sum(name).alias(name) for name in ("sessions", "pageviews", "orders")),
        count("*").alias("active_days"),
        F.max("visit_number").alias("visit_number"),
        datediff(last_day(F.max("date_id")), F.max("date_id")).alias("idle_days"),
    ).withColumns(
        {
            "earlier_months": row_number().over(user_window) - 1,
            "earlier_sessions": F.sum("sessions").over(user_window) - col("sessions"),
            "orders_so_far": F.sum("orders").over(user_window),
            "retained": lag("month")
            .over(user_window)
            .eqNullSafe(add_months("month", -1)),
            "churned": ~lead("month")
            .over(user_window)
            .eqNullSafe(add_months("month", 1)),
        }
    )


def churn_prediction(df: DataFrame, month: date) -> DataFrame:
    """Return the next-month churn probability and actual outcome for each visitor active in ``month``.

    The model is trained on earlier months, whose labels were all known by the end of ``month``.
    """
    month = month.replace(day=1)
    history = materialize(_build_monthly_features(df).filter(col("month") <= month))
    features = [*map(damped, _COUNT_FEATURES), col("idle_days") / 30, col("retained")]
    predict = fit_logistic_regression(
        history.filter(col("month") < month), col("churned"), features
    )
    predictions = predict(history.filter(col("month") == month), "churn_probability")
    return predictions.select("user_id", "churn_probability", "churned")
