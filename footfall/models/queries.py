"""Named queries that train a model on a data directory and return its predictions.

The default cut-off dates hold out the end of the export, so predictions can be evaluated on it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    anomalies,
    categories,
    churn,
    clusters,
    conversion,
    demand,
    recommendations,
    value,
)
from footfall.sources.inputs import CLOSING_DATE, read_input, read_session_rows
from footfall.star.schema import DerivedStar


def churn_prediction(
    spark: SparkSession, data_dir: str, month: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict which of a month's visitors will churn in the following month."""
    return churn.churn_prediction(read_session_rows(spark, data_dir), month)


def session_conversion_model(
    spark: SparkSession, data_dir: str, since: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict at the start of each session whether it will end in a purchase."""
    return conversion.predict_session_conversion(
        read_session_rows(spark, data_dir), since
    )


def customer_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 18)
) -> DataFrame:
    """Predict the revenue of recently active visitors in the next 90 days."""
    return value.predict_customer_value(read_session_rows(spark, data_dir), cutoff)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2025, 4, 1)
) -> DataFrame:
    """Forecast a month's units for every recently sold product."""
    return demand.forecast_demand(read_session_rows(spark, data_dir, "quantity"), month)


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 3, 1)
) -> DataFrame:
    """Recommend ten unseen products to each visitor."""
    rows = read_session_rows(spark, data_dir, "product_category")
    return recommendations.recommend_products(rows, before)


def visitor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score visitors so that bots and shared terminals can be excluded from the reports."""
    return anomalies.compute_anomaly_scores(read_session_rows(spark, data_dir))


def catalog_category_model(
    spark: SparkSession, data_dir: str, new_since: date = date(2024, 7, 1)
) -> DataFrame:
    """Suggest a category for new and uncategorised catalogue products."""
    snapshots = read_input(spark, data_dir, "catalog_snapshots")
    return categories.suggest_categories(snapshots, new_since)
