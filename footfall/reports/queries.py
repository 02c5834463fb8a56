"""Named queries that run a report, or one of its stages, on a data directory.

A report reads the star schema tables under ``output_dir``, first building any that are missing.
Without ``output_dir`` it builds them in scratch space, with facts limited to its lookback window.
A stage derives its tables on the fly. ``as_of=None`` means today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.reports import churn, customers, traffic
from footfall.sources.inputs import CLOSING_DATE
from footfall.sources.warehouse import Warehouse
from footfall.star.schema import DerivedStar, StarSource, store_missing, store_star


def _prepare_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: list[str],
    since: date,
) -> StarSource:
    source = DerivedStar.of_folder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if output_dir:
        return store_missing(source, warehouse, tables)
    return store_star(source, warehouse, tables, facts_since=since)


def churn_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Report 13 months of churn, retention and growth."""
    tables = ["fact_sessions", "dim_user", "dim_traffic_source"]
    star = _prepare_star(spark, data_dir, output_dir, tables, churn.window_start(as_of))
    return churn.churn_report(star, as_of)


def customer_purchase_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Report the monthly spending of the past year's top five customers."""
    tables = ["fact_transactions", "dim_user"]
    star = _prepare_star(
        spark, data_dir, output_dir, tables, customers.window_start(as_of)
    )
    return customers.customer_purchase_report(star, as_of)


def traffic_source_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Report six months of conversion rates for traffic sources that meet the session threshold."""
    tables = ["fact_sessions", "dim_traffic_source"]
    star = _prepare_star(
        spark, data_dir, output_dir, tables, traffic.window_start(as_of)
    )
    return traffic.traffic_source_report(star, as_of)


def monthly_active_users(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List the active users in each of the past 13 months."""
    return churn.monthly_active_users(DerivedStar.of_folder(spark, data_dir), as_of)


def active_user_counts(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Count the active users in each of the past 13 months."""
    return churn.active_user_counts(DerivedStar.of_folder(spark, data_dir), as_of)


def user_retention(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Count retained and churned users between consecutive months."""
    return churn.user_retention(DerivedStar.of_folder(spark, data_dir), as_of)


def monthly_channel_sessions(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Count sessions by month, source, medium, device and country."""
    return churn.monthly_channel_sessions(DerivedStar.of_folder(spark, data_dir), as_of)


def monthly_channel_leaders(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Find each month's top source and device category by session count."""
    return churn.monthly_channel_leaders(DerivedStar.of_folder(spark, data_dir), as_of)


def top_customers(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Find the past year's top five customers by revenue."""
    return customers.top_customers(DerivedStar.of_folder(spark, data_dir), as_of)


def customer_spending_patterns(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Classify every customer's monthly spending over the past year."""
    return customers.customer_spending_patterns(
        DerivedStar.of_folder(spark, data_dir), as_of
    )


def conversion_trends(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Compute six months of conversion rates for every traffic source id."""
    return traffic.conversion_trends(DerivedStar.of_folder(spark, data_dir), as_of)
