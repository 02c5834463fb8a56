"""Named analytics queries over a data directory. ``as_of=None`` means today."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import (
    alerts,
    attribution,
    families,
    funnel,
    merchandising,
    navigation,
    pages,
    retention,
    routes,
    sketches,
    survival,
)
from footfall.sources.inputs import CLOSING_DATE, read_session_rows
from footfall.sources.warehouse import Warehouse
from footfall.star.schema import DerivedStar

_SALES_FIELDS = ("product_category", "quantity", "line_micros")


def user_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visitor's monthly status as new, retained, returning or churned."""
    return retention.user_month_activity(read_session_rows(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each acquisition cohort."""
    return retention.cohort_retention(read_session_rows(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per visitor by acquisition month and medium."""
    return retention.cohort_revenue(read_session_rows(spark, data_dir))


def churn_by_channel(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Compute monthly churn by source, medium and device."""
    return retention.churn_by_channel(read_session_rows(spark, data_dir), as_of)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 30-day active users for each date."""
    return retention.rolling_active_users(read_session_rows(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first purchase by acquisition medium."""
    return survival.time_to_first_purchase(read_session_rows(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate and days to next purchase by purchase number."""
    return retention.repeat_purchases(read_session_rows(spark, data_dir))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily sessions per medium."""
    return alerts.traffic_alerts(read_session_rows(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to channels using first-touch, last non-direct and linear models."""
    return attribution.channel_attribution(read_session_rows(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to each medium by its Markov chain removal effect."""
    return attribution.markov_attribution(read_session_rows(spark, data_dir))


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's impressions, clicks, views, cart additions and purchases."""
    return merchandising.product_exposure(read_session_rows(spark, data_dir))


def product_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's units and revenue before and after refunds."""
    fields = ("quantity", "price_micros", "line_micros")
    return merchandising.product_refunds(read_session_rows(spark, data_dir, *fields))


def product_abc_classes(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of the past year's revenue."""
    rows = read_session_rows(spark, data_dir, "line_micros")
    return merchandising.abc_classes(rows, as_of)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that are transitively linked by shared product names."""
    return families.product_families(read_session_rows(spark, data_dir, "product_name"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the purchase funnel."""
    return funnel.purchase_funnel(read_session_rows(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment metrics per product."""
    rows = read_session_rows(spark, data_dir, "quantity", "price_micros")
    return funnel.cart_abandonment(rows)


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landing pages by bounces, conversions and revenue."""
    return pages.landing_page_performance(read_session_rows(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's views, visitors, exits and time on page."""
    return pages.page_engagement(read_session_rows(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, exits and conversions per site search term."""
    return pages.site_search_terms(read_session_rows(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive pages."""
    return navigation.page_transitions(read_session_rows(spark, data_dir))


def navigation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent navigation paths across site sections, with their conversion rates."""
    return routes.navigation_patterns(read_session_rows(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the navigation graph."""
    return navigation.page_importance(read_session_rows(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.page_click_depth(read_session_rows(spark, data_dir))


def approx_engagement_cutoffs(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Estimate percentiles of the three engagement metrics."""
    return sketches.engagement_cutoffs(DerivedStar.of_folder(spark, data_dir), as_of)


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most viewed pages."""
    return sketches.frequent_pages(read_session_rows(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per day and estimate visitors per day, month, quarter and overall."""
    warehouse = Warehouse(spark, output_dir)
    sketches.store_daily_sketches(read_session_rows(spark, data_dir), warehouse)
    return sketches.active_users(warehouse)


def approx_churn_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Store a summary per month and estimate monthly churn."""
    rows = read_session_rows(spark, data_dir)
    return sketches.churn_rate(rows, Warehouse(spark, output_dir), as_of)
