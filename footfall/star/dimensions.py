"""Dimension tables built from flattened session rows.

Dimensions keep every distinct combination of attributes. Only ``dim_date`` has a unique key, so
joining any other fans out fact rows; ``dim_user_history`` is the variant that avoids this.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from footfall.functions.dates import millis_to_utc_timestamp
from footfall.functions.text import page_section
from footfall.operators.flatten import (
    VISIT_ORDER,
    page_hits,
    product_rows,
    deduplicate_rows,
)
from footfall.operators.sequences import walk
from footfall.operators.skew import detect_hot_keys
from footfall.sources.schemas import SHOPPING_ACTIONS

USER_ATTRIBUTES = (
    "browser",
    "operating_system",
    "is_mobile",
    "device_category",
    "country",
    "city",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_category",
    "product_variant",
    "product_brand",
)


def dim_date(rows: DataFrame) -> DataFrame:
    """Return one row per session date, with its calendar attributes."""
    dates = rows.select("date_id").distinct()
    return dates.select(
        "date_id",
        col("date_id").alias("full_date"),
        year("date_id").cast("long").alias("year"),
        month("date_id").cast("long").alias("month"),
        dayofmonth("date_id").cast("long").alias("day"),
        date_format("date_id", "EEEE").alias("day_of_week"),
        quarter("date_id").cast("long").alias("quarter"),
    )


def dim_user(rows: DataFrame) -> DataFrame:
    """Return the distinct device and location combinations for each user."""
    return rows.select("user_id", *USER_ATTRIBUTES).distinct()


def dim_traffic_source(rows: DataFrame) -> DataFrame:
    """Return distinct traffic sources. Rows differing only in secondary attributes share an ID."""
    return rows.select(
        "traffic_source_id",
        "source",
        "medium",
        "campaign",
        "ad_content",
        "keyword",
        "ad_network_type",
        "is_direct",
    ).distinct()


def dim_page(rows: DataFrame) -> DataFrame:
    """Return each distinct path, title and hostname viewed, with its site section."""
    page_cols = ("page_path", "page_title", "hostname")
    pages = page_hits(rows, *page_cols).select(*page_cols).distinct()
    return pages.select(
        col("page_path").alias("page_id"),
        *page_cols,
        page_section(col("page_path")).alias("page_section"),
    )


def dim_product(rows: DataFrame) -> DataFrame:
    """Return the distinct attributes of each SKU in a view, cart, checkout or purchase hit."""
    return (
        product_rows(rows, SHOPPING_ACTIONS)
        .select("product_id", *PRODUCT_ATTRIBUTES)
        .distinct()
    )


def dim_user_history(rows: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a user's sessions with the same device and location.

    A user's validity ranges are contiguous and do not overlap, so a fact joined on user and time
    matches at most one version.
    """
    sessions = deduplicate_rows(rows, "start_time", *USER_ATTRIBUTES)
    attributes = struct(*USER_ATTRIBUTES)
    is_run_start = col("opens")
    position = col("position")
    window_args = ("user_id", VISIT_ORDER, detect_hot_keys(rows, "user_id"))
    numbered_sessions = walk(
        sessions,
        *window_args,
        totals={"position": lit(1)},
        previous={"before": attributes},
        following={"next_start": col("start_time")},
    )
    # Run lengths need only the first row of each run and the user's last row.
    boundaries = numbered_sessions.withColumn(
        "opens", ~attributes.eqNullSafe(col("before"))
    ).filter(is_run_start | col("next_start").isNull())
    runs = walk(
        boundaries,
        *window_args,
        totals={"version": is_run_start.cast("int")},
        following={
            "closed": when(is_run_start, col("start_time")),
            "end": when(is_run_start, position).otherwise(position + 1),
        },
    )
    return runs.filter(is_run_start).select(
        "user_id",
        "version",
        *USER_ATTRIBUTES,
        millis_to_utc_timestamp(col("start_time") * 1000).alias("valid_from"),
        millis_to_utc_timestamp(col("closed") * 1000).alias("valid_to"),
        col("closed").isNull().alias("is_current"),
        coalesce(col("end") - position, lit(1)).alias("session_rows"),
    )
