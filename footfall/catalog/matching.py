"""Match catalogue products to web sales by name, since the datasets share no join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    when,
)

from footfall.catalog.history import listings
from footfall.functions.dates import month_label, millis_to_utc_timestamp
from footfall.functions.exact import (
    MICROS_PER_UNIT,
    to_decimal,
    exact_sum,
    micros_to_currency,
    coalesce_zero,
    safe_divide,
)
from footfall.functions.text import normalize_text
from footfall.operators.flatten import purchase_lines, deduplicate_rows
from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.sources.scratch import materialize


def match_catalog_to_sales(snapshots: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Return one row per product name in the latest snapshot or in sales, with its match status.

    Both sides are aggregated to one row per name before the join to avoid fan-out.
    """
    latest_snapshot_at = snapshots.agg(F.max("snapshot_at")).scalar()
    catalog_by_name = (
        listings(snapshots.filter(col("snapshot_at") == latest_snapshot_at))
        .groupBy(normalize_text("title").alias("name_key"))
        .agg(count("*").alias("catalog_products"), F.min("price").alias("list_price"))
    )
    line_items = deduplicate_rows(
        purchase_lines(session_rows),
        "product_id",
        "product_name",
        "quantity",
        "line_micros",
    )
    sales_by_name = line_items.groupBy(
        normalize_text("product_name").alias("name_key")
    ).agg(
        count_distinct("product_id").alias("skus"),
        F.sum("quantity").alias("units"),
        exact_sum(micros_to_currency("line_micros")).alias("revenue"),
    )
    has_name = col("name_key").isNotNull()
    status = (
        when(col("skus").isNull(), "catalog_only")
        .when(col("catalog_products").isNull(), "sales_only")
        .otherwise("matched")
    )
    return (
        catalog_by_name.filter(has_name)
        .join(sales_by_name.filter(has_name), "name_key", "full")
        .select(
            "name_key",
            status.alias("match_status"),
            coalesce_zero("catalog_products").alias("catalog_products"),
            "list_price",
            coalesce_zero("skus").alias("skus"),
            coalesce_zero("units").alias("units"),
            coalesce_zero("revenue").cast("double").alias("revenue"),
        )
    )


def price_realisation(snapshots: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Compare prices paid with list prices at the time of sale, per product and month.

    Each sale is matched to the lowest positive price for its product name in the latest snapshot
    as of the session start. Sales are pre-aggregated by snapshot and price to allow an equi-join.
    """
    snapshot_times = snapshots.agg(collect_set("snapshot_at")).scalar()
    session_start = millis_to_utc_timestamp(col("start_time") * 1000)
    as_of_snapshot = array_max(F.filter("times", lambda ts: ts <= session_start)).alias(
        "snapshot_at"
    )
    line_items = purchase_lines(session_rows).filter(
        "quantity > 0 AND price_micros IS NOT NULL"
    )
    item_columns = (
        "start_time",
        "product_id",
        "product_name",
        "quantity",
        "price_micros",
    )
    sales = materialize(
        deduplicate_rows(line_items, *item_columns)
        .withColumn("times", snapshot_times)
        .groupBy(
            month_label("date_id").alias("year_month"),
            "product_id",
            coalesce(normalize_text("product_name"), lit("")).alias("name_key"),
            as_of_snapshot,
            "price_micros",
        )
        .agg(F.sum("quantity").alias("quantity"))
    )
    prices = (
        listings(snapshots)
        .filter(col("price") > 0)
        .groupBy(normalize_text("title").alias("name_key"), "snapshot_at")
        .agg(F.min("price").alias("list_price"))
    )
    hot_keys = detect_hot_keys(sales, "name_key")
    priced_sales = salted_join(
        sales, prices, ["name_key", "snapshot_at"], "product_id", hot_keys, how="left"
    )

    listed_units = when(col("list_price").isNotNull(), col("quantity"))
    is_discounted = col("price_micros") < F.round(col("list_price") * MICROS_PER_UNIT)
    paid_value = coalesce_zero(
        F.sum(listed_units * to_decimal(micros_to_currency("price_micros")))
    ).cast("double")
    list_value = coalesce_zero(F.sum(listed_units * col("list_price")))
    return priced_sales.groupBy("year_month", "product_id").agg(
        F.sum("quantity").alias("units"),
        coalesce_zero(F.sum(listed_units)).alias("listed_units"),
        coalesce_zero(F.sum(when(is_discounted, listed_units))).alias(
            "discounted_units"
        ),
        paid_value.alias("paid_value"),
        list_value.alias("list_value"),
        safe_divide(paid_value, list_value).alias("price_ratio"),
    )
