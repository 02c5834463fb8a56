"""Product performance metrics: exposure, refunds and revenue share.

Impressions and refunds are not in the star schema, so these jobs read the hits directly. Duplicate
session rows are counted once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, when

from footfall.functions.dates import months_before, resolve_as_of_date
from footfall.functions.exact import (
    cast_decimals_to_double,
    to_decimal,
    exact_sum,
    micros_to_currency,
    coalesce_zero,
    safe_divide,
)
from footfall.operators.flatten import (
    SESSION_KEY,
    explode_action_hits,
    filter_date_range,
    explode_products,
    product_rows,
    purchase_lines,
    deduplicate_rows,
)
from footfall.operators.sequences import walk
from footfall.operators.skew import detect_hot_keys
from footfall.sources.schemas import (
    ADD_TO_CART,
    LIST_CLICK,
    NO_ACTION,
    PURCHASE,
    REFUND,
    VIEW,
)
from footfall.sources.scratch import materialize

EXPOSURE_ACTIONS = {
    "impressions": NO_ACTION,
    "list_clicks": LIST_CLICK,
    "detail_views": VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
}

ABC_MONTHS = 12
# Cumulative revenue thresholds for classes A and B, as percentages of total revenue.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def product_exposure(rows: DataFrame) -> DataFrame:
    """Count impressions, clicks, views, cart adds and purchases per product, with conversion rates.

    Steps are counted independently, so a rate can exceed 1 when visitors skip the earlier step.
    """
    events = product_rows(rows, list(EXPOSURE_ACTIONS.values()))
    counts = {
        name: count_if(col("action_type") == code)
        for name, code in EXPOSURE_ACTIONS.items()
    }
    by_product = deduplicate_rows(events, "product_id", "action_type").groupBy(
        "product_id"
    )
    return by_product.agg(
        *(count.alias(name) for name, count in counts.items()),
        safe_divide(counts["list_clicks"], counts["impressions"]).alias(
            "click_through_rate"
        ),
        safe_divide(counts["cart_adds"], counts["detail_views"]).alias(
            "cart_to_view_rate"
        ),
        safe_divide(counts["purchases"], counts["detail_views"]).alias(
            "buy_to_view_rate"
        ),
    )


def _deduplicate_order_hits(rows: DataFrame) -> DataFrame:
    """Keep one hit per order, as in ``fact_orders``, plus all refunds and orders without an ID."""
    hits = explode_action_hits(
        rows, [PURCHASE, REFUND], "products", "transaction_id", "order_micros"
    )
    order_id = when(col("action_type") == PURCHASE, col("transaction_id"))
    hit_position = struct("date_id", "hit_index")
    sort_key = struct(col("order_micros").isNull(), hit_position)
    dedup_keys = (
        order_id.alias("order"),
        when(order_id.isNull(), hit_position).alias("place"),
    )
    return hits.groupBy(*SESSION_KEY, "action_type", *dedup_keys).agg(
        min_by("products", sort_key).alias("products")
    )


def product_refunds(rows: DataFrame) -> DataFrame:
    """Compute units sold and refunded, and gross and net revenue, per product.

    Resent purchase hits are counted once. Refund line items have no revenue of their own and are
    valued at price times quantity.
    """
    line_items = explode_products(_deduplicate_order_hits(rows))

    def sum_for_action(action: str, amount: Column) -> Column:
        return coalesce_zero(F.sum(when(col("action_type") == action, amount)))

    units_sold = sum_for_action(PURCHASE, col("quantity"))
    units_refunded = sum_for_action(REFUND, col("quantity"))
    revenue = to_decimal(
        sum_for_action(PURCHASE, to_decimal(micros_to_currency("line_micros")))
    )
    refunded_value = to_decimal(
        sum_for_action(
            REFUND, to_decimal(micros_to_currency("price_micros")) * col("quantity")
        )
    )
    return cast_decimals_to_double(
        line_items.groupBy("product_id").agg(
            units_sold.alias("units_sold"),
            units_refunded.alias("units_refunded"),
            safe_divide(units_refunded, units_sold).alias("refund_rate"),
            revenue.alias("revenue"),
            refunded_value.alias("refunded_value"),
            (revenue - refunded_value).alias("net_revenue"),
        )
    )


def abc_classes(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank products with positive revenue in the past year and classify them by cumulative share.

    Class A is the smallest set of products covering 80% of revenue, B extends that to 95%, and C
    is the rest.
    """
    line_items = purchase_lines(
        filter_date_range(
            rows, since=months_before(resolve_as_of_date(as_of), ABC_MONTHS)
        )
    )
    revenue = col("revenue")
    product_revenue = materialize(
        deduplicate_rows(line_items, "product_id", "line_micros")
        .groupBy("product_id")
        .agg(exact_sum(micros_to_currency("line_micros")).alias("revenue"))
        .filter(revenue > 0)
        .withColumns({"ranking": lit("revenue"), "standing": -revenue})
    )
    ranked = walk(
        product_revenue,
        "ranking",
        ["standing", "product_id"],
        detect_hot_keys(product_revenue, "ranking"),
        totals={"revenue_rank": lit(1), "cumulative": revenue},
    ).withColumn("total", product_revenue.agg(F.sum(revenue)).scalar())

    def is_prior_share_below(percent: int) -> Column:
        return (col("cumulative") - revenue) * 100 < col("total") * percent

    abc_class = when(is_prior_share_below(CLASS_A_PCT), "A").when(
        is_prior_share_below(CLASS_B_PCT), "B"
    )
    return ranked.select(
        "product_id",
        revenue.cast("double"),
        "revenue_rank",
        safe_divide("cumulative", "total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
