"""Fact tables built from flattened session rows.

The three main facts mirror the export, including duplicate rows, and need no shuffle. Setting
``by_date`` adds one shuffle to repartition them by date for writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    md5,
    min_by,
    struct,
)

from footfall.functions.exact import micros_to_currency, coalesce_zero
from footfall.functions.text import composite_key
from footfall.operators.flatten import (
    SESSION_KEY,
    explode_action_hits,
    page_hits,
    product_rows,
    deduplicate_rows,
)
from footfall.sources.schemas import PURCHASE, SHOPPING_ACTIONS

PAGE_FIELDS = (
    "hit_number",
    "hit_time",
    "page_title",
    "is_entrance",
    "is_exit",
    "search_keyword",
)
ORDER_FIELDS = ("transaction_id", "order_micros", "tax_micros", "shipping_micros")
LINE_FIELDS = ("quantity", "price_micros", "line_micros")
# Maps each amount column of fact_transactions to its source field in micros.
AMOUNT_FIELDS = {
    "product_price": "price_micros",
    "product_revenue": "line_micros",
    "transaction_revenue": "order_micros",
    "transaction_tax": "tax_micros",
    "transaction_shipping": "shipping_micros",
}


def _repartition_rows(rows: DataFrame, by_date: bool) -> DataFrame:
    """Optionally repartition by date before deriving IDs, which would double the shuffle size."""
    if not by_date:
        return rows
    return rows.hint("rebalance", "date_id").withColumn(
        "session_id", composite_key(*SESSION_KEY)
    )


def fact_sessions(rows: DataFrame, by_date: bool = False) -> DataFrame:
    """Return one row per exported session row, with its keys and stated totals."""
    return _repartition_rows(rows, by_date).select(
        "session_id",
        "user_id",
        "date_id",
        "traffic_source_id",
        "visit_number",
        "visits",
        "total_hits",
        "pageviews",
        "bounces",
        "time_on_site",
        "transactions",
        col("revenue").alias("transaction_revenue"),
        "new_visits",
    )


def fact_pageviews(rows: DataFrame, by_date: bool = False) -> DataFrame:
    """Return one row per page hit."""
    return _repartition_rows(
        page_hits(rows, "page_path", *PAGE_FIELDS), by_date
    ).select(
        md5(composite_key("session_id", "hit_number")).alias("pageview_id"),
        "session_id",
        "user_id",
        "date_id",
        col("page_path").alias("page_id"),
        "hit_type",
        *PAGE_FIELDS,
    )


def fact_transactions(rows: DataFrame, by_date: bool = False) -> DataFrame:
    """Return one row per product in each view, cart, checkout or purchase hit.

    Order-level amounts are repeated on every line item. Use ``fact_orders`` to avoid double
    counting them.
    """
    line_items = product_rows(
        rows, SHOPPING_ACTIONS, "hit_number", "hit_time", *ORDER_FIELDS
    )
    return _repartition_rows(line_items, by_date).select(
        md5(composite_key("session_id", "hit_number", "product_id")).alias(
            "transaction_item_id"
        ),
        "session_id",
        "user_id",
        "date_id",
        "product_id",
        "transaction_id",
        "hit_number",
        "hit_time",
        "action_type",
        "quantity",
        *(
            micros_to_currency(micros).alias(name)
            for name, micros in AMOUNT_FIELDS.items()
        ),
    )


def fact_orders(rows: DataFrame) -> DataFrame:
    """Return one row per session and transaction ID, deduplicating repeated purchase hits.

    Order details come from the first hit with non-null revenue, falling back to the first hit.
    """
    line_items = F.filter("products", lambda product: product["productSKU"].isNotNull())
    units = aggregate(
        line_items["productQuantity"],
        lit(0).cast("long"),
        lambda acc, x: acc + coalesce_zero(x),
    )
    order_details = struct(
        "date_id",
        micros_to_currency("order_micros").alias("revenue"),
        micros_to_currency("tax_micros").alias("tax"),
        micros_to_currency("shipping_micros").alias("shipping"),
        coalesce_zero(array_size(line_items)).cast("long").alias("line_count"),
        coalesce_zero(units).alias("units"),
    )
    hits = explode_action_hits(rows, [PURCHASE], "products", *ORDER_FIELDS)
    hits_with_id = hits.filter(col("transaction_id").isNotNull())
    sort_key = struct(col("order.revenue").isNull(), "date_id", "hit_index")
    return (
        deduplicate_rows(
            hits_with_id, "session_id", "transaction_id", order_details.alias("order")
        )
        .groupBy("session_id", "transaction_id", "user_id")
        .agg(
            min_by("order", sort_key).alias("order"), count("*").alias("purchase_hits")
        )
        .select("session_id", "transaction_id", "user_id", "order.*", "purchase_hits")
    )
