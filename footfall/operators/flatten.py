"""Flatten the nested export to one row per session row, hit or product entry.

Export field names are mapped here; everything downstream uses the warehouse's column names.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    arrays_zip,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    struct,
)

from footfall.functions.dates import parse_shard_date
from footfall.functions.exact import micros_to_currency, coalesce_zero
from footfall.functions.text import composite_key, traffic_source_id
from footfall.sources.schemas import PAGE_HIT, PURCHASE

# Rows that match on these columns are duplicates.
ROW_KEY = ("user_id", "visit_id", "date_id")
SESSION_KEY = ("user_id", "visit_id")
# Chronological sort order for a visitor's rows.
VISIT_ORDER = ("start_time", "visit_id", "date_id")
# Sort order for the versions of a re-exported row; later versions supersede earlier ones.
VERSION_ORDER = ("exported_at", "update_id")

SESSION_FIELDS = {
    "user_id": "fullVisitorId",
    "visit_id": "visitId",
    "visit_number": "visitNumber",
    "start_time": "visitStartTime",
    "shard": "date",
    "visits": "totals.visits",
    "total_hits": "totals.hits",
    "pageviews": "totals.pageviews",
    "bounces": "totals.bounces",
    "time_on_site": "totals.timeOnSite",
    "transactions": "totals.transactions",
    "revenue_micros": "totals.transactionRevenue",
    "new_visits": "totals.newVisits",
    "source": "trafficSource.source",
    "medium": "trafficSource.medium",
    "campaign": "trafficSource.campaign",
    "ad_content": "trafficSource.adContent",
    "keyword": "trafficSource.keyword",
    "ad_network_type": "trafficSource.adwordsClickInfo.adNetworkType",
    "is_direct": "trafficSource.isTrueDirect",
    "browser": "device.browser",
    "operating_system": "device.operatingSystem",
    "is_mobile": "device.isMobile",
    "device_category": "device.deviceCategory",
    "country": "geoNetwork.country",
    "city": "geoNetwork.city",
    "hits": "hits",
}

HIT_FIELDS = {
    "hit_number": "hitNumber",
    "hit_time": "time",
    "hit_type": "type",
    "is_entrance": "isEntrance",
    "is_exit": "isExit",
    "page_path": "page.pagePath",
    "page_title": "page.pageTitle",
    "hostname": "page.hostname",
    "search_keyword": "page.searchKeyword",
    "action_type": "eCommerceAction.action_type",
    "transaction_id": "transaction.transactionId",
    "order_micros": "transaction.transactionRevenue",
    "tax_micros": "transaction.transactionTax",
    "shipping_micros": "transaction.transactionShipping",
    "products": "product",
}

PRODUCT_FIELDS = {
    "product_id": "productSKU",
    "product_name": "v2ProductName",
    "product_category": "v2ProductCategory",
    "product_variant": "productVariant",
    "product_brand": "productBrand",
    "quantity": "productQuantity",
    "price_micros": "productPrice",
    "line_micros": "localProductRevenue",
}


def session_rows(raw: DataFrame) -> DataFrame:
    """Flatten each raw row and derive its keys, leaving its hits nested.

    The version columns of re-exported rows are preserved.
    """
    renamed = raw.selectExpr(
        *(name for name in VERSION_ORDER if name in raw.columns),
        *(f"{path} AS {name}" for name, path in SESSION_FIELDS.items()),
    )
    return renamed.withColumns(
        {
            "session_id": composite_key("user_id", "visit_id"),
            "date_id": parse_shard_date("shard"),
            "traffic_source_id": traffic_source_id(),
            "converted": coalesce_zero("transactions") > 0,
            "revenue": micros_to_currency("revenue_micros"),
        }
    )


def filter_date_range(
    rows: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Filter to an inclusive date range. Comparing the raw string lets the scan prune shards."""
    if since:
        rows = rows.filter(col("shard") >= f"{since:%Y%m%d}")
    if through:
        rows = rows.filter(col("shard") <= f"{through:%Y%m%d}")
    return rows


def deduplicate_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and ``columns``, dropping duplicates from repeated exports.

    Exploded rows keep their array positions, so hits or entries repeated within a row are retained.
    Duplicates are dropped map-side, and only the selected columns are shuffled.
    """
    position_cols = [
        name for name in ("hit_index", "entry_index") if name in rows.columns
    ]
    return rows.select(*ROW_KEY, *position_cols, *columns).distinct()


def hit_field(name: str) -> Column:
    """Extract one field from all the row's hits as an array."""
    return col(f"hits.{HIT_FIELDS[name]}")


def hit_list(*fields: str) -> Column:
    """Return the row's hits with only the given fields.

    Zipping individual fields allows nested schema pruning; exploding or transforming the array
    itself would read every field.
    """
    return arrays_zip(*(hit_field(name).alias(name) for name in fields))


def prune_hits(*fields: str) -> Column:
    """Return ``hits`` in the export's layout, pruned to the top-level fields ``fields`` need."""
    top_level_fields = dict.fromkeys(
        HIT_FIELDS[name].partition(".")[0] for name in fields
    )
    return arrays_zip(
        *(col(f"hits.{field}").alias(field) for field in top_level_fields)
    ).alias("hits")


def page_list(*fields: str) -> Column:
    """Return the row's page hits in order, with ``hit_type`` and the given fields."""
    return F.filter(
        hit_list("hit_type", *fields), lambda hit: hit["hit_type"] == PAGE_HIT
    )


def has_action(*actions: str) -> Column:
    """Check whether any of the row's hits has one of the given shopping actions."""
    return arrays_overlap(hit_field("action_type"), lit(list(actions)))


def hit_rows(rows: DataFrame, *fields: str) -> DataFrame:
    """Explode hits into rows with ``hit_index`` and the given fields; drops rows without hits."""
    exploded = rows.select("*", posexplode(hit_list(*fields)).alias("hit_index", "hit"))
    return exploded.select("*", "hit.*").drop("hits", "hit")


def page_hits(rows: DataFrame, *fields: str) -> DataFrame:
    """Return one row per page hit."""
    return hit_rows(rows, "hit_type", *fields).filter(col("hit_type") == PAGE_HIT)


def explode_action_hits(
    rows: DataFrame, actions: Sequence[str], *fields: str
) -> DataFrame:
    """Return one row per hit matching ``actions``; rows with none are dropped before exploding."""
    hits = hit_rows(rows.filter(has_action(*actions)), "action_type", *fields)
    return hits.filter(col("action_type").isin(*actions))


def explode_products(hits: DataFrame) -> DataFrame:
    """Explode the hits' ``products`` to one row per entry, dropping entries without a SKU."""
    entries = hits.select("*", posexplode("products").alias("entry_index", "entry"))
    available_fields = entries.schema["entry"].dataType.names
    field_exprs = (
        f"entry.{raw_name} AS {name}"
        for name, raw_name in PRODUCT_FIELDS.items()
        if raw_name in available_fields
    )
    flattened = entries.selectExpr("*", *field_exprs).drop("products", "entry")
    return flattened.filter(col("product_id").isNotNull())


def product_rows(
    rows: DataFrame, actions: Sequence[str], *hit_fields: str
) -> DataFrame:
    """Return one row per product entry with a SKU, from hits with the given shopping actions."""
    return explode_products(explode_action_hits(rows, actions, "products", *hit_fields))


def purchase_lines(rows: DataFrame, *hit_fields: str) -> DataFrame:
    """Return one row per line item of a completed purchase."""
    return product_rows(rows, [PURCHASE], *hit_fields)


def merge_session_parts(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by session, collecting its distinct rows into ``parts`` in date order.

    A session has at most one distinct row per date, which bounds the array size.
    """
    part = struct("date_id", *columns)
    return rows.groupBy(*SESSION_KEY).agg(sort_array(collect_set(part)).alias("parts"))


def with_successors(array_col: str) -> Column:
    """Pair each ``item`` of an array column with the ``next`` one, which is null for the last."""
    shifted = F.slice(array_col, 2, array_size(array_col))
    return arrays_zip(col(array_col).alias("item"), shifted.alias("next"))
