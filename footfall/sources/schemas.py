"""Explicit schemas for the raw inputs. No job relies on schema inference."""

from collections.abc import Collection

PRODUCT_ENTRY_TYPES = {
    "productSKU": "string",
    "v2ProductName": "string",
    "v2ProductCategory": "string",
    "productVariant": "string",
    "productBrand": "string",
    "productQuantity": "bigint",
    "productPrice": "bigint",
    "localProductRevenue": "bigint",
}


def session_schema(product_fields: Collection[str] = PRODUCT_ENTRY_TYPES.keys()) -> str:
    """Return the session export's DDL schema, with product entries pruned to ``product_fields``."""
    product_ddl = ", ".join(
        f"{name}: {PRODUCT_ENTRY_TYPES[name]}" for name in product_fields
    )
    return f"""
        fullVisitorId string, visitId bigint, visitNumber bigint, visitStartTime bigint,
        date string,
        totals struct<
            visits: bigint, hits: bigint, pageviews: bigint, bounces: bigint, timeOnSite: bigint,
            transactions: bigint, transactionRevenue: bigint, newVisits: bigint>,
        trafficSource struct<
            source: string, medium: string, campaign: string, adContent: string, keyword: string,
            adwordsClickInfo: struct<adNetworkType: string>, isTrueDirect: boolean>,
        device struct<
            browser: string, operatingSystem: string, isMobile: boolean, deviceCategory: string>,
        geoNetwork struct<country: string, city: string>,
        hits array<struct<
            hitNumber: bigint, time: bigint, type: string, isEntrance: boolean, isExit: boolean,
            page: struct<
                pagePath: string, pageTitle: string, hostname: string, searchKeyword: string>,
            eCommerceAction: struct<action_type: string>,
            transaction: struct<
                transactionId: string, transactionRevenue: bigint, transactionTax: bigint,
                transactionShipping: bigint>,
            product: array<struct<{product_ddl}>>>>
    """


SESSION = session_schema()

CATALOG_PRODUCT = """
    id bigint, title string, price double, description string, category string, image string,
    rating struct<rate: double, count: bigint>
"""

INPUT_SCHEMAS = {
    "web_sessions": SESSION,
    "session_updates": f"update_id bigint, exported_at timestamp_ntz, {SESSION}",
    "session_lines": "line_id bigint, file_name string, line string",
    "catalog_fetches": "fetch_id bigint, run_at timestamp_ntz, http_status int, body string",
    "catalog_snapshots": f"line_id bigint, snapshot_at timestamp_ntz, {CATALOG_PRODUCT}",
}

# The export's page hit type, and the e-commerce action codes that apply to a hit's products.
PAGE_HIT = "PAGE"
NO_ACTION = "0"
LIST_CLICK = "1"
VIEW = "2"
ADD_TO_CART = "3"
REMOVE_FROM_CART = "4"
CHECKOUT = "5"
PURCHASE = "6"
REFUND = "7"
SHOPPING_ACTIONS = (VIEW, ADD_TO_CART, REMOVE_FROM_CART, CHECKOUT, PURCHASE)
