"""Test queries against hand-computed results for a synthetic shop with four visitors.

The dataset includes a duplicate row, a duplicate purchase hit, a purchase without a transaction ID,
ties, and nulls in keys, labels and amounts.
"""

from datetime import date, datetime

import pytest
from footfall.star.audit import reconcile_totals
from tests.samples import (
    MILLION,
    action,
    flat,
    page,
    product,
    purchase,
    session,
    values,
    write_input,
)

PAID_TRAFFIC_ID = "g-cpc-not set-not set"
FEB = "2025-02"
MAR = "2025-03"
APR = "2025-04"
MAY = "2025-05"
MAY_1, NEVER = date(2025, 5, 1), date(1900, 1, 1)


def item(sku, quantity=None, price=None):
    name, category = {"A": ("Mug ", "home"), "B": ("Cap", None)}[sku]
    price_micros = price and price * MILLION
    amounts = {
        "price_micros": price_micros,
        "line_micros": price_micros and price_micros * quantity,
    }
    return product(
        sku, product_name=name, product_category=category, quantity=quantity, **amounts
    )


def visit(user_id, visit_id, day, device, hits, **totals):
    channel = (
        {"source": "g", "medium": "cpc", "device_category": device} if device else {}
    )
    numbered_hits = (
        hit | {"hitNumber": hit_number} for hit_number, hit in enumerate(hits)
    )
    return session(
        user_id, visit_id, f"2025-{day}", *numbered_hits, **channel, **totals
    )


def sessions():
    purchase_hit = purchase(
        item("A", 2, 10), item("B", 2, 5), transaction_id="T", order_micros=30 * MILLION
    )
    funnel_hits = [
        page("/?x"),
        page("/shop/a", search_keyword=" Mug"),
        action("3", item("A", 2, 10)),
    ]
    order_totals = {
        "transactions": 1,
        "revenue_micros": 30 * MILLION,
        "pageviews": 4,
        "time_on_site": 40,
    }
    reorder_hits = [page("/"), purchase(item("A", 1, 8), order_micros=8 * MILLION)]
    reorder_totals = {
        "transactions": 1,
        "revenue_micros": 8 * MILLION,
        "pageviews": 1,
        "bounces": 1,
    }
    browsing_hits = [page("/"), page(None), page("/shop/a", search_keyword="mug")]
    browsing_hits += [action(code, item("A")) for code in "012"]
    browsing_hits += [action("3", item("A", 1, 10), item("B")), action("4", item("B"))]
    return [
        *[
            visit(
                "1",
                1,
                "03-10",
                "desktop",
                [*funnel_hits, purchase_hit, purchase_hit],
                **order_totals,
            )
        ]
        * 2,
        visit("1", 2, "05-01", "desktop", reorder_hits, **reorder_totals),
        visit("2", 1, "03-10", None, browsing_hits, pageviews=2, time_on_site=20),
        visit("2", 2, "04-05", "mobile", [page("x/y", search_keyword="  ")], bounces=1),
        visit("3", 1, "02-01", "desktop", [action("7", item("A", 1, 10))], pageviews=1),
        visit("4", 1, "05-01", "mobile", [], transactions=1),
    ]


def make_catalog_rows():
    march = datetime(2025, 3, 1)
    may = datetime(2025, 5, 1)
    rows = [
        (1, march, 1, "MUG", 12.0),
        (2, may, 1, "Mug", 7.0),
        (3, may, 1, " mug", 8.0),
        (4, may, 2, "Mug", None),
        (5, may, 3, "Pen", 2.0),
        (6, may, None, "Cap", 1.0),
    ]
    return [
        dict(zip(("line_id", "snapshot_at", "id", "title", "price"), row))
        for row in rows
    ]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    write_input(data_dir, "web_sessions", sessions())
    write_input(data_dir, "catalog_snapshots", make_catalog_rows())
    return str(data_dir)


def test_negative_order_resent_with_null_amount_counts_as_zero(spark):
    hits = [purchase(transaction_id="T", order_micros=micros) for micros in (-5, None)]
    row = session(
        "1", 1, "2025-05-01", *hits, total_hits=2, transactions=1, revenue_micros=-5
    )
    mismatches_df = reconcile_totals(flat(spark, [row]))
    assert values(mismatches_df, "measure", "stated", "derived") == [
        ("revenue_micros", -5, 0)
    ]
