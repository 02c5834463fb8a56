"""Test star schema tables built from hand-written sessions."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from footfall.star import audit, dimensions, facts
from footfall.star.schema import TABLES, store_star
from tests.comparing import assert_same_rows
from tests.samples import (
    MILLION,
    action,
    flat,
    hit,
    page,
    product,
    purchase,
    session,
    star,
    values,
)

DAY = "2024-02-29"


def test_dim_date_contains_only_days_with_sessions(spark):
    df = flat(spark, [session("1", 1, DAY), session("2", 1, DAY)])
    leap_day = date(2024, 2, 29)
    assert values(dimensions.dim_date(df)) == [
        (leap_day, leap_day, 2024, 2, 29, "Thursday", 1)
    ]


def test_traffic_source_ids_can_collide_or_be_null(spark):
    rows = [
        session("1", 1, DAY, source="a-b", medium="c"),
        session("1", 2, DAY, source="a", medium="b-c", campaign="not set"),
        session("1", 3, DAY, source="a", campaign="sale"),
    ]
    sources_df = dimensions.dim_traffic_source(flat(spark, rows))
    colliding_id = "a-b-c-not set-not set"
    assert_same_rows(
        values(sources_df, "traffic_source_id", "campaign"),
        [(colliding_id, None), (colliding_id, "not set"), (None, "sale")],
    )


def test_session_facts_preserve_duplicates_nulls_and_leading_zeros(spark):
    row = session("007", 5, DAY, hits=None, revenue_micros=1_500_000)
    sessions_df = facts.fact_sessions(flat(spark, [row, row]))
    actual = values(sessions_df, "session_id", "pageviews", "transaction_revenue")
    assert actual == [("007-5", None, 1.5)] * 2


def test_pageviews_come_only_from_page_hits(spark):
    hits = [
        page("/a", hit_number=1),
        hit(hit_type="page"),
        None,
        page(None),
        hit(hit_type="EVENT"),
    ]
    rows = [
        session("1", 2, DAY, *hits),
        session("2", 1, DAY),
        session("3", 1, DAY, hits=None),
    ]
    pageviews = values(
        facts.fact_pageviews(flat(spark, rows)), "pageview_id", "page_id"
    )
    assert pageviews == [(md5(b"1-2-1").hexdigest(), "/a"), (None, None)]


def test_order_total_repeats_on_each_line_item(spark):
    order = purchase("A", "A", product(None), hit_number=3, order_micros=20 * MILLION)
    row = session(
        "1", 2, DAY, action("1", "listed"), order, action("7", "refunded"), action("2")
    )
    line_items_df = facts.fact_transactions(flat(spark, [row]))
    actual = values(
        line_items_df, "transaction_item_id", "product_id", "transaction_revenue"
    )
    assert actual == [(md5(b"1-2-3-A").hexdigest(), "A", 20.0)] * 2


def test_orders_are_deduplicated_to_first_hit_with_revenue(spark):
    no_revenue = purchase("A", transaction_id="T")
    items = [product("A", quantity=2), product("B"), product(None, quantity=9)]
    paid = session(
        "1", 1, "2024-03-01", purchase(*items, transaction_id="T", order_micros=MILLION)
    )
    rows = [
        session("1", 1, DAY, no_revenue),
        paid,
        paid,
        session("2", 1, DAY, no_revenue, purchase("A")),
    ]
    orders_df = facts.fact_orders(flat(spark, rows))
    assert_same_rows(
        values(
            orders_df,
            "user_id",
            "date_id",
            "revenue",
            "line_count",
            "units",
            "purchase_hits",
        ),
        [
            ("1", date(2024, 3, 1), 1.0, 2, 2, 2),
            ("2", date(2024, 2, 29), None, 1, 0, 1),
        ],
    )


def test_returning_to_an_earlier_profile_starts_a_new_version(spark):
    cities = ["Ys", "Ys", None, "Ys", "Ys", "Ys"]
    rows = [
        session("1", n, f"2024-03-0{n}", city=city)
        for n, city in enumerate(cities, start=1)
    ]
    history_df = dimensions.dim_user_history(flat(spark, rows + rows[:1])).orderBy(
        "version"
    )
    march_1, march_3, march_4 = (datetime(2024, 3, day) for day in (1, 3, 4))
    assert values(
        history_df, "city", "valid_from", "valid_to", "is_current", "session_rows"
    ) == [
        ("Ys", march_1, march_3, False, 2),
        (None, march_3, march_4, False, 1),
        ("Ys", march_4, None, True, 3),
    ]


def test_reconciliation_reports_only_mismatched_totals(spark):
    resent_hits = [
        purchase(transaction_id="T", order_micros=micros) for micros in (5, None, 7)
    ]
    totals = {"total_hits": 4, "pageviews": 1, "transactions": 1}
    rows = [
        session("right", 1, DAY, page("/"), *resent_hits, revenue_micros=7, **totals),
        session("wrong", 1, DAY, page("/"), *resent_hits, revenue_micros=12, **totals),
        session("blank", 1, DAY, hits=None),
    ]
    mismatches_df = audit.reconcile_totals(flat(spark, rows + rows)).drop("date_id")
    assert values(mismatches_df) == [("wrong-1", "revenue_micros", 12, 7)]


def test_stored_tables_are_replaced_and_readable_by_name(spark, warehouse):
    for users in (["1", "2"], ["3"]):
        rows = [session(user, 1, DAY, page("/"), purchase("A")) for user in users]
        store_star(star(spark, rows), warehouse)
    assert set(warehouse.register_views()) == set(TABLES)
    join_sql = "SELECT user_id, day_of_week FROM fact_transactions JOIN dim_date USING (date_id)"
    assert values(spark.sql(join_sql)) == [("3", "Thursday")]


@pytest.mark.parametrize(
    "name", ["dim_date", "fact_sessions", "fact_pageviews", "fact_transactions"]
)
def test_malformed_date_fails_the_build(spark, warehouse, name):
    row = session("1", 1, DAY, page("/"), purchase("A"), shard="29.02.24")
    with pytest.raises(PySparkException, match="malformed session date"):
        store_star(star(spark, [row]), warehouse, [name])
    assert not warehouse.exists(name)
