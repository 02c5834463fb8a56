"""Test the five reports on hand-written sessions: date windows, ties, thresholds and ordering."""

from datetime import date

import pytest

from footfall.functions.dates import resolve_as_of_date, previous_quarter
from footfall.reports import churn, customers, queries, traffic
from footfall.star.schema import store_star
from tests.samples import MILLION, product, purchase, session, star, table, values

AS_OF = date(2025, 5, 20)


def test_churn_compares_adjacent_months_only(spark):
    users_by_day = {
        "2024-04-19": "z",
        "2024-05-01": "abcd",
        "2024-06-30": "abe",
        "2024-07-01": "f",
        "2024-11-01": "f",
        "2024-12-01": "fg",
        "2025-01-01": "fg",
    }
    rows = [
        session(user, 1, day) for day, users in users_by_day.items() for user in users
    ]
    report_df = churn.churn_report(star(spark, rows), AS_OF)
    columns = (
        "retained_users",
        "new_users",
        "churn_rate",
        "churn_trend",
        "rolling_avg_churn_rate",
    )
    assert values(report_df, "current_month", *columns, "top_traffic_source") == [
        ("2024-06", 2, 1, 0.5, "Stable Churn", 0.5, None),
        ("2024-07", 0, 1, 1.0, "Increasing Churn", 0.75, None),
        ("2024-12", 1, 1, 0.0, "Decreasing Churn", 0.5, None),
        ("2025-01", 2, 0, 0.0, "Stable Churn", 1 / 3, None),
    ]


def test_session_counts_under_each_user_device_but_once_per_source(spark):
    channel = {"source": "find", "medium": "cpc"}
    rows = [
        session(
            "1", 1, "2025-01-01", device_category="tablet", campaign="spring", **channel
        ),
        session(
            "1", 1, "2025-01-02", device_category="tablet", campaign="summer", **channel
        ),
        session("1", 2, "2020-01-01", device_category=None),
        session(
            "2", 1, "2025-01-01", device_category="desktop", source="Find", medium="cpc"
        ),
    ]
    sessions_df = churn.monthly_channel_sessions(star(spark, rows), AS_OF)
    counts = set(values(sessions_df, "source", "device_category", "sessions"))
    assert counts == {("find", "tablet", 1), ("find", None, 1), ("Find", "desktop", 1)}
    leaders_df = churn.monthly_channel_leaders(star(spark, rows), AS_OF)
    assert values(leaders_df) == [("2025-01", "find", None)]


def test_top_customers_count_an_order_per_product_and_per_profile(spark):
    def make_order(amount, *skus):
        return purchase(
            *skus, transaction_id=str(amount), order_micros=amount * MILLION
        )

    rows = [
        session("two cities", 1, "2025-01-05", make_order(10, "A", "B"), city="Ys"),
        session("two cities", 2, "2025-03-05", make_order(1, "A"), city="Lyonesse"),
        session("one order", 1, "2025-02-01", make_order(40, "A")),
        session("nothing paid", 1, "2025-02-01", make_order(0, "A")),
        session("no amount", 1, "2025-02-01", purchase("A")),
        session("too old", 1, "2024-05-19", make_order(999, "A")),
    ]
    report_df = customers.customer_purchase_report(star(spark, rows), AS_OF, count=3)
    columns = (
        "yearly_revenue",
        "pct_of_yearly_spend",
        "spending_pattern",
        "mom_change_pct",
    )
    assert values(report_df, "user_id", *columns) == [
        ("two cities", 42.0, 20 / 42, "High Spending Month", None),
        ("two cities", 42.0, 1 / 42, "Low Spending Month", -95.0),
        ("one order", 40.0, 1.0, "High Spending Month", None),
        ("nothing paid", 0.0, None, "Normal Spending Month", None),
    ]


def test_spending_exactly_on_a_threshold_is_normal(spark):
    rows = [
        session("1", month, f"2025-0{month}-01", purchase("A", order_micros=micros))
        for month, micros in enumerate([300_000, 100_000, 2_000_000], start=1)
    ]
    months_df = customers.customer_spending_patterns(star(spark, rows), AS_OF).orderBy(
        "year_month"
    )
    levels = [label.split()[0] for label in values(months_df, "spending_pattern")]
    assert levels == ["Normal", "Normal", "High"]


def test_low_volume_month_is_excluded_but_used_as_baseline(spark):
    def make_sessions(day, num_sessions, num_conversions):
        return [
            session(
                "1",
                visit_id,
                day,
                source="find",
                medium="cpc",
                keyword=f"word {visit_id % 2}",
                transactions=int(visit_id < num_conversions),
                revenue_micros=1_005_000,
            )
            for visit_id in range(num_sessions)
        ]

    rows = (
        make_sessions("2025-01-01", 10, 2)
        + make_sessions("2025-03-01", 100, 21)
        + make_sessions("2025-04-01", 100, 42)
    )
    report_df = traffic.traffic_source_report(
        star(spark, rows + make_sessions("2025-05-01", 99, 9)), AS_OF
    )
    assert values(report_df.drop("source", "medium", "campaign")) == [
        *[("2025-04", 100, 42, 42.0, 1.01, 21.0, 100.0, "Strong Improvement")] * 2,
        *[("2025-03", 100, 21, 21.0, 1.01, 1.0, 5.0, "Moderate Improvement")] * 2,
    ]


@pytest.mark.parametrize("as_of", [AS_OF, date(2030, 1, 1)])
def test_report_query_reads_existing_warehouse_tables(
    spark, warehouse, empty_dir, as_of
):
    row = session("1", 1, "2025-05-01", purchase("A", order_micros=MILLION))
    store_star(star(spark, [row]), warehouse, ["fact_transactions", "dim_user"])
    report_df = queries.customer_purchase_report(
        spark, empty_dir, warehouse.root.path, as_of
    )
    assert values(report_df, "yearly_revenue") == ([1.0] if as_of == AS_OF else [])
