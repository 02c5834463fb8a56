"""Test the analytics queries on handcrafted sessions."""

from datetime import date, timedelta

from footfall.analytics import alerts, families, funnel, merchandising, pages, retention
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
    values,
)

DAY = "2025-01-31"


def test_funnel_spans_midnight_and_stops_at_skipped_step(spark):
    def make_funnel_session(user, day, action_codes):
        return session(user, 1, day, *map(action, action_codes))

    rows = [
        make_funnel_session("across midnight", "2025-02-01", "56"),
        make_funnel_session("across midnight", DAY, "2043"),
        make_funnel_session("no cart", DAY, "256"),
        make_funnel_session("backwards", DAY, "6532"),
        make_funnel_session("no hits", DAY, ""),
    ]
    counts = funnel.purchase_funnel(flat(spark, rows + rows))
    assert values(counts) == [("2025-01", None, 4, 3, 1, 1, 1, 1 / 3)]


def test_time_on_page_excludes_events_exits_and_invalid_timestamps(spark):
    hit_times = [0, 1000, 4000, 3000, None, 9000]
    hits = [page("/a", hit_time=millis) for millis in hit_times]
    row = session("1", 1, DAY, hits[0], hit(hit_type="EVENT", hit_time=5), *hits[1:])
    engagement = pages.page_engagement(flat(spark, [row, row]))
    assert values(engagement) == [("/a", "a", 6, 1, 1, 1 / 6, 2.0, 2.0)]


def test_product_families_link_shared_names_transitively(spark):
    names = [("C", "Mug"), ("B", " MUG "), ("B", "Cup"), ("A", "cup")]
    names += [("X", "(not set)"), ("Y", "(Not Set)"), ("Y", None)]
    entries = [product(sku, product_name=name) for sku, name in names]
    result = families.product_families(
        flat(spark, [session("1", 1, DAY, action("2", *entries))])
    )
    expected = [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("X", "X", 1),
        ("Y", "Y", 1),
    ]
    assert_same_rows(result.collect(), expected)


def test_cohort_includes_months_with_zero_retention(spark):
    visits = [
        ("1", "2024-11-30"),
        ("2", "2024-11-01"),
        ("1", "2025-01-01"),
        ("3", "2025-02-01"),
    ]
    cohorts = retention.cohort_retention(
        flat(spark, [session(u, 1, day) for u, day in visits])
    )
    november_cohort = cohorts.filter("cohort_month = '2024-11'").orderBy("months_since")
    assert values(november_cohort, "retention_rate") == [1.0, 0.0, 0.5, 0.0]


def test_repeat_purchases_count_distinct_days_not_orders(spark):
    orders = [("1", 1), ("1", 1), ("1", 4), ("2", 2), ("2", 9), ("3", 5)]
    rows = [
        session(u, n, f"2025-01-0{day}", transactions=1)
        for n, (u, day) in enumerate(orders)
    ]
    assert_same_rows(
        retention.repeat_purchases(flat(spark, rows)).collect(),
        [(1, 3, 2, 2 / 3, 5.0, 5.0), (2, 2, 0, 0.0, None, None)],
    )


def test_abc_class_ends_once_cumulative_share_reaches_threshold(spark):
    revenues = {"best": 80, "tied 1": 8, "tied 2": 8, "last": 4, "free": 0, "loss": -5}
    entries = [
        product(sku, line_micros=amount * MILLION) for sku, amount in revenues.items()
    ]
    sessions_df = flat(spark, [session("1", 1, DAY, purchase(*entries))])
    classes = merchandising.abc_classes(sessions_df, date(2025, 5, 20)).orderBy(
        "revenue_rank"
    )
    assert values(classes, "product_id", "cumulative_share", "abc_class") == [
        ("best", 0.8, "A"),
        ("tied 1", 0.88, "B"),
        ("tied 2", 0.96, "B"),
        ("last", 1.0, "C"),
    ]


def test_refund_amount_is_price_times_quantity(spark):
    sale = purchase(product("A", quantity=4, line_micros=10 * MILLION))
    refund = action("7", product("A", quantity=1, price_micros=2_500_000))
    refunds = merchandising.product_refunds(
        flat(spark, [session("1", 1, DAY, sale, refund)])
    )
    assert values(refunds) == [("A", 4, 1, 0.25, 10.0, 2.5, 7.5)]


def test_alerts_detect_spike_and_outage_but_ignore_weekly_seasonality(spark):
    monday = date(2025, 1, 6)
    counts = {monday + timedelta(n): 1 if n % 7 == 6 else 30 for n in range(42)}
    spike_day = monday + timedelta(30)
    outage_day = monday + timedelta(37)
    counts |= {spike_day: 90, outage_day: 0}
    rows = [
        session(str(n), 1, str(day))
        for day, count in counts.items()
        for n in range(count)
    ]
    result = alerts.traffic_alerts(flat(spark, rows)).orderBy("date_id")
    assert values(result, "date_id", "alert", "sessions", "expected_sessions") == [
        (spike_day, "spike", 90, 30.0),
        (outage_day, "drop", 0, 30.0),
    ]
