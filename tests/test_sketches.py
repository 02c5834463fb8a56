"""Test that sketch estimates match exact counts within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, to_date

from footfall.analytics import queries, sketches
from footfall.sources.inputs import CLOSING_DATE
from tests.comparing import fetch_sql_rows
from tests.samples import values


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_users(spark, data_dir):
    visits = fetch_sql_rows(
        data_dir, "session_rows", "SELECT user_id, date_id FROM session_rows"
    )
    min_date = min((day for _, day in visits), default=None)
    visitors = defaultdict(set)
    for user, day in visits:
        month = day.replace(day=1)
        quarter = month.replace(month=(day.month - 1) // 3 * 3 + 1)
        for period in (
            ("day", day),
            ("month", month),
            ("quarter", quarter),
            ("all", min_date),
        ):
            visitors[period].add(user)
    estimates = {
        row[:2]: row[2] for row in values(queries.approx_active_users(spark, data_dir))
    }
    assert estimates == approx_count(
        {period: len(users) for period, users in visitors.items()}
    )


def test_churn_rate(spark, data_dir):
    expected = [
        (
            month,
            prev_month,
            approx_count(prev_users),
            approx_count(users),
            pytest.approx(rate, abs=0.03),
        )
        for month, prev_month, prev_users, users, _, _, rate in fetch_sql_rows(
            data_dir, "user_retention"
        )
    ]
    assert sorted(values(queries.approx_churn_rate(spark, data_dir))) == sorted(
        expected
    )


def test_churn_rate_when_previous_month_has_far_fewer_users(spark, warehouse):
    def make_users(shard, start_id, end_id):
        return spark.range(start_id, end_id).select(
            col("id").cast("string").alias("user_id"),
            lit(shard).alias("shard"),
            to_date(lit(shard), "yyyyMMdd").alias("date_id"),
        )

    small_df = make_users("20250101", -10, 30)
    large_df = make_users("20250201", 0, 600_000)
    users_df = small_df.union(large_df).union(make_users("20250301", 450_000, 700_000))
    churn_df = sketches.churn_rate(users_df, warehouse, CLOSING_DATE)
    rates = values(churn_df, "current_month", "churn_rate")
    assert dict(rates) == {"2025-02": 0.25, "2025-03": pytest.approx(0.75, abs=0.01)}


def assert_frequent_pages(actual_rows, exact_counts):
    totals = Counter()
    for (month, _), count in exact_counts.items():
        totals[month] += count
    required = {
        page for page, count in exact_counts.items() if count >= totals[page[0]] * 0.01
    }
    assert required <= {(row.year_month, row.page_id) for row in actual_rows}
    for month, path, estimate, total in actual_rows:
        assert total == totals[month]
        assert exact_counts[month, path] >= total * 0.008
        assert abs(estimate - exact_counts[month, path]) <= total * 0.002


def test_frequent_pages(spark, data_dir):
    paths_sql = "SELECT year_month, path FROM page_hits WHERE path IS NOT NULL"
    exact_counts = Counter(fetch_sql_rows(data_dir, "page_hits", paths_sql))
    assert_frequent_pages(
        queries.approx_frequent_pages(spark, data_dir).collect(), exact_counts
    )


def test_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    path_expr = "CASE WHEN id % 100 = 0 THEN '/in' WHEN id % 130 = 1 THEN '/out' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 3)) AS date_id",
        f"array(struct('PAGE' AS type, struct({path_expr} AS pagePath) AS page)) AS hits",
    )
    actual = values(sketches.frequent_pages(df))
    assert actual == [("2025-01", "/in", pytest.approx(4000, abs=200), 400_000)]
