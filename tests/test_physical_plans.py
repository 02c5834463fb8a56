"""Physical plan checks: column pruning, partition pruning, shuffle counts and join strategies."""

import re
from datetime import date

import pytest

from footfall.plans.incremental import apply_session_updates
from footfall.registry import discover_queries
from footfall.sources.inputs import input_path, read_input
from footfall.sources.warehouse import Warehouse
from footfall.star.schema import DIMENSIONS, FACTS, DerivedStar, purchases, store_star
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session


@pytest.fixture(scope="module")
def cluster(spark):
    full_plan_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    return make_spark_session(spark, CLUSTER_LIKE_SETTINGS | full_plan_conf)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_scanned_fields(plan):
    schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    return set(re.findall(r"(\w+):(?:string|bigint|boolean|double|date)", schemas))


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(("tables", "expected"), [(FACTS, 0), (DIMENSIONS, 1)])
def test_fact_and_dimension_shuffle_counts(cluster, odd_dir, plan_of, tables, expected):
    star = DerivedStar.of_folder(cluster, odd_dir)
    assert {count_shuffles(plan_of(star.read(name))) for name in tables} == {expected}


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("dim_date", "date"),
        ("dim_page", "type pagePath pageTitle hostname"),
        (
            "dim_product",
            "action_type productSKU v2ProductName v2ProductCategory productVariant productBrand",
        ),
        (
            "fact_transactions",
            """fullVisitorId visitId date hitNumber time action_type transactionId
            transactionRevenue transactionTax transactionShipping productSKU productQuantity
            productPrice localProductRevenue""",
        ),
    ],
)
def test_star_tables_scan_only_required_fields(cluster, odd_dir, plan_of, name, fields):
    table_df = DerivedStar.of_folder(cluster, odd_dir).read(name)
    assert get_scanned_fields(plan_of(table_df)) == set(fields.split())


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("user_retention", "fullVisitorId date"),
        ("purchase_funnel", "fullVisitorId visitId date deviceCategory action_type"),
        ("page_engagement", "fullVisitorId visitId date type time pagePath"),
        (
            "site_search_terms",
            "fullVisitorId visitId date type searchKeyword action_type",
        ),
        (
            "session_totals_reconciliation",
            """fullVisitorId visitId date hits pageviews transactions transactionRevenue type
            action_type transactionId""",
        ),
    ],
)
def test_queries_scan_only_required_fields(cluster, odd_dir, plan_of, name, fields):
    assert get_scanned_fields(
        plan_of(discover_queries()[name](cluster, odd_dir))
    ) == set(fields.split())


def test_date_filter_is_pushed_down_to_raw_scan(cluster, odd_dir, plan_of):
    plan = plan_of(discover_queries()["conversion_trends"](cluster, odd_dir))
    assert "GreaterThanOrEqual(date,20241120)" in plan


def test_date_partitioned_input_supports_pruning_and_streaming(
    cluster, odd_dir, tmp_path, plan_of
):
    writer = read_input(cluster, odd_dir, "web_sessions").write.partitionBy("date")
    writer.parquet(input_path(tmp_path, "web_sessions"))
    trends_df = discover_queries()["conversion_trends"](cluster, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*>= 20241120", plan_of(trends_df))
    assert_matches_sql(trends_df, "conversion_trends", odd_dir)
    streamed_df = discover_queries()["stream_product_sales"](cluster, str(tmp_path))
    assert_matches_sql(streamed_df, "stream_product_sales", odd_dir)


def test_stored_facts_are_pruned_by_date_and_action(cluster, odd_dir, plan_of):
    source = DerivedStar.of_folder(cluster, odd_dir)
    star = store_star(source, Warehouse(cluster), ["fact_transactions"])
    recent_df = purchases(star, ["quantity"], date(2025, 5, 1))
    expected = {
        f"period={day}"
        for day in star.days("fact_transactions")
        if day >= date(2025, 5, 1)
    }
    assert (
        expected
        and {path.split("/")[-2] for path in recent_df.inputFiles()} == expected
    )
    assert "EqualTo(action_type,6)" in plan_of(recent_df)


def test_session_updates_are_applied_without_shuffling_the_export(
    cluster, odd_dir, plan_of
):
    inputs = (
        read_input(cluster, odd_dir, name)
        for name in ("web_sessions", "session_updates")
    )
    assert "hashpartitioning(fullVisitorId" not in plan_of(
        apply_session_updates(*inputs)
    )


@pytest.mark.parametrize("name", FACTS)
def test_facts_are_repartitioned_by_date_before_deriving_ids(
    cluster, odd_dir, plan_of, name
):
    star = DerivedStar.of_folder(cluster, odd_dir)
    _, pre_shuffle = plan_of(star.read_by_date(name)).split(
        "Exchange hashpartitioning(date_id"
    )
    assert not re.search("md5|session_id", pre_shuffle)
    assert_same_rows(star.read_by_date(name).collect(), star.read(name).collect())


@pytest.mark.parametrize("name", ["top_customers"])
def test_top_n_queries_avoid_global_sort(cluster, odd_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](cluster, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["monthly_channel_sessions", "catalog_sales_match", "cohort_revenue"]
)
def test_queries_do_not_force_broadcast_of_growing_tables(
    cluster, odd_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](cluster, odd_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
