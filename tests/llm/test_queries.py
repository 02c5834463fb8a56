"""Test corpus queries against their reference SQL and under repeated executor loss."""

import pytest

from footfall.crosscheck import has_statement
from footfall.registry import discover_queries
from tests.comparing import assert_matches_sql
from tests.interrupting import simulate_executor_loss
from tests.llm.corpora import collect_multiset
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session

QUERIES = discover_queries(["llm"])


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, small_dir, name):
    result = QUERIES[name](make_spark_session(spark, CLUSTER_LIKE_SETTINGS), small_dir)
    assert_matches_sql(result, name, small_dir)


def test_results_are_unchanged_after_losing_all_shuffle_output(spark, pool, tiny_dir):
    def run_query(name):
        return collect_multiset(
            QUERIES[name](make_spark_session(spark, CLUSTER_LIKE_SETTINGS), tiny_dir),
            "*",
        )

    shuffle_queries = [
        "near_duplicate_groups",
        "repeated_passages",
        "packed_pieces",
        "main_texts",
    ]
    expected = list(pool.map(run_query, shuffle_queries))
    futures = [pool.submit(run_query, name) for name in shuffle_queries]
    simulate_executor_loss(spark, futures)
    assert [future.result() for future in futures] == expected
