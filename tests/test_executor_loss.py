"""Test that results are unchanged when simulated executor loss repeatedly drops shuffle output."""

from footfall.registry import discover_queries
from tests.comparing import assert_matches_sql
from tests.interrupting import simulate_executor_loss
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session

# Queries that rely on partition IDs, run iteratively, or write tables in multiple steps.
QUERIES = [
    "dim_user_history",
    "channel_attribution",
    "product_families",
    "monthly_traffic_refresh",
    "stream_visitor_activity",
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, pool, odd_dir):
    def check_query(query_name):
        result_df = discover_queries()[query_name](
            make_spark_session(spark, CLUSTER_LIKE_SETTINGS), odd_dir
        )
        assert_matches_sql(result_df, query_name, odd_dir)

    futures = [pool.submit(check_query, query_name) for query_name in QUERIES]
    simulate_executor_loss(spark, futures)
    for future in futures:
        future.result()
