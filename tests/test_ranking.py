"""Compare distributed ranks, ntiles and medians with single-task reference implementations."""

import statistics
from random import Random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, ntile

from footfall.operators import ranking
from tests.comparing import assert_same_rows
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session, table, values


@pytest.fixture
def cluster(spark):
    return make_spark_session(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "7"}
    )


def test_collects_every_rank_across_range_partitions(cluster):
    numbers = Random(1).sample(range(1000), 60)
    df = table(cluster, "x int", [(number,) for number in numbers])
    ranked_rows = ranking.collect_rows_at_ranks(
        df, lambda count: list(range(1, count + 1))
    )
    assert [row.x for row in ranked_rows] == sorted(numbers)


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 3), (1, 3), (2, 3), (4, 3), (500, 3), (500, 7)]
)
def test_ntiles_match_window_function(cluster, count, tiles):
    rng = Random(count)
    users = [
        (str(user), rng.choice([None, 1, 1, 1, 1, 2]), rng.choice([None, rng.random()]))
        for user in range(count)
    ]
    df = table(cluster, "user string, tied bigint, spread double", users)
    measures = {"by_tied": "tied", "by_spread": "spread"}
    windows = {
        name: ntile(tiles).over(Window.orderBy(m, "user"))
        for name, m in measures.items()
    }
    ntiles_df = ranking.with_ntiles(df, tiles, measures, "user")
    assert_same_rows(ntiles_df.collect(), df.withColumns(windows).collect())


@pytest.mark.parametrize("count", [1, 3, 203])
def test_equal_values_get_equal_scores(cluster, count):
    amounts = Random(count).choices([-1, 0, 0, 0, 2, 3, 5, 8, 13], k=count)
    df = table(cluster, "user int, amount int", list(enumerate(amounts)))
    scored_df = ranking.with_quantile_scores(df, 5, {"score": "amount"}, "user")
    expected = [
        1 + 5 * sum(other < amount for other in amounts) // count for amount in amounts
    ]
    assert values(scored_df.orderBy("user"), "score") == expected


def test_medians_are_exact(cluster):
    rng = Random(5)
    groups = {
        "one": [7],
        "far apart": [-5, 10**9],
        "one block": [100_001, 100_002, 100_004, 100_009],
        "tied": [3] * 50 + [4] * 50,
        None: [rng.randrange(90_000, 99_000) for _ in range(400)],
        "odd": [rng.randrange(-50, 50) for _ in range(301)],
    }
    pairs = [(key, n) for key, numbers in groups.items() for n in [*numbers, None]]
    df = table(cluster, "key string, n bigint", [*pairs, ("blank", None)])
    expected = {key: statistics.median(numbers) for key, numbers in groups.items()}
    assert dict(values(ranking.compute_medians(df, "key", "n"))) == expected


def test_tied_values_share_their_mean_rank(cluster):
    numbers = Random(2).choices([-2.5, 0.0, 0.0, 1.0, 1.001, 900.0], k=80)
    df = table(cluster, "key string, x double", [("k", number) for number in numbers])
    ranks = values(ranking.compute_mean_ranks(df, "key", "x", lit(1)), "x", "rank")
    assert dict(ranks) == dict(zip(numbers, pd.Series(numbers).rank()))


def test_keeps_latest_version_per_key(spark):
    versions = [("a", 1, 9), ("a", 2, 1), ("a", 2, 3), ("b", 1, 1)]
    df = table(spark, "key string, day int, number int", versions)
    latest_df = ranking.latest_per_key(df, ["key"], ["day", "number"])
    assert_same_rows(latest_df.collect(), [("a", 2, 3), ("b", 1, 1)])
