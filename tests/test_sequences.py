"""Compare running totals and lag/lead values with a Python loop, with and without key splitting."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from footfall.operators.sequences import BLOCK_COL, walk
from tests.comparing import assert_same_rows
from tests.samples import table, values


@pytest.mark.parametrize("hot", [None, "key = 'long'", "true"])
def test_splitting_keys_into_blocks_preserves_results(spark, hot):
    rng = Random(3)
    sequences = {
        "long": [rng.choice([None] * 5 + [rng.randrange(-9, 9)]) for _ in range(200)],
        "short": [4, None, 5],
        "single": [1],
        "blank": [None] * 9,
    }
    rows, expected = [], []
    for key, items in sequences.items():
        for i, item in enumerate(items):
            preceding = [None, *(n for n in items[:i] if n is not None)]
            following = [*(n for n in items[i + 1 :] if n is not None), None]
            rows.append((key, i, item))
            expected.append(
                (key, i, sum(preceding[1:]) + (item or 0), preceding[-1], following[0])
            )
    rng.shuffle(rows)

    item = col("item")
    result_df = walk(
        table(spark, "key string, at int, item int", rows),
        "key",
        ["at"],
        hot and expr(hot),
        totals={"total": item},
        previous={"before": item},
        following={"after": item},
    )
    assert_same_rows(
        values(result_df, "key", "at", "total", "before", "after"), expected
    )


def test_hot_key_is_split_evenly_when_timestamps_are_identical(spark):
    df = spark.range(8000).selectExpr("'robot' AS key", "0 AS second", "id")
    result_df = walk(
        df, "key", ["second", "id"], lit(True), totals={"position": lit(1)}
    )
    assert result_df.filter("position != id + 1").isEmpty()
    assert max(values(result_df.groupBy(BLOCK_COL).count(), "count")) < 1500
