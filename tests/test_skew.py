"""Test hot key detection and check that skew handling preserves results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from footfall.operators.skew import detect_hot_keys, salted_join, with_group_total
from tests.comparing import assert_same_rows
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session, values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and a few keys are null."""
    session = make_spark_session(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    )
    return session.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 9) AS key"
    )


def test_only_high_frequency_keys_are_hot(rows):
    assert values(
        rows.filter(detect_hot_keys(rows, "key")).select("key").distinct()
    ) == [0]
    assert detect_hot_keys(rows, "id") is None


def test_sampling_detects_hot_keys_in_large_table(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN NULL ELSE id % 25 + 1 END AS key"
    df = spark.range(3_000_000).selectExpr(key_expr)
    assert values(df.filter(detect_hot_keys(df, "key")).distinct()) == [0]
    assert df.filter(~detect_hot_keys(df, "key")).count() == 1_000_000


def test_small_table_has_no_hot_keys(spark):
    assert detect_hot_keys(spark.range(100).withColumn("key", lit(1)), "key") is None


def test_salted_join_matches_plain_join_and_reduces_skew(rows):
    lookup_df = rows.sparkSession.range(600).selectExpr(
        "id % 300 AS key", "id AS detail"
    )
    salted_df = salted_join(
        rows, lookup_df, ["key"], "id", detect_hot_keys(rows, "key")
    )
    unsalted_df = rows.join(lookup_df, "key")
    assert_same_rows(salted_df.collect(), unsalted_df.collect())

    def get_max_partition_size(df):
        return max(values(df.groupBy(spark_partition_id()).count(), "count"))

    assert get_max_partition_size(salted_df) < get_max_partition_size(unsalted_df) / 4


@pytest.mark.parametrize("kept", ["key >= 0", "key > 0"])
def test_group_totals_match_window_sum_with_or_without_hot_key(rows, kept):
    totals_df = with_group_total(rows.filter(kept), "key", "total", F.sum("id"))
    expected_df = rows.filter(kept).withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df.collect(), expected_df.collect())
