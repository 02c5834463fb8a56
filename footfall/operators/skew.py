"""Data skew handling: hot key detection, salted joins and skew-aware group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MAX_SALTS = 1024
MAX_HOT_KEYS = 10_000
# Expected sample count of the smallest hot key, which estimates its size to within about 7%.
MIN_HOT_SAMPLE_COUNT = 200
# Keys with fewer rows than this are small enough for a single task.
MIN_HOT_ROWS_SETTING = "spark.footfall.minHotRows"
DEFAULT_MIN_HOT_ROWS = "100000"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salts per hot key: one per shuffle partition, up to ``MAX_SALTS``."""
    return min(get_shuffle_partitions(df), MAX_SALTS)


def detect_hot_keys_by_column(df: DataFrame, *keys: str) -> list[Column | None]:
    """Return a predicate matching the hot keys of each column, or None if the column has none.

    A key is hot if it has too many rows for one task. Keys are counted eagerly, in a single sample
    of just these columns, and only affect partitioning, never results. A hot key must account for
    more than ``1 / MAX_HOT_KEYS`` of the rows, which bounds how many are collected to the driver.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, DEFAULT_MIN_HOT_ROWS)
    )
    row_count = df.count()
    if row_count < min_hot_rows:
        return [None] * len(keys)
    threshold = max(min_hot_rows, row_count // MAX_HOT_KEYS + 1)
    sample_threshold = min(threshold, MIN_HOT_SAMPLE_COUNT)
    sample = df.select(*keys).sample(sample_threshold / threshold, seed=0)
    key_counts = sample.groupingSets([[key] for key in keys], *keys).count()
    frequent_keys = key_counts.filter(col("count") >= sample_threshold).collect()
    hot_values = (
        [row[key] for row in frequent_keys if row[key] is not None] for key in keys
    )
    return [
        col(key).isin(values) if values else None
        for key, values in zip(keys, hot_values)
    ]


def detect_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return the hot key predicate for a single column. See ``detect_hot_keys_by_column``."""
    return detect_hot_keys_by_column(df, key)[0]


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    hot: Column | None,
    salts: Column | int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join by salting the hot keys of ``skewed`` and replicating the matching ``lookup`` rows.

    Supports inner, left and anti joins. The ``hot`` predicate and the salt count ``salts`` must
    depend only on the join keys.
    """
    if hot is None:
        return skewed.join(lookup, list(keys), how)
    salt_count = when(
        hot, get_salt_count(skewed) if salts is None else salts
    ).otherwise(1)
    salted = skewed.withColumn(
        "_salt", pmod(xxhash64(salt_col), salt_count).cast("int")
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_total(
    df: DataFrame, key: str, output_col: str, agg_expr: Column
) -> DataFrame:
    """Add the per-group aggregate ``agg_expr`` to each row. Keys must not be null.

    Regular keys use a window function. Hot keys use a broadcast join, so their rows are not
    shuffled. ``df`` is scanned more than once and should come from a materialized table.
    """
    window_agg = agg_expr.over(Window.partitionBy(key))
    is_hot = detect_hot_keys(df, key)
    if is_hot is None:
        return df.withColumn(output_col, window_agg)
    hot_totals = df.filter(is_hot).groupBy(key).agg(agg_expr.alias(output_col))
    hot_rows = df.filter(is_hot).join(
        broadcast(hot_totals), key
    )  # broadcasts at most MAX_HOT_KEYS rows
    return df.filter(~is_hot).withColumn(output_col, window_agg).unionByName(hot_rows)
