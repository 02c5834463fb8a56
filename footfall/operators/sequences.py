"""Running totals, lag and lead over sequences that may be too large for a single task.

A window function processes all rows of a key in one task. This module splits the rows of hot keys
into similarly sized blocks and processes them in parallel. Only one summary row per block is
combined to carry values across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from footfall.functions.exact import coalesce_zero
from footfall.operators.skew import get_shuffle_partitions
from footfall.sources.scratch import Scratch

BLOCK_COL = "_block"
_UNSPLIT_BLOCK = -1


def _split_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str], is_hot: Column, scratch: Scratch
) -> DataFrame:
    """Range-partition hot-key rows into blocks, materialized to keep block IDs stable across reads."""
    partitioned = df.filter(is_hot).repartitionByRange(
        get_shuffle_partitions(df), key, *order_by
    )
    hot_blocks = scratch.keep(partitioned.withColumn(BLOCK_COL, spark_partition_id()))
    return (
        df.filter(~is_hot)
        .withColumn(BLOCK_COL, lit(_UNSPLIT_BLOCK))
        .unionByName(hot_blocks)
    )


def walk(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_hot: Column | None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns per key, ordered by ``order_by`` ascending.

    ``totals`` defines running sums, which include the current row. ``previous`` and ``following``
    define lag and lead columns, which ignore nulls.

    Keys must not be null, and ``is_hot`` is a predicate on them as returned by ``detect_hot_keys``.
    The result retains its blocks, so another call with the same ordering needs no further split or
    shuffle. Blocks are stored in ``scratch`` if given, and otherwise until the application ends.
    """
    if is_hot is not None and BLOCK_COL not in df.columns:
        df = _split_hot_keys(
            df, key, order_by, is_hot, scratch or Scratch(df.sparkSession)
        )
    sum_cols = {name: coalesce_zero(expr) for name, expr in (totals or {}).items()}
    previous, following = previous or {}, following or {}
    df = df.withColumns({**sum_cols, **previous, **following})

    def build_window_exprs(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            **{name: F.sum(name).over(running_window) for name in sum_cols},
            **{
                name: F.expr(f"lag({name}) IGNORE NULLS").over(window)
                for name in previous
            },
            **{
                name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in following
            },
        }

    if is_hot is None:
        return df.withColumns(
            build_window_exprs(Window.partitionBy(key).orderBy(*order_by))
        )

    def build_sort_key(name: str) -> Column:
        return when(col(name).isNotNull(), struct(*order_by))

    hot_blocks = df.filter(col(BLOCK_COL) != _UNSPLIT_BLOCK).groupBy(key, BLOCK_COL)
    block_summaries = hot_blocks.agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(max_by(name, build_sort_key(name)).alias(name) for name in previous),
        *(min_by(name, build_sort_key(name)).alias(name) for name in following),
    )
    cross_block_exprs = build_window_exprs(
        Window.partitionBy(key).orderBy(BLOCK_COL), frame_end=-1
    )
    carry = struct(
        *(expr.alias(name) for name, expr in cross_block_exprs.items())
    ).alias("_carry")
    merged_exprs = {
        name: col(name) + coalesce_zero(f"_carry.{name}") for name in sum_cols
    } | {name: coalesce(name, f"_carry.{name}") for name in (*previous, *following)}
    return (
        df.withColumns(
            build_window_exprs(Window.partitionBy(key, BLOCK_COL).orderBy(*order_by))
        )
        .join(block_summaries.select(key, BLOCK_COL, carry), [key, BLOCK_COL], "left")
        .withColumns(merged_exprs)
        .drop("_carry")
    )
