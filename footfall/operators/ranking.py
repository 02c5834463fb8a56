"""Exact ranks, ntiles and medians without sorting the whole dataset in a single task."""

import sys
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    floor,
    isnan,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    row_number,
    signum,
    spark_partition_id,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType

from footfall.functions.exact import coalesce_zero
from footfall.operators.sequences import walk
from footfall.operators.skew import detect_hot_keys
from footfall.sources.scratch import Scratch

# Maps a row count to the 1-based ranks to select.
RankSelector = Callable[[int], list[int]]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, so large groups are reduced before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``version_cols``."""
    newest_first = [desc(name) for name in version_cols]
    return top_per_group(df, keys, newest_first, 1, "_rank").drop("_rank")


def collect_rows_at_ranks(df: DataFrame, rank_selector: RankSelector) -> list[Row]:
    """Collect the rows at a few selected ranks, ordered by all columns ascending, nulls first.

    Rows are range-partitioned, sorted and numbered within each partition. The partition sizes then
    map each rank to a row ID. The last column should be unique, so that a heavily skewed value is
    still spread across many partitions.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    with Scratch(df.sparkSession) as scratch:
        indexed = scratch.keep(df.orderBy(*df.columns).withColumns(position_cols))
        partition_stats = sorted(
            indexed.groupBy("_range").agg(F.min("_place"), count("*")).collect()
        )
        if not partition_stats:
            return []
        _, first_row_ids, partition_sizes = zip(*partition_stats)
        offsets = [0, *accumulate(partition_sizes)]

        def get_row_id(rank: int) -> int:
            partition_idx = bisect_left(offsets, rank) - 1
            return first_row_ids[partition_idx] + rank - offsets[partition_idx] - 1

        row_ids = [get_row_id(rank) for rank in rank_selector(offsets[-1])]
        rows_by_id = {
            row["_place"]: row
            for row in indexed.filter(col("_place").isin(row_ids)).collect()
        }
        return [rows_by_id[row_id] for row_id in row_ids]


def _coarse_bucket(df: DataFrame, col_name: str) -> Column:
    """Map a column's values to monotonically non-decreasing bucket IDs, nulls first."""
    data_type = df.schema[col_name].dataType
    bucket = lit(0)
    if isinstance(data_type, DateType):
        bucket = unix_date(col_name)
    elif isinstance(data_type, NumericType):
        bucket = when(isnan(col_name), sys.maxsize).otherwise(
            _magnitude_bucket(col_name)
        )
    return when(col(col_name).isNull(), -sys.maxsize - 1).otherwise(bucket)


def _find_cut_points(
    df: DataFrame,
    measures: Sequence[str],
    tie_breaker: str,
    rank_selector: RankSelector,
) -> dict[str, list[Column]]:
    """Return each measure's value and tie-breaker at the selected ranks, as literal structs.

    The per-measure rankings are concatenated. A coarse histogram, whose size is bounded by the
    value range, locates the buckets containing the ranks. Only those buckets are sorted, in a
    single sort for all measures.
    """
    buckets = array(*(_coarse_bucket(df, name) for name in measures))
    bucketed = df.select("*", posexplode(buckets).alias("_measure", "_block"))
    histogram = sorted(bucketed.groupBy("_measure", "_block").count().collect())
    offsets = [0, *accumulate(size for *_, size in histogram)]
    row_count = offsets[-1] // len(measures)
    dtypes = dict(df.dtypes)
    cut_points = {name: [] for name in measures}
    if not row_count:
        return cut_points

    ranks = [
        i * row_count + rank
        for i in range(len(measures))
        for rank in rank_selector(row_count)
    ]
    bucket_indices = [bisect_left(offsets, rank) - 1 for rank in ranks]
    skipped_counts = list(
        accumulate(
            0 if i in bucket_indices else row[2] for i, row in enumerate(histogram)
        )
    )
    predicates = (
        "_measure = {} AND _block = {}".format(*histogram[i]) for i in bucket_indices
    )
    measure_idx = col("_measure")
    stacked = bucketed.filter(" OR ".join(predicates)).select(
        measure_idx,
        *(
            when(measure_idx == i, col(name)).alias(name)
            for i, name in enumerate(measures)
        ),
        tie_breaker,
    )
    for row in collect_rows_at_ranks(
        stacked,
        lambda _: [rank - skipped_counts[i] for rank, i in zip(ranks, bucket_indices)],
    ):
        measure = measures[row["_measure"]]
        fields = (
            lit(row[name]).cast(dtypes[name]).alias(name)
            for name in (measure, tie_breaker)
        )
        cut_points[measure].append(struct(*fields))
    return cut_points


def _bucketize(value: Column, bounds: Sequence[Column]) -> Column:
    return sum(((value > bound).cast("int") for bound in bounds), lit(1))


def with_ntiles(
    df: DataFrame, num_tiles: int, measures: Mapping[str, str], tie_breaker: str
) -> DataFrame:
    """Add ``NTILE(num_tiles) OVER (ORDER BY measure NULLS FIRST, tie_breaker)`` for each measure.

    Eagerly reads ``df`` to find the upper bound of each tile. Rows are assigned to tiles by
    comparison with those bounds, so the result needs no shuffle or join.
    """

    def get_boundary_ranks(row_count: int) -> list[int]:
        tile_size, remainder = divmod(row_count, num_tiles)
        return [tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)]

    cut_points = _find_cut_points(
        df, list(measures.values()), tie_breaker, get_boundary_ranks
    )
    return df.withColumns(
        {
            output_col: _bucketize(struct(measure, tie_breaker), cut_points[measure])
            for output_col, measure in measures.items()
        }
    )


def with_quantile_scores(
    df: DataFrame, num_levels: int, measures: Mapping[str, str], tie_breaker: str
) -> DataFrame:
    """Add ``1 + floor(num_levels * fraction of rows with a smaller value)`` for each measure.

    Unlike with ntiles, tied values get the same score. The measures must not be null.
    """

    def get_boundary_ranks(row_count: int) -> list[int]:
        return [
            (level * row_count + num_levels - 1) // num_levels
            for level in range(1, num_levels)
        ]

    cut_points = _find_cut_points(
        df, list(measures.values()), tie_breaker, get_boundary_ranks
    )
    return df.withColumns(
        {
            output_col: _bucketize(
                col(measure), [point[measure] for point in cut_points[measure]]
            )
            for output_col, measure in measures.items()
        }
    )


def compute_mean_ranks(
    df: DataFrame, key: str, value_col: str, weight: Column
) -> DataFrame:
    """Return each group's distinct non-null values with their ``rank``, averaged over ties."""
    value_counts = df.groupBy(key, value_col).agg(F.sum(weight).alias("copies"))
    ranked = walk(
        value_counts,
        key,
        [value_col],
        detect_hot_keys(df, key),
        totals={"last_rank": col("copies")},
    )
    return ranked.select(
        key, value_col, (col("last_rank") - (col("copies") - 1) / 2).alias("rank")
    )


def _magnitude_bucket(col_name: str) -> Column:
    """Map numbers to ascending log-scale buckets about 0.4% wide, so any range needs few buckets."""
    value = col(col_name).cast("double")
    # A non-nullable bucket avoids an inferred filter on one join side, so both reuse one shuffle.
    return coalesce_zero(floor(signum(value) * log1p(F.abs(value)) * 256))


def _filter_median_parts(histogram: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Keep the one or two bins containing rank ``middle``, making it relative to each bin's start."""
    offset = F.sum("copies").over(ordered_window) - col("copies")
    contains_median = (col("middle") > 0) & (col("middle") < col("copies") + 1)
    return histogram.withColumn("middle", col("middle") - offset).filter(
        contains_median
    )


def compute_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values. Null keys form one group.

    A coarse histogram locates the buckets containing the median, and only those are sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("block", _magnitude_bucket(value_col))
    )
    group_window = Window.partitionBy(key)
    histogram = value_counts.groupBy(key, "block").agg(F.sum("copies").alias("copies"))
    median_buckets = _filter_median_parts(
        histogram.withColumn("middle", (F.sum("copies").over(group_window) + 1) / 2),
        group_window.orderBy("block"),
    ).select(
        col(key).alias("central_key"), col("block").alias("central_block"), "middle"
    )

    same_group = col(key).eqNullSafe(col("central_key"))
    candidates = value_counts.join(
        median_buckets, same_group & (col("block") == col("central_block"))
    )
    middle_values = _filter_median_parts(
        candidates, Window.partitionBy(key, "block").orderBy(value_col)
    )
    return middle_values.groupBy(key).agg(avg(value_col).alias("median"))
