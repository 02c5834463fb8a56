"""Shared helpers for the corpus operators: intermediate tables, fingerprints and salted joins."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    explode,
    greatest,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.session import default_settings
from footfall.sources.scratch import Scratch

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Small row groups limit writer memory and let many tasks read one file in parallel.
    "parquet.block.size": str(16 * 2**20),
}


class Workspace(Scratch):
    """Shared scratch space that frees a step's shuffle files as soon as its table is written."""

    def keep(self, df: DataFrame) -> DataFrame:
        with default_settings(self.spark, _WRITE_SETTINGS):
            return super().keep(df)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared scratch storage, where it stays until the application ends."""
    return Workspace(df.sparkSession).keep(df)


def fingerprint(*cols: Column | str) -> Column:
    """Return a 16-byte hash of the columns for use as a join or grouping key."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def count_buckets(total_size: Column, bucket_size: int) -> Column:
    """Return the number of buckets of ``bucket_size`` needed for ``total_size``, at least one."""
    return greatest(ceil(total_size / bucket_size), lit(1)).cast("int")


def hash_bucket(n_buckets: Column | str, *cols: Column | str) -> Column:
    """Hash the columns to a bucket id, so that assignment is deterministic across task retries."""
    return pmod(xxhash64(*cols), n_buckets).cast("int")


def explode_buckets(n_buckets: Column) -> Column:
    """Replicate a row once per bucket id."""
    return explode(sequence(lit(0), n_buckets - 1))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, downsampling before the sort."""
    row_hash = xxhash64(*df.columns)
    modulus = max(df.count() // (2 * max_rows), 1)
    return (
        df.filter(pmod(row_hash, modulus) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted so that dots are not parsed as field access."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def pack_other_columns(df: DataFrame, exclude: Iterable[str]) -> Column:
    """Pack all columns not in ``exclude`` into a struct to avoid clashes with temporary columns."""
    return struct(*quoted_column_names(df.drop(*exclude)))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def spread_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Join a materialized table to a lookup with unique keys, salting hot keys by ``salt_by``."""
    return salted_join(
        df,
        disable_broadcast(lookup),
        [join_key],
        salt_by,
        detect_hot_keys(df, join_key),
    )
