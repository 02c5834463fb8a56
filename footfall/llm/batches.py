"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.tables import pack_other_columns
from footfall.sources.scratch import Scratch

Columns = Mapping[str, Any]

# Target input size per call of a batch function, in bytes of text or list elements.
SLICE_SIZE = 2**21

_shipping = Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = Scratch(spark).folder / "footfall-code.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.address())
        _shipped_to.add(sc.applicationId)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(values: Any, lengths: Any) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_tuples(batches: Iterable[pa.RecordBatch], *col_names: str) -> Iterator[tuple]:
    """Yield the given columns of each row as a tuple, converting to Python in small chunks."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
            yield from zip(*(chunk[name].to_pylist() for name in col_names))


def _iter_slices(batch: pa.RecordBatch, size_col: str) -> Iterator[pa.RecordBatch]:
    column = batch[size_col]
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_SIZE, return_index=True)
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_output_schema(
    df: DataFrame, keep_cols: Iterable[str], added_ddl: str
) -> StructType:
    """Build a nullable schema from ``keep_cols`` of ``df``, followed by the ``added_ddl`` fields."""
    return StructType(
        [*(df.schema[name] for name in keep_cols), *_parse_schema(added_ddl)]
    ).toNullable()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the columns it yields."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(_parse_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``SLICE_SIZE`` of ``size_col`` data."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, _iter_slices(batch, size_col))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(_parse_schema(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
) -> DataFrame:
    """Add the columns that ``func`` computes for each row of ``input_col``, without a shuffle."""
    added_cols = _parse_schema(added_ddl).names
    packed_df = df.select(
        pack_other_columns(df, added_cols).alias("row"), input_col.alias("value")
    )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {"row": batch["row"], **func(batch["value"])}

    result_df = map_slices(
        packed_df,
        "value",
        process_batch,
        build_output_schema(packed_df, ["row"], added_ddl),
    )
    return result_df.select("row.*", *added_cols)
