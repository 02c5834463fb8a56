"""Read raw inputs from a data directory containing one ``<name>.parquet`` per input."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from footfall.operators.flatten import PRODUCT_FIELDS, session_rows
from footfall.sources.files import Location
from footfall.sources.schemas import INPUT_SCHEMAS, session_schema

# End date of the session export. Named queries use it as the default as-of date so that their
# results are reproducible.
CLOSING_DATE = date(2025, 5, 20)


def input_path(data_dir: str, name: str) -> str:
    """Return an input's path, which may be a single Parquet file or a directory of shards."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all shards of an input using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def _narrow_session_schema(product_fields: Sequence[str]) -> str:
    # Spark prunes unused session and hit fields automatically, but not fields in nested arrays.
    return session_schema(
        [PRODUCT_FIELDS[name] for name in ("product_id", *product_fields)]
    )


def read_session_rows(
    spark: SparkSession, data_dir: str, *product_fields: str
) -> DataFrame:
    """Read sessions as flat rows, pruning product entries to the SKU and ``product_fields``."""
    reader = spark.read.schema(_narrow_session_schema(product_fields))
    return session_rows(reader.parquet(input_path(data_dir, "web_sessions")))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    product_fields: Sequence[str] | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the shards of an input as a stream, in arrival order.

    For the session export, ``product_fields`` prunes product entries to the SKU and those fields.
    """
    path = input_path(data_dir, name)
    if not Location(spark, path).is_folder():
        # The streaming file source requires a directory or a glob, so wrap the name in braces.
        path = input_path(data_dir, f"{{{name}}}")
    use_full_schema = product_fields is None
    schema = (
        INPUT_SCHEMAS[name]
        if use_full_schema
        else _narrow_session_schema(product_fields)
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark silently skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash an input's file paths, sizes and modification times without opening any files."""
    listing = spark.read.format("binaryFile").load(input_path(data_dir, name))
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.agg(concat_ws(":", count("*"), F.hex(digest))).first()[0]
