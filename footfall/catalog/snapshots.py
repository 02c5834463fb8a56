"""Read and write catalogue snapshots as newline-delimited JSON.

A snapshot is a folder named after its run, such as ``products/products_2025-05-20_02-08-25.json``.
Each load appends a batch of part files, so tasks can read and write a snapshot in parallel.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substring_index,
    to_json,
    translate,
    try_parse_json,
)
from pyspark.sql.types import StructType

from footfall.functions.json_values import get_typed_field
from footfall.operators.merging import anti_join
from footfall.session import run_concurrently
from footfall.sources.files import Location
from footfall.sources.schemas import CATALOG_PRODUCT
from footfall.sources.scratch import Scratch

SNAPSHOT_FOLDER = "products"
# Path to the source ids within a batch. Readers skip names with a leading underscore.
SOURCE_IDS_PATH = "_sources/ids"

# Maps each product field path to its flattened column name.
PRODUCT_COLUMNS = {
    "id": "id",
    "title": "title",
    "price": "price",
    "description": "description",
    "category": "category",
    "image": "image",
    "rating.rate": "rating_rate",
    "rating.count": "rating_count",
}

log = logging.getLogger(__name__)


def flatten_product() -> list[Column]:
    """Return the product columns with the rating struct flattened."""
    return [col(path).alias(name) for path, name in PRODUCT_COLUMNS.items()]


def _folder_name(run_at: Column) -> Column:
    # Cast to string because formatting functions depend on the session time zone.
    timestamp = translate(run_at.cast("string"), " :", "_-")
    return concat(lit("products_"), substring_index(timestamp, ".", 1), lit(".json"))


def _list_batches(root: Location, snapshot_name: str) -> list[Location]:
    snapshot = root / f"{SNAPSHOT_FOLDER}/{snapshot_name}"
    return [snapshot / batch for batch in snapshot.names()]


def _filter_new_lines(lines: DataFrame, root: Location, scratch: Scratch) -> DataFrame:
    """Return the lines whose source has not yet been written to their snapshot."""
    if not (root / SNAPSHOT_FOLDER).names():
        return lines
    names = [row["name"] for row in lines.select("name").distinct().collect()]
    id_paths = [
        (batch / SOURCE_IDS_PATH).path
        for name in names
        for batch in _list_batches(root, name)
    ]
    existing_sources = root.spark.read.schema(
        "snapshot string, source_id long"
    ).parquet(*id_paths)
    join_keys = ["name", "source_id"]
    return scratch.keep(anti_join(lines, existing_sources.toDF(*join_keys), join_keys))


def write_snapshots(lines: DataFrame, root: Location) -> None:
    """Write rows of ``run_at``, ``source_id`` and ``line`` to their run's snapshot exactly once.

    Pass all lines of a source, such as a fetched page, in one call. New sources are staged as a
    batch along with their ids, and a single rename publishes both. Late-arriving pages are
    appended, while reruns, restarts and other jobs with the same pages add nothing. If two jobs
    append to a snapshot concurrently, the second to commit fails.
    """
    snapshot_lines = lines.select(
        _folder_name(col("run_at")).alias("name"), "source_id", "line"
    )
    batch_counts = {
        name: len(_list_batches(root, name))
        for name in (root / SNAPSHOT_FOLDER).names()
    }
    with Scratch(root.spark, parent=f"{root.path}/_staging") as scratch:
        new_lines = _filter_new_lines(snapshot_lines, root, scratch)
        sources = new_lines.select(
            "name", col("name").alias("snapshot"), "source_id"
        ).distinct()
        lines_dir = scratch.folder / "lines"
        sources_dir = scratch.folder / "sources"
        run_concurrently(
            root.spark,
            lambda: new_lines.drop("source_id")
            .write.partitionBy("name")
            .text(lines_dir.path),
            lambda: sources.write.partitionBy("name").parquet(sources_dir.path),
        )
        for partition in lines_dir.names():
            name = partition.removeprefix("name=")
            target = (
                root / f"{SNAPSHOT_FOLDER}/{name}/batch-{batch_counts.get(name, 0):05d}"
            )
            (sources_dir / partition).publish_as(
                lines_dir / f"{partition}/{SOURCE_IDS_PATH}"
            )
            (lines_dir / partition).publish_as(target)
            log.info("published %s", target.path)


def export_products(products: DataFrame, root: Location) -> None:
    """Write typed product rows as one snapshot per ``snapshot_at``, including null fields."""
    product = F.struct(*StructType.fromDDL(CATALOG_PRODUCT).names)
    line = to_json(product, {"ignoreNullFields": "false"})
    lines = products.select("snapshot_at", "line_id", line).toDF(
        "run_at", "source_id", "line"
    )
    write_snapshots(lines, root)


def _load(reader: DataFrameReader, root: Location) -> DataFrame:
    folder = root / SNAPSHOT_FOLDER
    df = reader.option("recursiveFileLookup", True).load(
        [f"{folder.path}/{name}" for name in folder.names()]
    )
    relative_path = substring_index("_metadata.file_path", f"/{SNAPSHOT_FOLDER}/", -1)
    name = concat(lit(f"{SNAPSHOT_FOLDER}/"), substring_index(relative_path, "/", 1))
    return df.select(name.alias("snapshot_name"), "*")


def read_snapshot_lines(root: Location) -> DataFrame:
    """Read all stored lines as ``snapshot_name`` and ``line``."""
    return _load(root.spark.read.format("text").schema("line string"), root)


def read_exported_products(root: Location) -> DataFrame:
    """Read snapshots with the product schema, failing on any line that does not conform."""
    reader = (
        root.spark.read.format("json")
        .schema(CATALOG_PRODUCT)
        .option("mode", "FAILFAST")
    )
    return _load(reader, root).select("snapshot_name", *flatten_product())


def read_fetched_products(root: Location) -> DataFrame:
    """Read snapshots of raw service data permissively, returning one row per line.

    A field of the wrong JSON type becomes null without affecting other fields. A line that is not
    a JSON object becomes a row of nulls.
    """
    schema = StructType.fromDDL(CATALOG_PRODUCT)

    def extract_field(path: str) -> Column:
        data_type = reduce(
            lambda struct, name: struct[name].dataType, path.split("."), schema
        )
        return get_typed_field(col("value"), path, data_type.simpleString())

    parsed = read_snapshot_lines(root).withColumn("value", try_parse_json("line"))
    return parsed.select(
        "snapshot_name",
        *(extract_field(path).alias(name) for path, name in PRODUCT_COLUMNS.items()),
    )
