"""Named Parquet tables under a single root directory.

Spark's overwrite mode deletes the old data before the new data is in place, so a failure mid-write
can lose a table. Here every write goes to its own directory and is then committed by a small
manifest that lists the table's current directories::

    <root>/fact_sessions/load-<id>/period=2025-05-01/part-*.parquet
    <root>/fact_sessions/manifests/0000000002.json

Commits are atomic, so readers never see a partial write, and no data is ever deleted. Each table
supports one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id
from pyspark.sql.types import StructType

from footfall.functions.dates import is_in_dates
from footfall.session import default_settings
from footfall.sources.files import Location
from footfall.sources.scratch import Scratch
from footfall.sources.views import create_or_replace_view

# Key of the manifest marker that records the version of a table's last full overwrite.
BUILD = "build"

_DATABASES_DIR = "_databases"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Fact tables are mostly hashes and IDs. Zstandard halves their size; Snappy cannot compress them.
_WRITE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_PARTITIONED_WRITE_SETTINGS = _WRITE_SETTINGS | {
    # Daily partitions add per-directory overhead, so even small writes use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Avoid spills: each task sorts its rows by date, at about ten times their compressed size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table."""

    schema: dict
    dated_by: str | None
    version: int = 0
    token: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)

    def folders_of(self, dates: Collection[date]) -> list[str]:
        target_dates = set(dates)
        return [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) in target_dates
        ]


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date]:
    """Collect a column's distinct dates to the driver. The result is small: one value per day."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def is_clustered(df: DataFrame, date_col: str) -> bool:
    """Return whether an unshuffled, date-partitioned write would use all cores and make few files.

    Data clustered by date produces one file per date, plus one for each task that ends mid-date.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_dates = df.select(spark_partition_id().alias("task"), date_col)
    counts = (count("*"), count_distinct("task"), count_distinct(date_col))
    with default_settings(df.sparkSession, _PARTITIONED_WRITE_SETTINGS):
        if task_dates.rdd.getNumPartitions() < cores:
            return False
        num_files, num_tasks, num_dates = task_dates.distinct().agg(*counts).first()
    return num_tasks >= cores and num_files <= num_tasks + num_dates


def _parse_partition_date(folder: str) -> date | None:
    _, separator, period = folder.partition("=")
    return date.fromisoformat(period) if separator else None


class Warehouse:
    """Tables stored under ``root``, or under a scratch directory if no root is given.

    Tables with a ``dated_by`` column are partitioned by day, so a correction rewrites only the
    affected dates.

    A write may pass an idempotency ``token``, such as a streaming batch ID. The write is skipped if
    the table's last write used the same token, which makes retries safe.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root) if root else Scratch(spark).folder
        # A previous load may have stopped after committing a write but before refreshing its views.
        for name in self.tables() if self._databases() else []:
            self._update_views(name)

    def exists(self, name: str) -> bool:
        return self._manifest_file(name, 1).exists()

    def is_blank(self, name: str) -> bool:
        """Return whether the table has no data files, as after ``create``. Runs no Spark job."""
        return not self._manifest(name).folders

    def tables(self) -> list[str]:
        return [name for name in self.root.names() if self.exists(name)]

    def version(self, name: str) -> int:
        """Return the table's current version (its number of commits), or 0 if it does not exist."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(name, version).exists()

        # Versions are contiguous, so an exponential search avoids listing a stream's many manifests.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def has_applied(self, name: str, token: str | None) -> bool:
        """Return whether the table's last write used ``token``."""
        return (
            token is not None
            and self.exists(name)
            and self._manifest(name).token == token
        )

    def days(self, name: str) -> set[date]:
        """Return the dates for which a partitioned table has rows. Runs no Spark job."""
        return set(map(_parse_partition_date, self._manifest(name).folders))

    def mark(self, name: str, key: str) -> int:
        """Return a marker recorded since the table's last full overwrite, or 0 if it is unset."""
        return self._manifest(name).marks.get(key, 0)

    def read(
        self, name: str, since: date | None = None, through: date | None = None
    ) -> DataFrame:
        """Read a table within an inclusive date range, pruning other partitions before listing."""
        manifest = self._manifest(name)
        folders, predicate = manifest.folders, lit(True)
        if since:
            folders = [
                folder for folder in folders if _parse_partition_date(folder) >= since
            ]
            predicate &= col(manifest.dated_by) >= since
        if through:
            folders = [
                folder for folder in folders if _parse_partition_date(folder) <= through
            ]
            predicate &= col(manifest.dated_by) <= through
        return self._load(name, manifest, folders).filter(predicate)

    def read_days(self, name: str, dates: Collection[date]) -> DataFrame:
        """Read a table for the given dates, pruning other partitions before listing."""
        manifest = self._manifest(name)
        df = self._load(name, manifest, manifest.folders_of(dates))
        return df.filter(is_in_dates(manifest.dated_by, dates))

    def register_views(
        self, names: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Register tables (all by default) as temporary views and return their DataFrames."""
        views = {name: self.read(name) for name in names or self.tables()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def export_views(self, database: str) -> None:
        """Create a persistent catalog view for every table. Later writes refresh the views."""
        if not database.isidentifier():
            raise ValueError(f"{database!r} is no plain database name")
        if database not in self._databases():
            (self.root / f"{_DATABASES_DIR}/{database}/exported").write_text("")
        for name in self.tables():
            self._update_views(name)

    def create(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self._publish(name, Manifest(schema.jsonValue(), dated_by), [], None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        dated_by: str | None = None,
        token: str | None = None,
        shuffle: bool = True,
    ) -> None:
        """Create or replace a table, partitioned by the date column ``dated_by`` if given.

        Unless ``shuffle`` is false, a partitioned write first repartitions by date. Otherwise every
        task could write a small file for each of hundreds of dates.
        """
        if self.has_applied(name, token):
            return
        version = self.version(name)
        manifest = Manifest(
            df.schema.jsonValue(), dated_by, version, marks={BUILD: version + 1}
        )
        self._publish(name, manifest, self._write(name, manifest, df, shuffle), token)

    def append(
        self, name: str, df: DataFrame, token: str | None = None, **marks: int
    ) -> None:
        """Append rows to a table and record the load's progress ``marks`` in the same commit."""
        if self.has_applied(name, token):
            return
        manifest = self._manifest(name)
        folders = manifest.folders + self._write(name, manifest, df)
        self._publish(
            name, replace(manifest, marks=manifest.marks | marks), folders, token
        )

    def replace_days(
        self,
        name: str,
        dates: Collection[date],
        df: DataFrame,
        token: str | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, which may leave some of them empty.

        Other partitions are not rewritten, and rows of ``df`` with other dates are ignored.
        """
        if not dates or self.has_applied(name, token):
            return
        manifest = self._manifest(name)
        replaced = set(manifest.folders_of(dates))
        df = df.filter(is_in_dates(manifest.dated_by, dates))
        retained = [folder for folder in manifest.folders if folder not in replaced]
        self._publish(
            name, manifest, retained + self._write(name, manifest, df, shuffle), token
        )

    def compact(self, name: str) -> None:
        """Compact the partitions that repeated appends have fragmented across directories."""
        manifest = self._manifest(name)
        counts = Counter(map(_parse_partition_date, manifest.folders))
        fragmented = [
            folder
            for folder in manifest.folders
            if counts[_parse_partition_date(folder)] > 1
        ]
        retained = [
            folder
            for folder in manifest.folders
            if counts[_parse_partition_date(folder)] == 1
        ]
        if fragmented:
            compacted = self._write(
                name, manifest, self._load(name, manifest, fragmented), shuffle=True
            )
            self._publish(name, manifest, retained + compacted, manifest.token)

    def superseded(self, name: str) -> list[str]:
        """List unreferenced directories, which a retention job can delete between writes."""
        manifest = self._manifest(name)
        load_dirs = [
            entry for entry in (self.root / name).names() if entry.startswith("load-")
        ]
        written = {
            folder
            for load_dir in load_dirs
            for folder in self._folders(name, manifest, load_dir)
        }
        return [
            f"{self.root.path}/{name}/{folder}"
            for folder in sorted(written - set(manifest.folders))
        ]

    def _manifest_file(self, name: str, version: int) -> Location:
        return self.root / f"{name}/manifests/{version:010d}.json"

    def _manifest(self, name: str) -> Manifest:
        version = self.version(name)
        if not version:
            raise LookupError(f"no table {name} in {self.root.path}")
        return Manifest(**json.loads(self._manifest_file(name, version).read_text()))

    def _databases(self) -> list[str]:
        return (self.root / _DATABASES_DIR).names()

    def _update_views(self, name: str) -> None:
        for database in [] if name.startswith("_") else self._databases():
            manifest = self._manifest(name)
            database_dir = self.root / f"{_DATABASES_DIR}/{database}"
            schema = StructType.fromJson(manifest.schema)
            create_or_replace_view(
                database_dir,
                self.root / name,
                manifest.version,
                schema,
                manifest.folders,
            )

    def _load(
        self, name: str, manifest: Manifest, folders: Collection[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        # List files with one task per core instead of one task per directory.
        cores = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {_LISTING_PARALLELISM_SETTING: cores}):
            df = reader.parquet(
                *(f"{self.root.path}/{name}/{folder}" for folder in folders)
            )
        # limit(0) lets the optimizer eliminate joins and unions with an empty table.
        return df if folders else df.limit(0)

    def _write(
        self, name: str, manifest: Manifest, df: DataFrame, shuffle: bool = True
    ) -> list[str]:
        load_dir = f"load-{uuid4().hex}"
        df = df.select(*StructType.fromJson(manifest.schema).names)
        writer = df.write
        if manifest.dated_by:
            df = df.withColumn("period", col(manifest.dated_by))
            df = df.hint("rebalance", "period") if shuffle else df
            writer = df.write.partitionBy("period")
        with default_settings(
            self.spark,
            _PARTITIONED_WRITE_SETTINGS if manifest.dated_by else _WRITE_SETTINGS,
        ):
            writer.parquet(f"{self.root.path}/{name}/{load_dir}")
        return self._folders(name, manifest, load_dir)

    def _folders(self, name: str, manifest: Manifest, load_dir: str) -> list[str]:
        if not manifest.dated_by:
            return [load_dir]
        return [
            f"{load_dir}/{period}"
            for period in (self.root / f"{name}/{load_dir}").names()
        ]

    def _publish(
        self, name: str, base: Manifest, folders: list[str], token: str | None
    ) -> None:
        manifest = replace(base, version=base.version + 1, folders=folders, token=token)
        temp_file = self.root / f"{name}/manifests/_{uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(manifest)))
        temp_file.publish_as(self._manifest_file(name, manifest.version))
        log.info(
            "published version %d of %s in %s", manifest.version, name, self.root.path
        )
        self._update_views(name)
