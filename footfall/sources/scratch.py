"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets several steps reuse it and protects it from
executor loss.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return context.getCheckpointDir()


class Scratch:
    """A temporary directory, deleted when its ``with`` block exits or at application shutdown."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.folder = Location(
            spark, f"{parent or get_checkpoint_dir(spark)}/footfall-{uuid4().hex}"
        )
        self.folder.file_system.mkdirs(self.folder.hadoop_path)
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.folder.file_system.delete(self.folder.hadoop_path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and return a DataFrame that reads it."""
        path = f"{self.folder.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch space that is retained until application shutdown."""
    return Scratch(df.sparkSession).keep(df)
