"""Corpus table helpers and settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from footfall.llm.quality import QualityModel, fit_quality
from footfall.sources.inputs import input_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents in ``data_dir``, excluding the holdout."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality(docs_df, labels_df.filter(~is_held_out()))
