"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and processes the full text without truncation. All
stages except the last return ``COLUMNS`` and update ``n_chars`` when they modify the text. Extra
columns are dropped regardless of name, nulls in columns other than ``text`` are preserved, and
empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from footfall.cli import main
from footfall.llm import packing
from footfall.llm.corpus import (
    END_ID,
    MIN_QUALITY,
    WORD_TOKENIZER,
    train_quality_model,
    read_table,
)
from footfall.llm.jaccard import deduplicate_by_jaccard
from footfall.llm.pii import fit_on_synthetic
from footfall.llm.repeats import is_long_passage, remove_repeats
from footfall.llm.tables import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A 51-word passage reaches this size even at an average of only three letters per word.
MIN_REPEAT_BYTES = 200


def _replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update ``text`` and ``n_chars`` only for documents with non-empty ``spans``."""
    has_spans = size("spans") > 0
    docs = docs.withColumn("text", when(has_spans, new_text).otherwise(col("text")))
    n_chars = when(has_spans, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    scored_docs = train_quality_model(spark, sf_dir).score(docs.select(*COLUMNS))
    return scored_docs.filter(col("score") >= MIN_QUALITY).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest ID, even if that row is duplicated.

    Null, empty and blank texts are not treated as duplicates and are kept.
    """
    return deduplicate_by_jaccard(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages that exceed 50 words or reach 400 bytes, keeping shorter ones.

    A document is dropped only if the removal empties it, so texts that were already null or empty
    are kept. Duplicate rows count as repeats of each other.
    """
    docs = docs.select(*COLUMNS)
    deduped = remove_repeats(
        docs, MIN_REPEAT_BYTES, as_text=True, should_cut=is_long_passage
    )
    return _replace_text(
        deduped.filter("size(spans) = 0 OR length(kept) > 0"), col("kept")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, including null and empty texts."""
    return _replace_text(
        fit_on_synthetic(docs).redact(docs.select(*COLUMNS)), col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return each chunk with its token IDs and position in a 4,096-token sequence.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    chunks = packing.tokenize_into_pieces(docs, WORD_TOKENIZER, END_ID)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs=[run])
