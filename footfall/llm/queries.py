"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from footfall.llm import bpe, packing
from footfall.llm.corpus import (
    BYTE_TOKENIZER,
    END_ID,
    MIN_QUALITY,
    WORD_TOKENIZER,
    is_held_out,
    train_quality_model,
    read_table,
)
from footfall.llm.embedding_dedup import cluster_by_embedding
from footfall.llm.jaccard import cluster_by_jaccard
from footfall.llm.neighbours import CodeIndex
from footfall.llm.pii import fit_on_synthetic
from footfall.llm.pii_candidates import RULES
from footfall.llm.repeats import PASSAGE_WORDS, remove_repeats
from footfall.llm.token_counts import count_tokens
from footfall.llm.wrappers import extract_main_text

TOKEN_LIMIT = 512


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), WORD_TOKENIZER)
    return bpe.decode(encoded, WORD_TOKENIZER).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, BYTE_TOKENIZER).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated passages of at least 400 bytes.

    A repeated passage of over 50 words is retained if it is under 400 bytes. ``n_repeated_words``
    counts the words in all repeated passages of over 50 words, whether or not they are removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_repeated_words = expr(
        "aggregate(word_spans, 0L, (total, run) -> total + run.end - run.start)"
    )
    return remove_repeats(docs, mark_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_by_jaccard(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_model(spark, data_dir).score(docs)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9, its cluster and a representative flag."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return cluster_by_embedding(vectors).drop("embedding")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return CodeIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), count=5
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_matches(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    redacted = fit_on_synthetic(docs).redact(docs)
    return redacted.select(
        "doc_id",
        *(count_rule_matches(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
