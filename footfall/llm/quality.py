"""Score text quality by comparing compressed sizes under two zstandard dictionaries."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from footfall.llm.batches import Columns, sanitize_text, with_computed_columns
from footfall.llm.calibration import Calibration, fit_platt_scaling
from footfall.llm.tables import Workspace, bounded_sample

DICTIONARY_BYTES = 2**16
COMPRESSION_LEVEL = 3
# Compress in windows so that back-references within a long text do not outweigh the dictionaries.
WINDOW_BYTES = 256
# Very short texts compress under neither dictionary, so smooth each score with a prior worth this
# many bytes of typical text.
PRIOR_BYTES = 64
CALIBRATION_FRACTION = 1 / 3


def _split_into_windows(text: bytes) -> Iterator[bytes]:
    count = -(-len(text) // WINDOW_BYTES)
    return (
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    if sum(map(len, texts)) <= DICTIONARY_BYTES // 8:
        # Not enough data to train on; zstandard also accepts raw content as a dictionary.
        return b"\n".join(texts)
    samples = [window for text in texts for window in _split_into_windows(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_into_windows(text)))) for text in texts],
        np.int64,
    )


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(cls, examples: Sequence[tuple[bytes, bool]]) -> "Dictionaries":
        """Train one dictionary per class, dropping lines shared across texts as boilerplate."""
        doc_freq = Counter(
            line for text, _ in examples for line in set(text.split(b"\n"))
        )
        class_texts: tuple[list[bytes], list[bytes]] = ([], [])
        for text, is_good in examples:
            class_texts[is_good].append(
                b"\n".join(x for x in text.split(b"\n") if doc_freq[x] == 1)
            )
        return cls(*map(_train_dictionary, class_texts))

    def measure(self, texts: pa.Array) -> Columns:
        """Return each text's ``size`` and bytes ``saved`` by the good dictionary over the bad."""
        data = texts.cast(pa.binary()).to_pylist()
        saved = _compressed_sizes(self.bad, data) - _compressed_sizes(self.good, data)
        return {"saved": saved, "size": np.fromiter(map(len, data), np.int64)}


def _saving_per_byte(saved: np.ndarray, size: np.ndarray, typical: float) -> np.ndarray:
    return (saved + typical * PRIOR_BYTES) / (size + PRIOR_BYTES)


@dataclass(frozen=True)
class QualityModel:
    dictionaries: Dictionaries
    typical_saving: float
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, without a shuffle.

        The score depends only on the text, so duplicates score equally. Null or empty text scores 0.
        """
        return with_computed_columns(
            docs, sanitize_text(text_col), self._scores, "score double"
        )

    def _scores(self, texts: pa.Array) -> Columns:
        metrics = self.dictionaries.measure(texts)
        savings = _saving_per_byte(**metrics, typical=self.typical_saving)
        return {"score": self.calibration.probability(savings) * (metrics["size"] > 0)}


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample distinct (``text``, ``is_good``) pairs, shuffling only ids to select them."""
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
        .filter("lowest = highest")
        .select("id", (col("lowest") == 1).alias("is_good"))
    )
    sampled_labels = bounded_sample(
        consistent_labels.join(docs.select("id").distinct(), "id"), sample_rows
    )
    sample = (
        docs.join(broadcast(sampled_labels), "id")
        .filter("text != ''")
        .drop("id")
        .distinct()
    )
    return sample.withColumn("draw", xxhash64("text"))


def _sample_excerpt(max_chars: int) -> Column:
    max_offset = greatest(length("text") - max_chars, lit(0))
    return substr(
        "text", (pmod("draw", max_offset + 1) + 1).cast("int"), lit(max_chars)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 6000,
    excerpt_chars: int = 4096,
) -> QualityModel:
    """Fit a model on at most ``sample_rows`` hash-sampled documents labelled 1 (good) or 0 (bad).

    Two thirds of the sample train the dictionaries, each contributing up to ``excerpt_chars`` from
    a random offset. The rest are held out and measured in full to calibrate the score. Null or
    conflicting labels, null ids and empty texts are ignored. Without labels, every non-empty text
    scores 0.5.
    """
    docs = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.keep(_sample_labelled_docs(docs, labels, sample_rows))
        is_calibration = pmod("draw", 1000) < 1000 * CALIBRATION_FRACTION
        excerpts = sample.filter(~is_calibration).withColumn(
            "text", _sample_excerpt(excerpt_chars)
        )
        examples = excerpts.orderBy("draw").limit(sample_rows).collect()
        dictionaries = Dictionaries.train(
            [(row.text.encode(), row.is_good) for row in examples]
        )
        metrics = with_computed_columns(
            sample.filter(is_calibration),
            col("text"),
            dictionaries.measure,
            "saved long, size long",
        )
        held_out = (
            metrics.orderBy("draw").select("saved", "size", "is_good").take(sample_rows)
        )

    saved, size, is_good = np.array(held_out, float).reshape(-1, 3).T
    median_saving = float(np.median(saved / size)) if held_out else 0.0
    calibration = fit_platt_scaling(
        _saving_per_byte(saved, size, median_saving), is_good
    )
    return QualityModel(dictionaries, median_saving, calibration)
