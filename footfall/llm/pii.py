"""Detect and redact PII using rules and a gradient-boosted candidate classifier.

Strict rules match the unambiguous cases. High-recall patterns generate additional candidate spans,
which boosted trees score on format and context. Candidates are then filtered by per-kind thresholds
tuned on held-out examples.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, regexp_replace, substr

from footfall.llm.batches import Columns, sanitize_text, with_computed_columns
from footfall.llm.boosting import BoostedTrees
from footfall.llm.calibration import Calibration, fit_platt_scaling
from footfall.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    RULES,
    Span,
    features,
    find,
)
from footfall.llm.pii_examples import LabelledExample, generate_synthetic_examples
from footfall.llm.tables import bounded_sample

TREES, DEPTH = 60, 5
CANDIDATES_PER_CALL = 20_000
CONTEXT_SAMPLE_CHARS = 160
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision``, or 1.0 if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _spans_match(left: Span, right: Span) -> bool:
    overlap = min(left.end, right.end) - max(left.start, right.start)
    union = max(left.end, right.end) - min(left.start, right.start)
    return left.kind == right.kind and overlap >= 0.8 * union


def _select_spans(
    text: str, certain: Sequence[Span], scored: Iterable[tuple[float, Span]]
) -> list[tuple]:
    """Return all rule matches and the best non-overlapping candidates, sorted by kind and start."""
    selected = [(*span, True) for span in certain]
    covered = np.zeros(len(text), bool)
    for span in certain:
        covered[span.start : span.end] = True
    for _, span in sorted(scored, reverse=True):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append((*span, False))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _redact(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[LabelledExample], precision: float = 0.97
    ) -> "PiiModel":
        """Train on two thirds of the examples, then calibrate and tune thresholds on the rest."""
        texts = pa.array([example.text for example in examples], pa.string())
        candidates = list(find(texts, CANDIDATE_GENERATORS))
        held_out = np.array([row_idx % 3 == 2 for row_idx, _, _ in candidates], bool)
        if held_out.all():
            raise ValueError("the examples hold no candidate spans to learn from")
        feature_matrix = np.array(
            [features(text, span) for _, text, span in candidates], float
        )
        kinds = np.array([span.kind for _, _, span in candidates])
        labels = np.array(
            [
                any(_spans_match(span, x) for x in examples[row_idx].spans)
                for row_idx, _, span in candidates
            ]
        )
        trees = BoostedTrees.fit(
            feature_matrix[~held_out], labels[~held_out], TREES, DEPTH
        )
        margins, labels, kinds = (
            trees.margins(feature_matrix[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        calibration = fit_platt_scaling(margins, labels)
        probabilities = calibration.probability(margins)
        thresholds = [
            _find_threshold(probabilities[kinds == k], labels[kinds == k], precision)
            for k in PII_KINDS
        ]
        return cls(trees, calibration, dict(zip(PII_KINDS, thresholds)))

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Scan each text in full and add the detected PII ``spans`` and the ``redacted`` text.

        Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_rule``
        flag. Rule matches are always kept, even when different kinds overlap. In ``redacted``, spans
        are replaced with tags such as ``[EMAIL]``. A null or empty text yields no spans and an empty
        string. Rows are processed independently with no shuffle, preserving duplicates and null ids.
        """
        return with_computed_columns(
            docs,
            sanitize_text(text_col),
            self.scan,
            f"{_SPANS_SCHEMA}, redacted string",
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Compute the output columns of ``redact`` for one batch."""
        rule_spans = [[] for _ in range(len(texts))]
        scored_spans = [[] for _ in range(len(texts))]
        for row_idx, _, span in find(texts, RULES):
            rule_spans[row_idx].append(span)
        candidates = find(texts, CANDIDATE_GENERATORS)
        while batch := list(islice(candidates, CANDIDATES_PER_CALL)):
            feature_matrix = np.array(
                [features(text, span) for _, text, span in batch], float
            )
            probabilities = self.calibration.probability(
                self.trees.margins(feature_matrix)
            )
            for (row_idx, _, span), probability in zip(batch, probabilities):
                if probability >= self.thresholds[span.kind]:
                    scored_spans[row_idx].append((probability, span))
        strings = texts.to_pylist()
        spans = list(map(_select_spans, strings, rule_spans, scored_spans))
        return {"spans": spans, "redacted": list(map(_redact, strings, spans))}


def fit_on_synthetic(
    docs: DataFrame,
    text_col: str = "text",
    sample_rows: int = 1000,
    num_examples: int = 9000,
) -> PiiModel:
    """Train on synthetic PII injected into excerpts of at most ``sample_rows`` unlabelled documents.

    Words containing a digit or ``@`` are removed from the excerpts, as they might be real PII.
    """
    text = sanitize_text(text_col)
    excerpt = substr(text, (length(text) / 2).cast("int"), lit(CONTEXT_SAMPLE_CHARS))
    sample = bounded_sample(docs.select(excerpt.alias("text")), sample_rows)
    cleaned = sample.select(regexp_replace("text", r"\S*[0-9@]\S*", ""))
    contexts = [row[0] for row in cleaned.collect()]
    return PiiModel.fit(list(generate_synthetic_examples(contexts, num_examples)))
