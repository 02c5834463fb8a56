"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash of
the n-grams inside it, so equal windows have equal anchors. A segment is a run of consecutive windows
with the same anchor. Partitioning segments by anchor co-locates all occurrences of a window in one
shard, so the per-shard suffix arrays never need merging. A segment whose anchor occurs only once
cannot contain a repeat, so most of a corpus is never sorted. A segment that recurs within a text is
emitted once, with the spans it covers in that text.

Word-level windows are partitioned in the same way, using each word's hash as one symbol.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from footfall.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    map_slices,
    build_output_schema,
    iter_tuples,
)
from footfall.llm.suffix_array import permuted_lcp, build_suffix_array
from footfall.llm.tables import (
    Workspace,
    fingerprint,
    disable_broadcast,
    pack_other_columns,
    spread_join,
    materialize,
)
from footfall.operators.sifting import split_by_key_bitmap

_SPANS_TYPE = "array<struct<start: long, end: long>>"
SPANS_SCHEMA = f"spans {_SPANS_TYPE}"
PASSAGE_WORDS = 51
# Texts are hashed in chunks of this many windows, which also bounds the segment size.
STRIDE_WINDOWS = 8192
_HASH_BASE = 0x9E3779B97F4A7C15


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _deduplicate_segments(
    digests: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> tuple[list[int], list[int], list[list | None]]:
    """Return each distinct segment's first index, count and merged spans (None if it is unique)."""
    indices_by_digest = defaultdict(list)
    for index, digest in enumerate(digests):
        indices_by_digest[digest].append(index)
    groups = indices_by_digest.values()
    runs = [
        list(zip(*_merge_spans(starts[x], ends[x]))) if len(x) > 1 else None
        for x in groups
    ]
    return [group[0] for group in groups], list(map(len, groups)), runs


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeated windows in a DataFrame with ``key``, ``data`` and ``copies`` columns."""

    window: int
    anchor_places: int
    shard_bytes: int

    def spans(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the repeated ``spans`` for each ``key`` that has any. Spans may overlap."""
        texts = texts.filter(length("data") >= self.window)
        occurrences = workspace.keep(self._shared_segments(texts, workspace))
        segment_counts = occurrences.groupBy("anchor", "segment", "size").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("first"),
        )
        segment_spans = self._segment_spans(
            workspace.keep(segment_counts), texts, workspace
        )
        joined = spread_join(
            occurrences,
            workspace.keep(segment_spans.toDF("segment", "spans")),
            "segment",
            "key",
        )
        shift_expr = "transform(spans, s -> struct(start + s.start AS start, start + s.end AS end))"
        text_spans = coalesce("recurrences", expr(shift_expr))
        return joined.groupBy("key").agg(
            flatten(collect_set(text_spans)).alias("spans")
        )

    def _shared_segments(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        added_fields = "anchor long, segment binary, start int, size int, sightings int"
        schema = build_output_schema(
            texts, ["key", "copies"], f"{added_fields}, recurrences {_SPANS_TYPE}"
        )
        segments = workspace.keep(map_slices(texts, "data", self._cut, schema))
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(expr("sightings * copies")).alias("seen")
        )
        repeated_anchors = workspace.keep(
            anchor_counts.filter("seen > 1").select("anchor")
        )
        return spread_join(
            segments.drop("sightings"), repeated_anchors, "anchor", "key"
        )

    def _fetched_segments(
        self, segment_counts: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Fetch the bytes of each distinct segment once, from its first occurrence."""
        request = struct("anchor", "segment", "copies", "load", "first.start", "size")
        requests = collect_list(request).alias("requests")
        requests_by_key = workspace.keep(
            segment_counts.groupBy("first.key").agg(requests)
        )
        source_texts = split_by_key_bitmap(texts, requests_by_key, "key")[0].join(
            disable_broadcast(requests_by_key), "key"
        )
        schema = "anchor long, key binary, data binary, copies long, load long"
        return map_slices(
            source_texts, "data", self._requested_segments, schema
        ).distinct()

    def _requested_segments(self, batch: pa.RecordBatch) -> Columns:
        texts = batch["data"].to_pylist()
        counts = batch["requests"].value_lengths().to_pylist()
        anchors, keys, copies, loads, starts, sizes = (
            batch["requests"].flatten().flatten()
        )
        ranges = zip(starts.to_pylist(), sizes.to_pylist())
        data = []
        for text, count in zip(texts, counts):
            data += self._excerpts(text, islice(ranges, count))
        return {
            "anchor": anchors,
            "key": keys,
            "data": data,
            "copies": copies,
            "load": loads,
        }

    def _segment_spans(
        self, segment_counts: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Find the repeated spans in each segment by sorting the shards.

        Hot anchors that exceed one shard are first split using longer anchors. In the worst case
        the anchor grows to the whole window, at which point its segments are identical. If every
        segment of an anchor has duplicates, they are repeated in full and skip the shard search.
        """
        load = when(F.min("copies") > 1, 0).otherwise(F.sum("size"))
        anchor_loads = workspace.keep(
            segment_counts.groupBy("anchor").agg(load.alias("load"))
        )
        with_load = spread_join(segment_counts, anchor_loads, "anchor", "segment")
        full_span_expr = "array(struct(0L AS start, bigint(size) AS end)) AS spans"
        duplicate_spans = with_load.filter("load = 0").selectExpr(
            "segment AS key", full_span_expr
        )
        segments = workspace.keep(
            self._fetched_segments(with_load.filter("load > 0"), texts, workspace)
        )
        is_hot = col("load") > self.shard_bytes
        if self.anchor_places == 1 or anchor_loads.filter(is_hot).isEmpty():
            return duplicate_spans.union(self._sorted_spans(segments))
        refined_search = replace(self, anchor_places=max(self.anchor_places // 8, 1))
        hot_spans = refined_search.spans(
            segments.filter(is_hot).select("key", "data", "copies"), workspace
        )
        return duplicate_spans.union(
            self._sorted_spans(segments.filter(~is_hot))
        ).union(hot_spans)

    def _sorted_spans(self, segments: DataFrame) -> DataFrame:
        partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
        return map_partitions(
            partitioned, self._search_shards, f"key binary, {SPANS_SCHEMA}"
        )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        size = STRIDE_WINDOWS + self.window
        powers, inverse_powers = (
            np.cumprod(np.full(size, base, np.uint64)) for base in bases
        )
        return powers, inverse_powers * np.uint64(_HASH_BASE)

    def _anchored_runs(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start offset, its anchor and the anchor's count in ``symbols``."""
        powers, inverse_powers = self._powers
        ngram_size = self.window - self.anchor_places + 1
        sums = np.append(np.uint64(0), np.cumsum(symbols * powers[: len(symbols)]))
        minima = hashes = (sums[ngram_size:] - sums[:-ngram_size]) * inverse_powers[
            : len(sums) - ngram_size
        ]
        width = 1
        while step := min(width, self.anchor_places - width):
            minima = np.minimum(minima[step:], minima[:-step])
            width = width + step
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        anchors = minima[starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        return (
            starts,
            anchors,
            candidates.searchsorted(anchors, "right")
            - candidates.searchsorted(anchors),
        )

    def _cut(self, batch: pa.RecordBatch) -> Columns:
        fields = [np.zeros((6, 0), np.int64)]
        segments = []
        recurrences = []
        for row, symbols in enumerate(map(self._symbols, batch["data"].to_pylist())):
            for offset in range(0, len(symbols) - self.window + 1, STRIDE_WINDOWS):
                chunk = symbols[offset : offset + STRIDE_WINDOWS + self.window - 1]
                starts, anchors, anchor_counts = self._anchored_runs(chunk)
                ends = np.append(starts[1:] + self.window - 1, len(chunk))
                bounds = zip(starts.tolist(), ends.tolist())
                digests = [xxh3_128_digest(chunk[start:end]) for start, end in bounds]
                first_indices, counts, runs = _deduplicate_segments(
                    digests, offset + starts, offset + ends
                )
                segments += [digests[index] for index in first_indices]
                recurrences += runs
                values = np.array(
                    [
                        anchors.view(np.int64),
                        offset + starts,
                        ends - starts,
                        anchor_counts,
                    ]
                )
                fields.append(
                    (
                        np.full(len(first_indices), row),
                        counts,
                        *values[:, first_indices],
                    )
                )
        rows, counts, *values = map(np.concatenate, zip(*fields))
        return {
            "key": batch["key"].take(rows),
            "copies": batch["copies"].to_numpy()[rows] * counts,
            "segment": segments,
            "recurrences": recurrences,
            **dict(zip(("anchor", "start", "size", "sightings"), values)),
        }

    def _search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, size = [], 0
        for _, group in groupby(
            iter_tuples(batches, "anchor", "key", "data", "copies"), itemgetter(0)
        ):
            for _, key, data, copies in group:
                symbols = self._symbols(data)
                shard.append((key, symbols, copies))
                size += len(symbols)
            if size >= self.shard_bytes:
                yield self._search_shard(*zip(*shard))
                shard, size = [], 0
        if shard:
            yield self._search_shard(*zip(*shard))

    def _search_shard(self, keys: tuple, segments: tuple, copies: tuple) -> Columns:
        """Count the occurrences of each window and return the repeated spans per segment."""
        symbols = np.concatenate(segments)
        sizes = np.fromiter(map(len, segments), np.int64)
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        # A window that crosses a segment boundary is not real text, so it gets zero weight.
        weights = np.repeat(copies, sizes) * (
            np.arange(len(symbols)) + self.window <= ends[segment_ids]
        )

        group_ids = self._window_groups(symbols)
        repeat_starts = np.flatnonzero(
            (weights > 0) & (np.bincount(group_ids, weights) > 1)[group_ids]
        )

        # Pad by one position between segments so that spans of adjacent segments are not merged.
        offsets = ends - sizes + np.arange(len(sizes))
        padded_starts = repeat_starts + segment_ids[repeat_starts]
        span_starts, span_ends = _merge_spans(
            padded_starts, padded_starts + self.window
        )
        span_segments = offsets.searchsorted(span_starts, "right") - 1
        bounds = [
            span_starts - offsets[span_segments],
            span_ends - offsets[span_segments],
        ]
        matched_segments, counts = np.unique(span_segments, return_counts=True)
        spans = to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), counts
        )
        return {"key": pa.array(keys).take(matched_segments), "spans": spans}

    @staticmethod
    def _symbols(data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.uint8)

    @staticmethod
    def _excerpts(data: bytes, ranges: Iterable[tuple[int, int]]) -> list[bytes]:
        return [data[start : start + size] for start, size in ranges]

    def _window_groups(self, symbols: np.ndarray) -> np.ndarray:
        """Assign equal windows the same group id. They are adjacent in the suffix array."""
        data = symbols.tobytes()
        suffix_array = build_suffix_array(data)
        group_ids = np.empty(len(data), np.int64)
        group_ids[suffix_array] = np.cumsum(
            (permuted_lcp(data, suffix_array) < self.window)[suffix_array]
        )
        return group_ids


class _WordRepeatSearch(_RepeatSearch):
    """Repeat search with windows, segments, shards and spans measured in words instead of bytes."""

    @staticmethod
    def _symbols(data: bytes) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)

    @staticmethod
    def _excerpts(data: bytes, ranges: Iterable[tuple[int, int]]) -> list[bytes]:
        words = data.split()
        return [b" ".join(words[start : start + size]) for start, size in ranges]

    def _window_groups(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.convolve(symbols, self._powers[0][: self.window])[self.window - 1 :]
        return np.unique(hashes, return_inverse=True)[1]


def _find_spans(
    texts: DataFrame, search_cls: type[_RepeatSearch], window: int, shard_bytes: int
) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        return materialize(
            search_cls(window, max(window * 3 // 4, 1), shard_bytes).spans(
                texts, workspace
            )
        )


def _text_to_bytes(text: Column) -> Column:
    return coalesce(text.cast("binary"), lit(b"")).alias("data")


def is_long_passage(
    run: bytes, min_words: int = PASSAGE_WORDS, min_bytes: int = 400
) -> bool:
    """Return whether ``run`` meets the word or byte minimum, since not every script uses spaces."""
    return len(run) >= min_bytes or len(run.split()) >= min_words


def _maximal_runs(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    return list(
        zip(*_merge_spans(*(field.to_numpy() for field in spans.values.flatten())))
    )


def _remove_spans(
    as_text: bool, should_cut: Callable[[bytes], bool], batch: pa.RecordBatch
) -> Columns:
    removed_spans, cleaned_texts = [], []
    for data, spans in zip(batch["data"].to_pylist(), batch["spans"]):
        runs = [
            (start, end)
            for start, end in _maximal_runs(spans)
            if should_cut(data[start:end])
        ]
        bounds = [0, *chain.from_iterable(runs), len(data)]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        removed_spans.append(runs)
        if as_text:
            cleaned_texts.append(
                "".join(part.decode(errors="ignore") for part in parts)
            )
        else:
            cleaned_texts.append(b"".join(parts))
    columns = {"row": batch["row"], "spans": removed_spans, "kept": cleaned_texts}
    if "word_spans" in batch.schema.names:
        columns["word_spans"] = list(map(_maximal_runs, batch["word_spans"]))
    return columns


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_text: bool = False,
    should_cut: Callable[[bytes], bool] = bool,
    shard_bytes: int = 2**19,
    mark_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds ``spans``, the merged removed spans as end-exclusive UTF-8 byte offsets, and ``kept``, the
    remaining bytes. With ``as_text``, ``kept`` is a string and characters split by a span are
    dropped. ``should_cut`` receives the bytes of each merged span and can return False to retain
    it; by default all spans are removed.

    Setting ``mark_words`` also adds ``word_spans``: the merged spans of repeated sequences of at
    least that many words, regardless of byte length. These are word offsets, with words delimited
    by any run of ASCII whitespace. Word spans are only reported and do not affect removal.

    All occurrences are removed, including repeats within a single text, and matches never cross
    texts. A null or empty text yields an empty ``kept``. Each row is a separate text regardless of
    its id, so duplicate rows count as repeats of each other.
    """
    key = fingerprint(id_col, text_col).alias("key")
    texts = docs.select(
        key, _text_to_bytes(col(text_col)), lit(1).cast("long").alias("copies")
    )
    spans = _find_spans(texts, _RepeatSearch, min_bytes, shard_bytes)
    added_fields = f"{SPANS_SCHEMA}, kept {'string' if as_text else 'binary'}"
    word_cols = []
    if mark_words:
        added_fields = f"{added_fields}, word_spans {_SPANS_TYPE}"
        word_cols = ["word_spans"]
        word_spans = _find_spans(
            texts, _WordRepeatSearch, mark_words, shard_bytes
        ).toDF("key", *word_cols)
        spans = materialize(spans.join(disable_broadcast(word_spans), "key", "full"))
    rows = docs.select(
        key, pack_other_columns(docs, ["spans", "kept", *word_cols]).alias("row")
    )
    candidates, unmatched = split_by_key_bitmap(rows, spans, "key")
    with_spans = candidates.join(disable_broadcast(spans), "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    with_spans = with_spans.select(
        "row", "spans", *word_cols, _text_to_bytes(col("row")[text_col])
    )
    schema = build_output_schema(rows, ["row"], added_fields)
    deduplicated = map_slices(
        with_spans, "data", partial(_remove_spans, as_text, should_cut), schema
    )
    return deduplicated.select("row.*", "spans", "kept", *word_cols)
