"""Pack tokenized documents into training sequences.

Implements shortest-pack-first histogram packing (Krell et al., 2021). The packing plan is built
from the length histogram alone, so its size depends on the sequence length, not the corpus size.
Each piece is then assigned a position based on its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    least,
    lit,
    row_number,
    rpad,
    struct,
    when,
)

from footfall.llm.batches import (
    Columns,
    map_slices,
    concat_ranges,
    build_output_schema,
    sanitize_text,
)
from footfall.llm.tables import hash_bucket, pack_other_columns, materialize
from footfall.llm.vocabulary import load_vocabulary, read_tokenizer
from footfall.operators.skew import get_shuffle_partitions

ID_TYPE = np.dtype("<u4")
SALT_BUCKETS_PER_PARTITION = 8


class Pattern(NamedTuple):
    """A layout shared by ``packs`` sequences, given as ``runs`` of (length, piece count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_pieces: int, num_packs: int) -> "Pattern":
        runs = Counter(dict(self.runs)) + Counter({length: num_pieces})
        return Pattern(
            self.filled + length * num_pieces, tuple(runs.items()), num_packs
        )


class Slot(NamedTuple):
    """One run of a pattern, assigned the pieces with a given length and rank range."""

    length: int
    first_rank: int
    end_rank: int
    per_pack: int
    first_sequence: int
    first_offset: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs, opening new ones if none fit."""
    heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0].filled + length <= capacity:
                pattern, num_pieces = heapq.heappop(heap), 1
            else:
                num_pieces = min(remaining, capacity // length)
                pattern = Pattern(0, (), remaining // num_pieces)
            num_packs = min(pattern.packs, remaining)
            heapq.heappush(heap, pattern.extended(length, num_pieces, num_packs))
            if num_packs < pattern.packs:
                heapq.heappush(heap, pattern._replace(packs=pattern.packs - num_packs))
            remaining -= num_packs * num_pieces
    return sorted(heap, reverse=True)


def _slots(patterns: Sequence[Pattern]) -> Iterator[Slot]:
    sequence_id, next_rank = 0, Counter()
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * pattern.packs
            yield Slot(
                length, first_rank, next_rank[length], num_pieces, sequence_id, offset
            )
            offset += length * num_pieces
        sequence_id += pattern.packs


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple], column_names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(
        df.sparkSession.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )


def _with_ranks(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths are salted to avoid skew.

    Uses at most one salt bucket per length, plus ``SALT_BUCKETS_PER_PARTITION`` per partition.
    """
    bucket_size = (
        sum(histogram.values())
        // (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces))
        + 1
    )
    buckets_per_length = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    pieces = pieces.join(
        _create_broadcast_table(pieces, buckets_per_length, ["length", "lanes"]),
        "length",
    )
    pieces = pieces.withColumn("lane", hash_bucket("lanes", "order"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lane").count().withColumn("passed", rank_offset)
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("order")) - 1
    )
    ranked = pieces.withColumn("place", local_rank).join(
        broadcast(bucket_offsets), ["length", "lane"]
    )
    return ranked.select("row", "length", (col("passed") + col("place")).alias("rank"))


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    order_by: Sequence[str] = ("doc_id", "start"),
    length_col: str = "length",
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``, leaving no gaps in a sequence.

    ``order_by`` breaks ties between equal lengths and its columns may contain nulls. Duplicate rows
    each get their own position. Pieces with no tokens or a null length are dropped. A piece longer
    than ``capacity`` raises ``ValueError``, since ``tokenize_into_pieces`` never produces one.
    """
    wrapped = pieces.select(
        pack_other_columns(pieces, ["sequence_id", "offset"]).alias("row"),
        col(length_col).cast("long").alias("length"),
        struct(*order_by).alias("order"),
    )
    wrapped = materialize(wrapped.filter(col("length") > 0))
    histogram = dict(
        wrapped.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")

    # Each length adds at most three patterns, and a pattern has fewer than sqrt(2 * capacity) runs.
    slots = _create_broadcast_table(
        pieces, list(_slots(plan_patterns(histogram, capacity))), Slot._fields
    )
    with_slots = _with_ranks(wrapped, histogram).join(slots, "length")
    return with_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_pack AS sequence_id",
        "first_offset + (rank - first_rank) % per_pack * length AS offset",
    )


def _cut(definition: str, capacity: int, end_id: int, batch: pa.RecordBatch) -> Columns:
    encoded = load_vocabulary(definition).encode(batch["text"])
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        ID_TYPE
    )
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
    return {
        "id": batch["id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "ids": [
            piece.tobytes() for piece in np.split(token_ids, np.cumsum(lengths)[:-1])
        ],
        "doc_tokens": token_counts[doc_idx],
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents that exceed ``capacity``.

    Each piece has its document's id, ``start``, ``length``, ``ids`` (little-endian uint32) and
    ``doc_tokens``. A null or empty text yields only ``end_id``. Every row is treated as a document,
    even with a null or duplicate id. Other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    schema = build_output_schema(
        texts, ["id"], "start long, length long, ids binary, doc_tokens long"
    )
    tokenize_fn = partial(_cut, read_tokenizer(tokenizer), capacity, end_id)
    return map_slices(texts, "text", tokenize_fn, schema).withColumnRenamed(
        "id", id_col
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Assemble packed pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad("ids", capacity * ID_TYPE.itemsize, padding)
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") > 1, padded).otherwise(sequences.ids)
    )
