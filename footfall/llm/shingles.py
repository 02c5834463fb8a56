"""Build hashed word shingle sets and count their overlaps by multiplying incidence matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import to_list_array, concat_ranges

# Number of dense product cells that cost as much to compute as one sparse product pair.
DENSE_SPEEDUP = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + word_hashes


def _build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingles = word_hashes
    for shift in range(1, min(shingle_size, len(word_hashes))):
        shingles = _extend_hashes(shingles[:-1], word_hashes[shift:])
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
    sets = [
        _build_shingle_set(hashes, shingle_size)
        for hashes in np.split(word_hashes, offsets[1:-1])
    ]
    return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))


class _IncidenceMatrix:
    """A sparse binary matrix in coordinate (COO) format."""

    def __init__(self, sets: pa.ListArray, columns: np.ndarray, n_columns: int):
        self.height, self.columns = len(sets), columns
        self.rows = np.repeat(
            np.arange(len(sets)), pc.list_value_length(sets).to_numpy()
        )
        self.column_sizes = np.bincount(columns, minlength=n_columns)

    def dense(self, column_mask: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, column_mask.sum()))
        entry_mask = column_mask[self.columns]
        matrix[
            self.rows[entry_mask],
            (np.cumsum(column_mask) - 1)[self.columns[entry_mask]],
        ] = 1
        return matrix


def overlap_counts(left_sets: pa.ListArray, right_sets: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    The product is accumulated column by column. The few high-frequency columns are multiplied
    as one dense block.
    """
    left_values = left_sets.flatten()
    right_values = right_sets.flatten()
    encoded = pa.concat_arrays([left_values, right_values]).dictionary_encode()
    columns = encoded.indices.to_numpy()
    n_columns = len(encoded.dictionary)
    left = _IncidenceMatrix(left_sets, columns[: len(left_values)], n_columns)
    right = _IncidenceMatrix(right_sets, columns[len(left_values) :], n_columns)
    n_cells = left.height * right.height
    is_dense = left.column_sizes * right.column_sizes * DENSE_SPEEDUP > n_cells

    match_counts = np.where(is_dense, 0, right.column_sizes)[left.columns]
    column_starts = np.cumsum(right.column_sizes) - right.column_sizes
    rows_by_column = right.rows[np.argsort(right.columns)]
    left_rows = np.repeat(left.rows, match_counts)
    right_rows = rows_by_column[
        concat_ranges(column_starts[left.columns], match_counts)
    ]
    sparse_counts = np.bincount(
        left_rows * right.height + right_rows, minlength=n_cells
    )
    dense_counts = left.dense(is_dense) @ right.dense(is_dense).T
    return sparse_counts.reshape(left.height, right.height) + dense_counts.astype(
        np.int64
    )
