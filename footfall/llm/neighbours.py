"""Cosine nearest neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each unit vector's residual from the corpus mean is randomly rotated and quantized to its sign bits.
Two scalars convert a query's dot product with those signs into an unbiased cosine estimate and an
error bound. Only vectors whose upper bound reaches the query's top-k threshold are scored exactly.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from footfall.llm.batches import Columns, map_groups, with_computed_columns
from footfall.llm.tables import explode_buckets, hash_bucket, materialize
from footfall.llm.vectors import (
    BLOCK_ELEMENTS,
    as_matrix,
    sum_vectors_by_cell,
    is_valid_vector,
    row_norms,
    normalize_rows,
    most_common_dimension,
)
from footfall.operators.ranking import top_per_group

# Low-dimensional vectors are padded to this many bits, which tightens the error bound.
MIN_BITS = 256
# Approximate number of vector components per tile side.
TILE_ELEMENTS = 2**20


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, seed: int) -> "Quantizer":
        num_bits = max(MIN_BITS, 64 * math.ceil(len(centre) / 64))
        gaussian = np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian)[0].T)

    def encode(self, vectors: pa.Array) -> Columns:
        """Return packed sign bits, their dot product ``scale`` and the standard error ``spread``."""
        rotated = (normalize_rows(vectors) - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        norms = row_norms(rotated)
        scale = norms**2 / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        std_error = np.sqrt(
            np.maximum(num_bits * scale**2 - norms**2, 0) / (num_bits - 1)
        )
        codes = np.packbits(rotated > 0, axis=1)
        return {"code": list(map(bytes, codes)), "scale": scale, "spread": std_error}

    def estimator(self, entries: pa.Table) -> np.ndarray:
        """Build the matrix that estimates dot products of rotated queries with entry residuals."""
        codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8)
        signs = np.unpackbits(codes).reshape(len(entries), -1) * np.float32(2) - 1
        return signs.T * entries["scale"].to_numpy()

    def estimate(self, unit_queries: np.ndarray, estimator: np.ndarray) -> np.ndarray:
        """Return estimated cosine similarities, with one row per query."""
        rotated = (unit_queries @ self.rotation).astype(np.float32)
        return rotated @ estimator + (unit_queries @ self.centre)[:, None]


def _compute_pair_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute exact cosines for the given pairs, summing so that equal vectors tie exactly."""
    scores = np.empty(len(left_idx))
    batch_size = max(BLOCK_ELEMENTS // 16 // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return scores / (row_norms(left)[left_idx] * row_norms(right)[right_idx])


def _search_tile(
    quantizer: Quantizer, count: int, confidence: float, tile: pa.Table
) -> Columns:
    tile = tile.append_column("number", pc.rank(tile["id"], tiebreaker="dense"))
    queries = tile.filter(tile["is_query"])
    entries = tile.filter(pc.invert(tile["is_query"]))
    if not len(queries) or not len(entries):
        return {"query_id": [], "id": [], "score": []}
    query_vectors = as_matrix(queries["vector"])
    entry_vectors = as_matrix(entries["vector"])
    query_id_ranks = queries["number"].to_numpy()
    entry_id_ranks = entries["number"].to_numpy()
    estimator = quantizer.estimator(entries)
    error_bound = confidence * entries["spread"].to_numpy() + 1e-5
    num_candidates = min(2 * count, len(entries))

    results = []
    batch_size = max(BLOCK_ELEMENTS // len(entries), 1)
    for start in range(0, len(queries), batch_size):
        batch = query_vectors[start : start + batch_size]
        estimates = quantizer.estimate(batch / row_norms(batch)[:, None], estimator)
        # Rescore the top estimates to set the pruning threshold, allowing one extra for a self-match.
        candidate_idx = np.argpartition(estimates, -num_candidates)[:, -num_candidates:]
        exact_scores = _compute_pair_cosines(
            batch,
            entry_vectors,
            np.arange(len(batch)).repeat(num_candidates),
            candidate_idx.ravel(),
        )
        exact_scores = np.sort(exact_scores.reshape(-1, num_candidates))
        threshold = exact_scores[:, [-count - 1]] if num_candidates > count else -np.inf
        is_not_self = query_id_ranks[start : start + batch_size, None] != entry_id_ranks
        query_idx, entry_idx = np.nonzero(
            (estimates + error_bound >= threshold) & is_not_self
        )
        scores = _compute_pair_cosines(batch, entry_vectors, query_idx, entry_idx)
        sort_order = np.lexsort((entry_id_ranks[entry_idx], -scores, query_idx))
        top_k = sort_order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        results.append((start + query_idx[top_k], entry_idx[top_k], scores[top_k]))
    query_idx, entry_idx, scores = map(np.concatenate, zip(*results))
    query_ids = queries["id"].take(query_idx)
    neighbour_ids = entries["id"].take(entry_idx)
    return {"query_id": query_ids, "id": neighbour_ids, "score": scores}


def _select_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.select(col(id_col).alias("id"), col(vector_col).alias("vector")).dropna()


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = df.filter(is_valid_vector("vector", dimension))
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class CodeIndex:
    """Index of the ``id``, ``vector``, ``code``, ``scale`` and ``spread`` of each valid embedding.

    Rows with a null id are dropped, as are vectors that are null, are zero, have a null or
    non-finite component, or differ from the table's most common dimension. Duplicate ids keep their
    smallest vector. The same rules apply to queries. Other columns are ignored.
    """

    quantizer: Quantizer
    entries: DataFrame
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        seed: int = 0,
    ) -> "CodeIndex":
        vectors = _select_vectors(embeddings, id_col, vector_col)
        dimension, count = most_common_dimension(vectors)
        vector_sum = sum_vectors_by_cell(
            vectors.filter(is_valid_vector("vector", dimension)),
            np.ones((1, dimension)),
        )[0]
        quantizer = Quantizer.random(vector_sum / max(count, 1), seed)
        deduplicated = _deduplicate_by_id(vectors, dimension)
        code_schema = "code binary, scale float, spread float"
        entries = with_computed_columns(
            deduplicated, col("vector"), quantizer.encode, code_schema
        )
        return cls(quantizer, materialize(entries), id_col, vector_col)

    def search(
        self,
        queries: DataFrame,
        count: int,
        confidence: float = 3.0,
        tile_rows: int | None = None,
    ) -> DataFrame:
        """Return the top ``count`` neighbours per ``query_id``, with ``rank`` and exact ``score``.

        Self-matches are excluded, and ties go to the smaller id. A neighbour is missed only if its
        estimate is more than ``confidence`` standard deviations too low (about 1 in 700 at 3). Each
        pair of query and code blocks is compared within a task, so neither side is broadcast.
        """
        dimension = len(self.quantizer.centre)
        tile_rows = tile_rows or TILE_ELEMENTS // max(dimension, 64)
        queries = materialize(
            _deduplicate_by_id(
                _select_vectors(queries, self.id_col, self.vector_col), dimension
            )
        )
        num_query_blocks, num_entry_blocks = (
            lit(df.count() // tile_rows + 1) for df in (queries, self.entries)
        )
        tiled_queries = queries.withColumns(
            {
                "is_query": lit(True),
                "down": hash_bucket(num_query_blocks, "id"),
                "across": explode_buckets(num_entry_blocks),
            }
        )
        tiled_entries = self.entries.withColumns(
            {
                "is_query": lit(False),
                "down": explode_buckets(num_query_blocks),
                "across": hash_bucket(num_entry_blocks, "id"),
            }
        )
        tiles = tiled_entries.unionByName(tiled_queries, allowMissingColumns=True)
        output_template = tiles.select(
            col("id").alias("query_id"), "id", lit(0.0).alias("score")
        )
        search_fn = partial(_search_tile, self.quantizer, count, confidence)
        candidates = map_groups(
            tiles, ["down", "across"], search_fn, output_template.schema.toNullable()
        )
        nearest = top_per_group(
            candidates, ["query_id"], [desc("score"), "id"], count, "rank"
        )
        return nearest.select("query_id", "rank", col("id").alias(self.id_col), "score")
