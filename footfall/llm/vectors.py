"""Embedding validation and spherical k-means clustering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exists, forall, lit, size

from footfall.llm.batches import Columns, map_partitions
from footfall.llm.tables import bounded_sample

LLOYD_STEPS = 4
# Matrix products are computed in blocks of about this many elements.
BLOCK_ELEMENTS = 2**21


def is_valid_vector(vector_col: str, dimension: int | None = None) -> Column:
    """Check that a vector is non-null, non-zero, finite and, if given, of length ``dimension``."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & exists(vector_col, lambda x: x != 0)
    if dimension is not None:
        is_valid &= size(vector_col) == dimension
    return coalesce(is_valid, lit(False))


def most_common_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of valid ``vector`` values and its count, or (0, 0) if none."""
    counts = (
        df.filter(is_valid_vector("vector"))
        .groupBy(size("vector").alias("length"))
        .count()
    )
    return tuple(counts.orderBy(desc("count"), "length").first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors to float64 rows, scaled by powers of two to avoid overflow when squared."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    return matrix / row_norms(matrix)[:, None]


def iter_cosine_blocks(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between the unit vectors and all centroids, in blocks of rows."""
    step = max(BLOCK_ELEMENTS // len(centroids), 1)
    return (
        unit_vectors[start : start + step] @ centroids.T
        for start in range(0, len(unit_vectors), step)
    )


def sum_vectors_by_cell(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign each normalized vector to its nearest centroid and return the sum per centroid."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(centroids.shape)
        for batch in batches:
            unit_vectors = normalize_rows(batch["vector"])
            nearest = [
                block.argmax(axis=1)
                for block in iter_cosine_blocks(unit_vectors, centroids)
            ]
            np.add.at(sums, np.concatenate(nearest), unit_vectors)
        indices = np.flatnonzero(sums)
        yield {"place": indices, "total": sums.flat[indices]}

    partial_sums = map_partitions(
        df.select("vector"), sum_partition, "place long, total double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centroids.shape)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums


def spherical_kmeans(df: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit unit centroids with Lloyd's algorithm on a materialized table of distinct, valid vectors."""
    seeds = bounded_sample(df.select("vector"), num_clusters).toArrow()
    centroids = normalize_rows(seeds["vector"])
    for _ in range(LLOYD_STEPS):
        sums = sum_vectors_by_cell(df, centroids)
        norms = row_norms(sums)[:, None]
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids
