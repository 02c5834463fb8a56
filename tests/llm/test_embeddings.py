from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.embedding_dedup import cluster_by_embedding
from footfall.llm.neighbours import CodeIndex, Quantizer
from tests.llm.corpora import (
    collect_multiset,
    read_sample_rows,
    expected_component_ids,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    python_rows = [
        (i, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for i, vector in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            python_rows, "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def make_invalid_rows(dimension):
    invalid_vectors = [
        [value] + [1.0] * (dimension - 1)
        for value in (None, float("nan"), -float("inf"))
    ]
    return list(
        enumerate(
            [None, [], [0.0] * dimension, [1.0], *invalid_vectors] * 2, start=9000
        )
    )


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force_components(rows):
    ids, vectors = zip(*rows)
    adjacency = unit(np.array(vectors)) @ unit(np.array(vectors)).T >= 0.9
    component_ids = expected_component_ids(ids, zip(*np.nonzero(adjacency)))
    return Counter(
        (i, n - 1, root, i == root)
        for i, n, root in zip(ids, adjacency.sum(axis=1), component_ids)
    )


def brute_force_neighbours(rows, query_ids, k):
    vectors = {i: unit(np.array(vector, float)) for i, vector in rows}
    for query_id in query_ids:
        candidates = sorted(
            (-(v * vectors[query_id]).sum(), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:k], start=1)
        )


def test_edges_are_counted_once_across_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    cluster = unit(rng.normal(size=8)) + 0.13 * rng.normal(size=(150, 8))
    rows = list(
        enumerate(
            [*cluster, *rng.normal(size=(200, 8)), *[cluster[0]] * 40, 3 * cluster[1]]
        )
    )
    rows += [rows[200], (None, rows[201][1]), (202, -rows[202][1])]
    clusters_df = cluster_by_embedding(
        table(spark, rows + make_invalid_rows(8)), probes=9, tile_rows=100
    )
    singletons = Counter((i, 0, i, True) for i, _ in make_invalid_rows(8))
    assert (
        collect_multiset(clusters_df, *RESULT_COLUMNS)
        == brute_force_components(rows) + singletons
    )


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = unit(rng.normal(size=8))
    std_devs = np.repeat([0.01, 0.08, 0.2, 9], [300, 60, 60, 200])
    rows = list(
        enumerate(centre + std_devs[:, None] * rng.normal(size=(len(std_devs), 8)))
    )
    clusters_df = cluster_by_embedding(
        table(spark, rows + rows[:5]), probes=30, tile_rows=250
    )
    assert collect_multiset(clusters_df, *RESULT_COLUMNS) == brute_force_components(
        rows + rows[:5]
    )


def test_similarity_threshold_is_inclusive_at_any_magnitude(spark):
    rows = [
        (1, [2.0**600, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.0001]),
    ]
    actual = collect_multiset(cluster_by_embedding(table(spark, rows)), *RESULT_COLUMNS)
    assert set(actual) == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}


def test_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    rows = list(
        enumerate([*base, *(0.901 * base + (1 - 0.901**2) ** 0.5 * orthogonal)])
    )
    assert (
        cluster_by_embedding(table(spark, rows), tile_rows=200)
        .filter("NOT kept")
        .count()
        >= 980
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [0.0])]], ids=["empty", "unusable"]
)
def test_handles_input_without_valid_vectors(spark, rows):
    vectors_df = table(spark, rows)
    assert collect_multiset(
        cluster_by_embedding(vectors_df), *RESULT_COLUMNS
    ) == Counter((i, 0, i, True) for i, _ in rows)
    assert CodeIndex.build(vectors_df).search(vectors_df, 5).isEmpty()


def test_quantizer_estimates_are_unbiased_and_within_error_bounds():
    vectors = unit(np.random.default_rng(2).normal(0.3, size=(500, 48)))
    quantizer = Quantizer.random(vectors.mean(axis=0), seed=0)
    encoded = pa.table(quantizer.encode(pa.array(vectors.tolist())))
    errors = (
        quantizer.estimate(vectors, quantizer.estimator(encoded)) - vectors @ vectors.T
    )
    assert abs(errors.mean()) < 0.005
    assert (-errors > 3 * encoded["spread"].to_numpy()).mean() < 0.002


def test_search_breaks_ties_by_id_and_skips_invalid_rows(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16))
    rows = list(enumerate([*vectors, *[vectors[0]] * 100]))
    vectors_df = table(
        spark, [*rows, rows[20], (None, vectors[40]), *make_invalid_rows(16)]
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = CodeIndex.build(vectors_df).search(
        queries_df, 5, confidence=5.0, tile_rows=15
    )
    expected = list(brute_force_neighbours(rows, range(0, 400, 20), 5))
    np.testing.assert_allclose(
        sorted(map(tuple, result_df.collect())), expected, rtol=1e-12
    )


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [3.0, 4.0])])
    result_df = CodeIndex.build(vectors_df).search(vectors_df.filter("vec_id = 0"), 5)
    assert set(collect_multiset(result_df, "*")) == {(0, 1, 2, 0.6), (0, 2, 1, -1.0)}


def test_nearest_neighbours_query_has_high_recall(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    expected = {
        (query_id, i)
        for query_id, _, i, _ in brute_force_neighbours(rows, query_ids, 5)
    }
    actual = collect_multiset(
        queries.nearest_neighbours(spark, large_dir), "query_id", "vec_id"
    )
    assert actual.total() == len(expected) and len(
        expected & set(actual)
    ) >= 0.99 * len(expected)
