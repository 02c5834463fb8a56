import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.groups import find_tile_roots
from footfall.llm.jaccard import cluster_by_jaccard, deduplicate_by_jaccard
from footfall.llm.shingles import overlap_counts
from footfall.operators.skew import MIN_HOT_ROWS_SETTING
from footfall.session import default_settings
from tests.llm.corpora import (
    collect_multiset,
    documents,
    mutate_text,
    make_edge_case_rows,
    make_text,
    expected_component_ids,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(rows, shingle_size=5, threshold_percent=80):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return Counter(zip(ids, map(len, shingle_sets), expected_component_ids(ids, edges)))


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_overlap_counts_match_set_intersection_sizes():
    rng = random.Random(0)
    left, right = (
        [
            {int(rng.paretovariate(0.3)) % 9999 for _ in range(40)}
            for _ in range(num_rows)
        ]
        for num_rows in (70, 50)
    )
    counts = overlap_counts(*(pa.array(map(list, side)) for side in (left, right)))
    assert counts.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_tile_roots_match_connected_components():
    adjacency = np.array([[1, 0, 0], [0, 0, 0], [0, 1, 0], [1, 1, 0]], bool)
    assert find_tile_roots(adjacency).tolist() == [0, -1, 0, 0, 0, 0, -1]


def test_near_threshold_and_edge_case_rows_match_brute_force(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84)),
        (3, make_numbered_words(200, 304)),
        (4, make_numbered_words(200, 283)),
        (5, "Few\x0bWORDS"),
        (6, " few\r\nwords "),
        (7, "few\xa0words"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, make_text(90, 904)),
        *(
            (20 + step, make_numbered_words(500 + 10 * step, 604 + 10 * step))
            for step in range(30)
        ),
    ] + make_edge_case_rows()
    actual = collect_multiset(
        cluster_by_jaccard(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert actual == brute_force_components(rows)
    assert {
        (2, 80, 1),
        (4, 79, 4),
        (6, 1, 5),
        (9, 1, 9),
        (10, 0, 10),
        (49, 100, 20),
    } <= set(actual)


@pytest.mark.parametrize(
    "width, percent, changes", [(5, 80, (1, 2, 2, 3)), (1, 55, (10, 14, 15, 16))]
)
def test_sparse_clusters_spanning_tiles_match_brute_force(
    spark, width, percent, changes
):
    rows = [
        (i, mutate_text(make_text(100, i % 2), changes[i // 2 % 4], i))
        for i in range(240)
    ]
    rows += [(1000 + i, make_text(100, 7)) for i in range(150)]
    with default_settings(spark, {MIN_HOT_ROWS_SETTING: "100"}):
        clusters_df = cluster_by_jaccard(
            documents(spark, rows), width, percent, tile_entries=1024
        )
    assert collect_multiset(clusters_df, *RESULT_COLUMNS) == brute_force_components(
        rows, width, percent
    )


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = make_text(200, 1)
    rows = [
        (3, text),
        (2, mutate_text(text, 1, 1)),
        (2, mutate_text(text, 1, 1)),
        (None, text),
        (4, ""),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()
