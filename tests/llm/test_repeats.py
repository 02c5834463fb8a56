import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.repeats import _RepeatSearch, is_long_passage, remove_repeats
from footfall.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)


def brute_force_byte_repeats(rows, window):
    """Yield each row's ID, removed spans and remaining bytes by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(x[i : i + window]) for i in range(len(x) - window + 1)] for x in texts
    ]
    counts = Counter(value for hashes in window_hashes for value in hashes)
    for (doc_id, _), text, hashes in zip(rows, texts, window_hashes):
        is_repeated = np.zeros(len(text), bool)
        for start in (start for start, value in enumerate(hashes) if counts[value] > 1):
            is_repeated[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, tuple(map(tuple, spans)), np.frombuffer(text, np.uint8)[
            ~is_repeated
        ].tobytes()


def brute_force_word_repeats(rows, window):
    """Yield each row's repeated word spans by counting every word n-gram."""
    words_by_row = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams_by_row = [
        [x[i : i + window] for i in range(len(x) - window + 1)] for x in words_by_row
    ]
    counts = Counter(ngram for ngrams in ngrams_by_row for ngram in ngrams)
    for words, ngrams in zip(words_by_row, ngrams_by_row):
        is_repeated = np.zeros(len(words), bool)
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            is_repeated[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        yield tuple(map(tuple, spans))


def assert_word_repeats_match(spark, rows, window, **options):
    result_rows = remove_repeats(
        documents(spark, rows), mark_words=window, **options
    ).collect()
    actual = Counter(
        (
            (row.doc_id, tuple(map(tuple, row.spans)), row.kept),
            tuple(map(tuple, row.word_spans)),
        )
        for row in result_rows
    )
    assert actual == Counter(
        zip(brute_force_byte_repeats(rows, 400), brute_force_word_repeats(rows, window))
    )


def assert_byte_repeats_match(spark, rows, window, **options):
    result_rows = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in result_rows
    )
    assert actual == Counter(brute_force_byte_repeats(rows, window))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=40) | st.text("ab\0", max_size=80).map(str.encode),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    data = pattern * repeats
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip(expected, [len(data), *expected])
    expected_lcp = [
        len(commonprefix([data[curr:], data[prev:]])) for curr, prev in adjacent_pairs
    ]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_byte_repeats_on_boundary_and_edge_cases(spark):
    passage = make_text(300, 1).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, passage[1000:1200]),
        (6, passage[1200:1400]),
        (7, passage[1000:1400]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, make_text(30, 2) + "na " * 9000 + make_text(30, 3)),
        (11, f"{make_text(100, 4)}|{make_text(2000, 5)}|{make_text(100, 4)}"),
    ]
    assert_byte_repeats_match(spark, rows + make_edge_case_rows(), 400)


def test_short_windows_over_small_alphabet(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("abé", k=rng.randint(0, 200)))) for i in range(150)]
    assert_byte_repeats_match(spark, rows, 14, shard_bytes=3000)


def test_frequent_passage_exceeding_shard_size(spark):
    rows = [
        (i, make_text(9, i) + make_text(5 + i % 7, -1) + make_text(9, 1000 + i))
        for i in range(300)
    ]
    assert_byte_repeats_match(spark, rows, 48, shard_bytes=600)


def test_join_row_count_does_not_grow_with_periodic_text_length():
    def count_segments(repeats):
        # Synthetic periodic text.
        batch = pa.record_batch(
            {"key": [b"k"], "data": [b"On and on. " * repeats], "copies": [1]}
        )
        return len(_RepeatSearch(200, 2, 2**19)._cut(batch)["segment"])

    assert count_segments(700) == count_segments(70) < 15


def test_periodic_text_exceeding_shard_size(spark):
    # Synthetic periodic texts.
    rows = [
        (i, make_text(5, i) + "On and on. " * (3 + i) + make_text(5, 100 + i))
        for i in range(30)
    ]
    rows.append(
        (
            30,
            make_text(5, 30)
            + "On and on. " * 900
            + make_text(20, 31)
            + "On and on. " * 9,
        )
    )
    assert_byte_repeats_match(spark, rows, 48, shard_bytes=600)


def test_text_output_drops_partial_utf8_characters(spark):
    docs = documents(spark, [(1, "x shared é!"), (2, "y shared è?"), (3, None)])
    actual = collect_multiset(remove_repeats(docs, 6, as_text=True), "kept", "key")
    assert actual == {("x!", "spare"): 1, ("y?", "spare"): 1, ("", "spare"): 1}


def test_should_cut_predicate_preserves_short_spans(spark):
    many_words = " ".join(map(str, range(51)))
    no_spaces = make_text(90, 1).replace(" ", "")
    short = make_text(9, 2)
    docs = documents(
        spark,
        [
            (1, f"{many_words}<{short}>{no_spaces}"),
            (2, f"{no_spaces}[{short}]{many_words}"),
        ],
    )
    result = remove_repeats(docs, 30, as_text=True, should_cut=is_long_passage)
    span_counts = result.selectExpr("kept", "size(spans)")
    assert collect_multiset(span_counts, "*") == {
        (f"<{short}>", 2): 1,
        (f"[{short}]", 2): 1,
    }


def test_word_repeats_on_boundary_and_edge_cases(spark):
    words = make_text(200, 1).split()
    rows = [
        (1, " ".join(words[:51])),
        (2, "\n" + " \t".join(["before", *words[:51], "after"])),
        (3, " ".join(["x" + words[0], *words[1:51]])),
        (4, " ".join(words[100:130])),
        (5, " ".join(words[130:160])),
        (6, " ".join(words[100:160])),
        (7, "a " * 51),
        (8, "b " * 52),
        (9, f"{make_text(60, 2)} {make_text(8100, 3)} {make_text(60, 2)}"),
    ]
    assert_word_repeats_match(spark, rows + make_edge_case_rows(), 51)


def test_word_repeats_exceeding_shard_size(spark):
    rng = random.Random(0)
    words = ["a ", "a\n", "b ", "é "]
    rows = [(i, "".join(rng.choices(words, k=rng.randint(0, 80)))) for i in range(150)]
    assert_word_repeats_match(spark, rows, 11, shard_bytes=300)


def test_texts_shorter_than_word_window_are_not_marked(spark):
    assert_word_repeats_match(
        spark, [(1, "ab" * 300), (2, make_text(50, 1)), (3, make_text(50, 1))], 51
    )


def test_empty_input_returns_empty_output(spark):
    assert_byte_repeats_match(spark, [], 400)


def test_query_reports_passages_below_removal_threshold(spark, tmp_path):
    long, short = (
        " ".join(map(str, numbers)) for numbers in (range(51), range(100, 150))
    )
    passages = [long, long, short, short]
    rows = [(i, f"before{i} {passage} after{i}") for i, passage in enumerate(passages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_passages(spark, str(tmp_path))
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)]
    assert collect_multiset(
        result, "doc_id", "n_removed", "n_repeated_words"
    ) == Counter(expected)


def test_query_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents")
    sizes = [len(text.encode()) for _, text in rows]
    counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_repeats(rows, 51)
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, small_dir), "*"
    ) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
            count,
        )
        for size, count, (doc_id, spans, remaining) in zip(
            sizes, counts, brute_force_byte_repeats(rows, 400)
        )
    )
