import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries, token_counts
from footfall.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from footfall.llm.token_counts import TokenCounter, count_tokens
from footfall.llm.transducers import BpeTransducer, MergeRules, transduce
from footfall.llm.vocabulary import read_tokenizer
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    make_edge_case_text,
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer(BYTE_TOKENIZER))


def test_transduce_handles_state_dependent_on_all_prior_input():
    symbols = np.random.default_rng(0).integers(0, 3, 5000)

    def running_sum(states, inputs):
        return ((states + inputs) % 5,) * 2

    assert transduce(running_sum, symbols).tolist() == (np.cumsum(symbols) % 5).tolist()


def test_merges_apply_by_rank_after_transition_cache_eviction():
    transducer = BpeTransducer(
        MergeRules([(b"b", b"c"), (b"a", b"b"), (b"c", b"d"), (b"a", b"a")]), max_arcs=1
    )
    for word, n_tokens in {b"abcd": 3, b"abd": 2, b"aaaaa": 3, b"aab": 2}.items():
        assert (
            transducer.emitted(word, np.arange(len(word)) == len(word) - 1).sum()
            == n_tokens
        )


def test_counts_match_reference_tokenizer(counter, library_count):
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x32400)]
    texts = [make_edge_case_text(seed % 50, seed) for seed in range(2000)]
    texts += ["".join(map(chr, rng.choices(code_points, k=60))) for _ in range(200)]
    texts += [
        "x" + "a" * 99_999,
        "1" + "abc" * 9000,
        " " * 3001 + "x",
        make_text(5000, 1).replace(" ", ""),
    ]
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == list(map(library_count, texts))


def test_slicing_does_not_change_counts(counter, library_count, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_SIZE", 100)
    texts = [make_edge_case_text(2000, 1), "", make_text(300, 2)]
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == list(map(library_count, texts))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_adds_byte_and_token_counts_to_every_row(spark, library_count, rows):
    result = count_tokens(documents(spark, rows), BYTE_TOKENIZER)
    expected = Counter(
        (i, len((text or "").encode()), library_count(text), "spare")
        for i, text in rows
    )
    assert collect_multiset(result, "doc_id", "n_bytes", "n_tokens", "row") == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), WORD_TOKENIZER)


def test_query_flags_texts_over_token_limit(spark, tiny_dir, library_count):
    docs = read_table(spark, tiny_dir, "documents").collect()
    counts = [(row.doc_id, library_count(row.text)) for row in docs]
    actual = collect_multiset(
        queries.token_counts(spark, tiny_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter((doc_id, count, count > 512) for doc_id, count in counts)
