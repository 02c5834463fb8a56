import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import bpe, queries
from footfall.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from footfall.llm.vocabulary import load_vocabulary, read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
    make_edge_case_text,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@parametrize_tokenizers
@pytest.mark.parametrize("leaf_chars", [1, 90, 700])
def test_merged_leaves_match_full_text_encoding(name, leaf_chars):
    encode_one = load_vocabulary(read_tokenizer(name)).encode_one
    texts = [make_edge_case_text(900, seed) for seed in range(8)] + [
        make_text(600, 1).replace(" ", ""),
        "x" + "a" * 3000,
        "1" + "abc" * 700,
        "end" + " " * 2001 + "start",
        "a" + "̖" * 800 + "́b",
    ]
    for text in texts:
        leaves = [
            bpe.EncodedText(leaf, encode_one(leaf))
            for leaf in bpe.split_into_leaves(text, leaf_chars)
        ]
        assert (
            bpe.merge_encoded_leaves(leaves, encode_one).ids.tolist()
            == encode_one(text).tolist()
        )


def test_vectorized_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    vocabulary = load_vocabulary(read_tokenizer(WORD_TOKENIZER))
    latin1_texts = [
        "".join(map(chr, rng.choices(range(256), k=4))) for _ in range(5000)
    ]
    edge_case_texts = [make_edge_case_text(50, seed) for seed in range(300)]
    repeated_chars = [char * length for char in "a!=é" for length in range(60)]
    for texts in (
        latin1_texts,
        edge_case_texts,
        repeated_chars,
        [make_text(3000, 1)],
        [""],
        ["中"],
    ):
        expected = [vocabulary.encode_one(text).tolist() for text in texts]
        assert (
            vocabulary.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
        )


@parametrize_tokenizers
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    rows = make_edge_case_rows()
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)
        ] += 1
    actual = bpe.decode(
        bpe.encode(documents(spark, rows), name, leaf_chars=300), name
    ).collect()
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in actual) == expected
    )


@pytest.mark.parametrize(
    "name, first", [(WORD_TOKENIZER, '! "'), (BYTE_TOKENIZER, '!"')]
)
def test_decode_skips_null_and_unknown_ids(spark, name, first):
    rows = [([0, None, 10**6, -1, 1], "old"), (None, "old"), ([2], "old")]
    df = spark.createDataFrame(rows, "ids array<int>, decoded string").coalesce(1)
    assert [row.decoded for row in bpe.decode(df, name).collect()] == [first, "", "#"]


def test_empty_input_returns_empty_result(spark):
    assert bpe.decode(
        bpe.encode(documents(spark, []), WORD_TOKENIZER), WORD_TOKENIZER
    ).isEmpty()


def test_round_trip_query_hashes_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    texts = dict(read_sample_rows(small_dir, "documents"))
    for doc_id, *actual in queries.bpe_round_trip(spark, small_dir).collect():
        ids = tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual == [
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
    assert not texts
