import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.corpus import END_ID, WORD_TOKENIZER
from footfall.llm.packing import (
    ID_TYPE,
    tokenize_into_pieces,
    pack,
    plan_patterns,
    assemble_sequences,
)
from footfall.llm.vocabulary import read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID],
            ID_TYPE,
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity].tobytes(), len(ids)


def sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


def make_pieces_df(spark, lengths):
    rows = [(index % 50 or None, 0, length) for index, length in enumerate(lengths)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, start long, length long")
    )


def test_plan_assigns_each_length_to_shortest_pack():
    patterns = plan_patterns({7: 2, 5: 1, 3: 2, 1: 1}, capacity=10)
    assert [(pattern.runs, pattern.packs) for pattern in patterns] == [
        (((7, 1), (3, 1)), 1),
        (((7, 1), (1, 1)), 1),
        (((5, 1), (3, 1)), 1),
    ]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_assigns_all_pieces_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 64)
    assigned = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * count for length, count in pattern.runs)
            <= 64
        )
        assigned.update(
            {length: count * pattern.packs for length, count in pattern.runs}
        )
    assert assigned == histogram and len(patterns) <= 3 * len(histogram)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assembled_sequences_preserve_all_tokens(spark, rows):
    packed_df = pack(
        tokenize_into_pieces(documents(spark, rows), WORD_TOKENIZER, END_ID, 200), 200
    )
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, pad_id=7, capacity=200).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequences}
    sequence_lengths(pieces, 200)
    assert Counter(expected_pieces(rows, 200)) == Counter(
        (
            x.doc_id,
            x.start,
            ids[x.sequence_id][x.offset :][: x.length].tobytes(),
            x.doc_tokens,
        )
        for x in pieces
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(size, 0, size, np.ones(size, ID_TYPE).tobytes()) for size in (3, 4)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = (
        assemble_sequences(packed_df, pad_id=7, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in actual] == [
        [1, 1, 1, 7, 7, 7],
        [1] * 4,
    ]


def test_pack_handles_ties_duplicate_rows_and_null_ids(spark):
    pieces = pack(
        make_pieces_df(spark, [3] * 900 + [7] * 100 + [0, None]), capacity=10
    ).collect()
    assert Counter(sequence_lengths(pieces, 10)) == {10: 100, 9: 266, 6: 1}


def test_pack_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="2 pieces are longer than 10"):
        pack(make_pieces_df(spark, [11, 3, 99]), capacity=10)


def test_packed_pieces_query_has_high_packing_efficiency(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents")
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.99 * 4096
    assert Counter(
        (x.doc_id, x.start, x.ids_crc32, x.doc_tokens) for x in pieces
    ) == Counter(
        (doc_id, start, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected_pieces(docs, 4096)
    )
