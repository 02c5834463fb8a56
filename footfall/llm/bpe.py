"""Distributed BPE encoding using a tree merge, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded in
separate tasks. Adjacent leaves are then merged bottom-up. Tokens near a split may be wrong, so a
window around each boundary is re-encoded and doubled in size until it matches both sides.
"""

import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    length,
    lit,
    octet_length,
    sequence,
    transform,
)

from footfall.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_slices,
    build_output_schema,
    sanitize_text,
    with_computed_columns,
)
from footfall.llm.tables import fingerprint
from footfall.llm.vocabulary import load_vocabulary, read_tokenizer, get_tokens_by_id

INITIAL_WINDOW_CHARS = 64
# One matching token is enough to determine the BPE merges on both sides of it. The rest cover the
# pre-tokenizer's few characters of lookbehind and lookahead.
MIN_MATCHING_TOKENS = 8


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively split a text into leaves.

    Combining marks stay with their base character because Unicode normalisation reorders them.
    """
    middle = len(text) // 2 if len(text) > leaf_chars else len(text)
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        yield text
    else:
        yield from split_into_leaves(text[:middle], leaf_chars)
        yield from split_into_leaves(text[middle:], leaf_chars)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _find_splice_point(
    side_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return splice offsets into ``side_ids`` and ``window_ids``, or None if too few tokens match.

    All three arrays are ordered towards the boundary. ``overlap_ids`` encodes only the text shared
    by the side and the window. It starts where the window starts and ends where the side ends, so
    it is used to align the two.
    """
    prefix_len = _common_prefix_length(overlap_ids, window_ids)
    suffix_len = _common_prefix_length(overlap_ids[::-1], side_ids[::-1])
    if prefix_len + suffix_len - len(overlap_ids) < MIN_MATCHING_TOKENS:
        return None
    return len(side_ids) - len(overlap_ids) + prefix_len, prefix_len


def join(
    left: EncodedText, right: EncodedText, encode_one: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge two adjacent encoded texts, re-encoding around their boundary."""
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        tail = left.text[-window_chars:]
        head = right.text[:window_chars]
        window_ids = encode_one(tail + head)
        left_splice = right_splice = (0, 0)
        if window_chars < len(left.text):
            left_splice = _find_splice_point(left.ids, encode_one(tail), window_ids)
        if window_chars < len(right.text):
            right_splice = _find_splice_point(
                right.ids[::-1], encode_one(head)[::-1], window_ids[::-1]
            )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            boundary_ids = window_ids[
                left_splice[1] : len(window_ids) - right_splice[1]
            ]
            parts = [
                left.ids[: left_splice[0]],
                boundary_ids,
                right.ids[len(right.ids) - right_splice[0] :],
            ]
            return EncodedText(left.text + right.text, np.concatenate(parts))
        window_chars *= 2


def merge_encoded_leaves(
    leaves: Sequence[EncodedText], encode_one: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge encoded leaves pairwise into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left, right = (
        merge_encoded_leaves(half, encode_one)
        for half in (leaves[:middle], leaves[middle:])
    )
    return join(left, right, encode_one)


def _split_batch_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> Columns:
    leaves = [
        (row_index, position, leaf)
        for row_index, text in enumerate(batch["text"].to_pylist())
        for position, leaf in enumerate(split_into_leaves(text, leaf_chars))
    ]
    row_indices, positions, texts = map(list, zip(*leaves))
    doc_keys = batch.select(["id", "tree"]).take(row_indices)
    return {
        "id": doc_keys["id"],
        "tree": doc_keys["tree"],
        "place": positions,
        "text": texts,
    }


def _merge_tree(definition: str, tree: pa.Table) -> Columns:
    tree = tree.sort_by("place")
    pairs = zip(tree["text"].to_pylist(), tree["ids"])
    leaves = [EncodedText(text, ids.values.to_numpy()) for text, ids in pairs]
    ids = merge_encoded_leaves(leaves, load_vocabulary(definition).encode_one).ids
    return {
        "id": tree["id"][:1],
        "copies": tree["copies"][:1],
        "ids": to_list_array(ids, [len(ids)]),
    }


def encode(
    docs_df: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 16_384,
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, matching ``tokenizers`` output.

    Texts of up to ``leaf_chars`` characters are encoded as a single leaf, without a shuffle. Null
    or empty texts produce an empty array. Rows with null or duplicate ids each get their own output
    row. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer)

    def with_token_ids(df: DataFrame) -> DataFrame:
        def encode_batch(texts: pa.Array) -> Columns:
            return {"ids": load_vocabulary(definition).encode(texts)}

        return with_computed_columns(df, col("text"), encode_batch, "ids array<int>")

    texts_df = docs_df.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    long_df = texts_df.filter(is_long).withColumn("tree", fingerprint("text"))
    leaf_schema = build_output_schema(long_df, ["id", "tree"], "place int, text string")
    leaves_df = map_slices(
        long_df, "text", partial(_split_batch_into_leaves, leaf_chars), leaf_schema
    )
    # This shuffle distributes each text's leaves across the cluster and also deduplicates rows.
    leaves_df = with_token_ids(
        leaves_df.groupBy(*leaves_df.columns).agg(count("*").alias("copies"))
    )
    merged_schema = build_output_schema(leaves_df, ["id", "copies"], "ids array<int>")
    merged_df = map_groups(
        leaves_df, ["id", "tree"], partial(_merge_tree, definition), merged_schema
    )
    merged_df = merged_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    short_df = with_token_ids(texts_df.filter(~is_long))
    return (
        short_df.select("id", "ids")
        .union(merged_df.select("id", "ids"))
        .toDF(id_col, "ids")
    )


def decode(df: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, preserving special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the tokenizer
    file defines no decoder, tokens are joined with spaces, which does not need a Python worker.
    """
    definition = read_tokenizer(tokenizer)
    config = json.loads(definition)
    if config["decoder"] is None:
        # A JSON literal is sent to the JVM in one call and constant-folded into an array.
        tokens = from_json(lit(json.dumps(get_tokens_by_id(config))), "array<string>")
        decoded = array_join(
            transform(ids_col, lambda token_id: get(tokens, token_id)), " "
        )
        return df.withColumn("decoded", coalesce(decoded, lit("")))

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": load_vocabulary(definition).decode(ids)}

    return with_computed_columns(df, col(ids_col), decode_batch, "decoded string")
