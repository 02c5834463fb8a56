"""Exact token counts from a tokenizer compiled to finite-state transducers, without producing ids."""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.batches import (
    SLICE_SIZE,
    Columns,
    sanitize_text,
    with_computed_columns,
)
from footfall.llm.transducers import (
    END_MARK,
    SPECIAL_MARK,
    BpeTransducer,
    MergeRules,
    PreTokenizer,
)
from footfall.llm.vocabulary import bytes_to_unicode, get_merge_pairs, read_tokenizer

# Whitespace after a visible ASCII character is always a word boundary, regardless of earlier text.
_SAFE_SPLIT_RE = re.compile(rb"(?<=[!-~])[ \n]")


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE can be compiled; use bpe.encode for this file"
        )


class TokenCounter:
    """Token counter compiled from a byte-level BPE tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}.get
        pairs = get_merge_pairs(config["model"])
        merges = [
            (bytes(map(char_to_byte, left)), bytes(map(char_to_byte, right)))
            for left, right in pairs
        ]
        self._merger = BpeTransducer(MergeRules(merges))
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._splitter = PreTokenizer(lambda text: len(pre_tokenize(text)) == 1)
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            b"|".join(map(re.escape, reversed(special_tokens))) or b"(?!)"
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        stream = self._special.sub(SPECIAL_MARK, END_MARK.join([*texts, b""]))
        totals, token_offset = [np.zeros(1, np.int64)], 0
        for segment in _parts(stream):
            emitted = self._merger.emitted(segment, self._splitter.word_ends(segment))
            running_totals = token_offset + np.cumsum(emitted, dtype=np.int64)
            totals.append(
                running_totals[np.frombuffer(segment, np.uint8) == END_MARK[0]]
            )
            token_offset = running_totals[-1]
        return np.diff(np.concatenate(totals)) - 1


def _parts(stream: bytes) -> Iterator[bytes]:
    """Split the stream into segments that can be counted separately, to bound memory usage."""
    start = 0
    while boundary := _SAFE_SPLIT_RE.search(stream, start + SLICE_SIZE * 3 // 2):
        yield stream[start : boundary.start()]
        start = boundary.start()
    yield stream[start:]


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each full text, without a shuffle.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Both
    columns are 0 for null or empty text. Rows are processed independently, so duplicate rows and
    null ids are preserved.
    """
    definition = read_tokenizer(tokenizer)
    _require_byte_level(json.loads(definition))

    def compute_counts(texts: pa.Array) -> Columns:
        counts = _get_token_counter(definition).count(
            texts.cast(pa.binary()).to_pylist()
        )
        return {"n_bytes": pc.binary_length(texts), "n_tokens": counts}

    return with_computed_columns(
        docs, sanitize_text(text_col), compute_counts, "n_bytes long, n_tokens long"
    )
