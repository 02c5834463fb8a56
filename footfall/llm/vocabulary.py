"""Tokenizer file loading, and batch encoding and decoding of Arrow arrays."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.batches import to_list_array

TEXTS_PER_CALL = 4096

# Word-level vocabulary config: lowercase the text, drop whitespace and add an end-of-word suffix.
WORD_END = "</w>"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Short runs of visible Latin-1 behave the same in every Unicode version. "<" is excluded because
# special tokens contain it.
_PLAIN_WORD_PATTERN = r"^[!-;=-~¡-ÿ]{0,48}$"


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, resolving relative paths against ``$TOKENIZER_DIR``.

    The content is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise one from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        x if x.isprintable() and x != " " else next(substitutes)
        for x in map(chr, range(256))
    ]


def get_merge_pairs(model: dict) -> list[list[str]]:
    """Return the tokenizer model's merge pairs in rank order."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def get_tokens_by_id(config: dict) -> list[str | None]:
    """Return all tokens indexed by id, including special tokens, with None for unused ids."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return [tokens.get(token_id) for token_id in range(max(tokens) + 1)]


class VectorizedBpeMerger:
    """Vectorized BPE for many short words. Each pass applies every word's highest-priority merge."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = get_merge_pairs(model)
        self._inner = np.array([vocab[char] for char in bytes_to_unicode()])
        self._final = np.array([vocab[char + WORD_END] for char in bytes_to_unicode()])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and model.get("end_of_word_suffix") == WORD_END
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(
                re.fullmatch(r"<\S*", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        lengths = pc.binary_length(words).to_numpy()
        joined = pc.binary_join(to_list_array(words, [len(words)]), "")[0]
        word_ids = np.flatnonzero(lengths)
        lengths = lengths[lengths > 0]
        data = np.frombuffer(joined.as_buffer(), np.uint8)
        word_ends = np.cumsum(lengths) - 1
        tokens = self._inner[data]
        tokens[word_ends] = self._final[data[word_ends]]
        ranks = self._ranks(tokens, np.arange(len(tokens)))

        finished = [(tokens[:0], word_ids[:0])]
        while len(tokens):
            keys = ranks << 32 | np.arange(len(ranks))
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(keys, np.cumsum(lengths) - lengths), 2**32
            )
            can_merge = best_ranks < len(self._merged)
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (
                    tokens[~keep_mask],
                    np.repeat(word_ids[~can_merge], lengths[~can_merge]),
                )
            )
            positions = positions[can_merge]
            word_ids = word_ids[can_merge]
            lengths = lengths[can_merge] - 1
            tokens[positions], keep_mask[positions + 1] = (
                self._merged[best_ranks[can_merge]],
                False,
            )
            ranks[positions] = ranks[positions - 1] = -1
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(tokens, stale)
        tokens, word_ids = map(np.concatenate, zip(*finished))
        ordered_tokens = tokens[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_tokens, np.bincount(word_ids, minlength=len(words))
        )

    def _ranks(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's merge rank with the next token, or max rank + 1 if there is no merge."""
        pairs = tokens[positions] << 32 | tokens.take(positions + 1, mode="clip")
        return self._pairs.get_indexer(pairs) % (len(self._merged) + 1)


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode each distinct piece once, and concatenate the ids per text."""
    pieces = pc.ascii_split_whitespace(texts)
    dict_encoded = pieces.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


class Vocabulary:
    """A BPE vocabulary that encodes without adding special tokens, truncating or padding.

    For word-level vocabularies, plain words use a vectorized path that is several times faster than
    the ``tokenizers`` library. Everything else falls back to the library, whose Unicode tables
    define the expected result.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._merger = (
            VectorizedBpeMerger(config["model"])
            if VectorizedBpeMerger.suits(config)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._merger is None:
            return self._by_library(texts)
        return _encode_distinct_words(texts, self._encode_pieces)

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids for a single short text."""
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens and skipping null and unknown ids."""
        id_lists = [
            [x for x in row or [] if x is not None and x >= 0]
            for row in ids.to_pylist()
        ]
        return pa.array(
            self._library.decode_batch(id_lists, skip_special_tokens=False), pa.string()
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            ids += [
                x.ids
                for x in self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lowercased = pc.utf8_lower(pieces.filter(is_plain))
        words = pc.replace_substring_regex(lowercased, WORD_PATTERN, r" \0")
        plain_ids = _encode_distinct_words(words, self._merger.encode)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._by_library(pieces.filter(~is_plain))]
        ).take(indices)


@lru_cache(maxsize=2)
def load_vocabulary(definition: str) -> Vocabulary:
    """Build a vocabulary from a tokenizer's JSON definition, cached per worker."""
    return Vocabulary(definition)
