"""A byte-level BPE tokenizer compiled into two deterministic transducers.

``PreTokenizer`` reads characters and marks word boundaries. ``BpeTransducer`` reads the marked bytes
and emits the number of tokens finalized by each transition. ``transduce`` runs either transducer,
vectorized across all chunks of a stream.
"""

import sys
from array import array
from collections.abc import Callable
from enum import IntEnum
from itertools import product

import numpy as np

# Vectorized transition function: (states, symbols) -> (next states, outputs). The initial state is 0.
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK_SYMBOLS = 128
WARM_UP_SYMBOLS = 16


def _run_chunks(
    step: Step, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run all chunks (one per column) in lockstep and return the final states and the outputs."""
    outputs = np.empty(chunks.shape, np.uint8)
    for position, symbols in enumerate(chunks):
        states, outputs[position] = step(states, symbols)
    return states, outputs


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Run a Hillis-Steele prefix scan, so that row ``i`` applies maps 0 to ``i`` in order."""
    maps, stride = maps.copy(), 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


def _complete_state_maps(
    step: Step, chunks: np.ndarray, entries: np.ndarray, exits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add entry states until each chunk covers every exit state of the previous chunk.

    Return the entry states and, for each one, the index of the next chunk's matching entry state.
    """
    chunk_ids, lookahead = np.arange(len(entries)), 1
    while True:
        matches = exits[:-1, :, None] == entries[1:, None, :]
        unmatched, column = np.nonzero(~matches.any(axis=2))
        if not len(unmatched):
            return entries, matches.argmax(axis=2)
        # States never resynchronize on periodic text, so propagate new states further on each pass.
        nearest = np.searchsorted(unmatched, chunk_ids) - 1
        targets = np.flatnonzero(
            (nearest >= 0) & (chunk_ids - unmatched[nearest] <= lookahead)
        )
        states = exits[unmatched, column][nearest[targets]]
        entries, exits = (
            np.column_stack([table, table[:, 0]]) for table in (entries, exits)
        )
        entries[targets, -1], exits[targets, -1] = (
            states,
            _run_chunks(step, states, chunks[:, targets])[0],
        )
        lookahead = min(2 * lookahead, len(entries))


def transduce(step: Step, symbols: np.ndarray) -> np.ndarray:
    """Return the transducer's output for every symbol, without a sequential pass over the stream.

    Each chunk gets a map from its candidate entry states to its exit states. A prefix scan
    composes the maps to determine the actual entry state of each chunk.
    """
    padded = np.pad(symbols, (0, -len(symbols) % CHUNK_SYMBOLS), mode="edge")
    chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK_SYMBOLS).T)
    predicted = np.zeros(chunks.shape[1], np.int64)
    predicted[1:] = _run_chunks(step, predicted[1:], chunks[-WARM_UP_SYMBOLS:, :-1])[0]
    exits, outputs = _run_chunks(step, predicted, chunks)
    entries, maps = _complete_state_maps(
        step, chunks, predicted[:, None], exits[:, None]
    )
    actual = entries[
        np.arange(len(entries)), np.append(0, compose_prefixes(maps)[:, 0])
    ]
    mispredicted = np.flatnonzero(actual != predicted)
    outputs[:, mispredicted] = _run_chunks(
        step, actual[mispredicted], chunks[:, mispredicted]
    )[1]
    return outputs.T.ravel()[: len(symbols)]


Kind = IntEnum("Kind", "LETTER STMD RV E L DIGIT SIGN QUOTE SPACE BLANK BREAK", start=0)
State = IntEnum(
    "State", "START LETTERS DIGITS SIGNS QUOTE QUOTE_RV QUOTE_L SPACE BLANK", start=0
)

# Literal characters in the split pattern: the contractions 's 't 'm 'd 're 've 'll, and the space.
_KIND_BY_CHARS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.SPACE,
}
_RUN_STATE_BY_KIND = dict.fromkeys(
    [Kind.LETTER, Kind.STMD, Kind.RV, Kind.E, Kind.L], State.LETTERS
) | {
    Kind.DIGIT: State.DIGITS,
    Kind.SIGN: State.SIGNS,
    Kind.QUOTE: State.SIGNS,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.BREAK: State.START,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.STMD): State.START,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.START,
    (State.QUOTE_L, Kind.L): State.START,
}
_STARTS_HERE, _STARTED_BEFORE = 1, 2
_UNKNOWN_KIND = len(Kind)

# Sentinel bytes that never occur in UTF-8. Each counts as a separate word and a single token.
SPECIAL_MARK, END_MARK = b"\xfe", b"\xff"


def _split_transition(state: State, kind: Kind) -> tuple[State, int]:
    run_state = _RUN_STATE_BY_KIND[kind]
    new_word_state = State.QUOTE if kind == Kind.QUOTE else run_state
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, flags = _split_transition(State.LETTERS, kind)
        return next_state, flags | _STARTED_BEFORE
    if kind == Kind.BREAK:
        return new_word_state, _STARTS_HERE
    if state in (State.SPACE, State.BLANK) and run_state in (State.SPACE, State.BLANK):
        return run_state, 0
    if state == State.SPACE:
        return run_state, _STARTED_BEFORE
    if state == State.BLANK:
        return new_word_state, _STARTED_BEFORE | _STARTS_HERE
    if run_state == (State.SIGNS if state == State.QUOTE else state):
        return run_state, 0
    return new_word_state, _STARTS_HERE


class PreTokenizer:
    """The byte-level split pattern, implemented as a transducer over character classes.

    Each character is classified once using ``is_one_word``, so that letters, digits and whitespace
    follow the tokenizer's own Unicode version.
    """

    def __init__(self, is_one_word: Callable[[str], bool]):
        self._is_one_word = is_one_word
        transitions = np.array(
            [_split_transition(*pair) for pair in product(State, Kind)], np.uint8
        )
        self._targets, self._marks = np.ascontiguousarray(transitions.T)
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN_KIND, np.uint8)
        for characters, kind in _KIND_BY_CHARS.items():
            self._kinds[list(map(ord, characters))] = kind

    def word_ends(self, stream: bytes) -> np.ndarray:
        """Return a mask of the last byte of each word in a UTF-8 stream with sentinel bytes."""
        data = np.frombuffer(stream, np.uint8)
        is_lead_byte = (data & 0xC0) != 0x80
        text = stream.translate(
            bytes.maketrans(SPECIAL_MARK + END_MARK, b"  ")
        ).decode()
        kinds = self._kinds_of(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        kinds[data[is_lead_byte] >= SPECIAL_MARK[0]] = Kind.BREAK
        flags = transduce(self._step, kinds)
        word_starts = np.zeros(len(data), bool)
        word_starts[is_lead_byte] = (flags & _STARTS_HERE) | (
            np.roll(flags, -1) & _STARTED_BEFORE
        )
        return np.append(word_starts[1:], True)

    def _step(
        self, states: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        arcs = states * len(Kind) + kinds
        return self._targets.take(arcs), self._marks.take(arcs)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN_KIND]
        ):
            probes = (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.SIGN))
            matches = (
                kind
                for prefix, kind in probes
                if self._is_one_word(prefix + chr(code_point))
            )
            self._kinds[code_point] = next(matches, Kind.BLANK)
        return self._kinds[code_points]


class MergeRules:
    """Ranked BPE merges and their reachable tokens. Ids cover bytes first, then follow merge rank."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.tokens = {bytes([byte]): byte for byte in range(256)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token, (left, right) in enumerate(merges, start=256):
            pair = self.tokens.get(left), self.tokens.get(right)
            if None not in pair and self.stay_apart(*pair):
                self.tokens[left + right] = self._merged[pair] = token
                self._parts[token] = pair

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undo their merges in reverse rank order, looking for a higher-priority merge across the
        token boundary.
        """
        rank_limit = sys.maxsize
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class BpeTransducer:
    """BPE as a deterministic transducer from bytes to emitted token counts.

    A word's encoding is the unique segmentation in which all adjacent tokens satisfy
    ``MergeRules.stay_apart``. A state is the set of candidate segmentations, each stored as (trie
    node, previous token, pending token count). The full subset construction is far too large, so
    transitions are compiled lazily and the cache is cleared once it exceeds ``max_arcs``.
    """

    _ENDS_WORD = 256
    _NONE = -1

    def __init__(self, rules: MergeRules, max_arcs: int = 1_500_000):
        self._rules, self._max_arcs = rules, max_arcs
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_bytes, token in rules.tokens.items():
            node = 0
            for byte in token_bytes:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._forget()

    def emitted(self, stream: bytes, word_ends: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted at each byte."""
        if self._arcs.size > self._max_arcs:
            self._forget()
        symbols = np.frombuffer(stream, np.uint8) + word_ends * np.uint16(
            self._ENDS_WORD
        )
        return transduce(self._step, symbols)

    def _forget(self) -> None:
        self._states = [array("i", [0, self._NONE, 0]).tobytes()]
        self._numbers = {self._states[0]: 0}
        self._arcs = _MemoTable(self._compile)

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        arcs = self._arcs.get(states << 9 | symbols)
        return arcs >> 8, arcs & 0xFF

    def _compile(self, key: int) -> int:
        """Return a transition's target state and emitted token count, packed into one integer."""
        fields = iter(array("i", self._states[key >> 9]))
        byte = key & 0xFF
        candidates, completed = [], None
        for node, prev_token, pending in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | byte):
                candidates += child, prev_token, pending
                token = None if completed else self._token_at.get(child)
                if token is not None and (
                    prev_token < 0 or self._rules.stay_apart(prev_token, token)
                ):
                    completed = 0, token, pending + 1
        if key & self._ENDS_WORD:
            return completed[2]
        candidates += completed
        num_emitted = min(candidates[2::3])
        candidates[2::3] = [pending - num_emitted for pending in candidates[2::3]]
        state = array("i", candidates).tobytes()
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << 8 | num_emitted


class _MemoTable:
    """Hash table with vectorized linear probing that memoizes a function of non-negative integers."""

    _FREE = -1
    _SCATTER = 0x2545F4914F6CDD1D

    def __init__(self, compute: Callable[[int], int]):
        self._compute, self.size = compute, 0
        self._cells = np.full((2**16, 2), self._FREE)

    def get(self, keys: np.ndarray) -> np.ndarray:
        values = self._cells.ravel().take(2 * self._slots(keys) + 1)
        missing = np.flatnonzero(values == self._FREE)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_values = np.fromiter(map(self._compute, new_keys.tolist()), np.int64)
            self._add(np.column_stack([new_keys, new_values]))
            values[missing] = new_values[inverse]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first free slot in its probe sequence if it is absent."""
        mask = len(self._cells) - 1
        flat = self._cells.ravel()
        slots = (keys * self._SCATTER >> 32) & mask
        stored_keys = flat.take(2 * slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & mask
            stored_keys = flat.take(2 * slots[collisions])
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != self._FREE)
            ]
        return slots

    def _add(self, entries: np.ndarray) -> None:
        self.size += len(entries)
        if 2 * self.size > len(self._cells):
            entries = np.concatenate(
                [self._cells[self._cells[:, 0] != self._FREE], entries]
            )
            self._cells = np.full((2 << self.size.bit_length(), 2), self._FREE)
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0]), return_index=True
            )
            self._cells[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)
