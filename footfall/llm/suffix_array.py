"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan (2009) for SA-IS, and Kärkkäinen, Manzini and Puglisi (2009) for the
PLCP array.
"""

import numpy as np

# One bucket per byte value, plus the sentinel. Deeper recursion levels have many small buckets.
_BYTE_BUCKETS = 257


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8) + np.int16(1)
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    substring_order = _induced_sort(symbols, is_s_type, lms_starts)
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    names = _name_lms_substrings(symbols, lms_starts, order)
    if names[order[-1]] < len(order) - 1:
        order = _sort_suffixes(names)
    return _induced_sort(symbols, is_s_type, lms_starts[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols takes its end's type."""
    ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(symbols[ends] < symbols[ends + 1], np.diff(ends, prepend=-1)), True
    )


def _name_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring with its dense rank in sorted ``order``."""
    lengths = np.diff(lms_starts, append=len(symbols))
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    shifts = lms_starts[previous] - lms_starts
    previous_positions = np.arange(lms_starts[0], len(symbols)) + np.repeat(
        shifts, lengths
    )
    mismatches = symbols[lms_starts[0] :] != symbols.take(
        previous_positions, mode="clip"
    )
    is_new = np.logical_or.reduceat(mismatches, lms_starts - lms_starts[0])
    is_new |= lengths != lengths[previous]
    names = np.empty(len(order), np.int32)
    names[order] = np.append(0, np.cumsum(is_new[order[1:]]))
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at the bucket tails, then induce L-types forward and S-types backward."""
    sizes = np.bincount(symbols)
    heads = np.cumsum(sizes) - sizes
    tails = len(symbols) - heads - sizes
    order = np.zeros(len(symbols), np.int32)
    _append_to_buckets(
        order[::-1], tails.copy(), symbols[lms_starts[::-1]], lms_starts[::-1]
    )
    sweep = _sweep_blocks if len(sizes) <= _BYTE_BUCKETS else _sweep_suffixes
    sweep(order, heads, np.roll(symbols * ~is_s_type, 1))
    sweep(order[::-1], tails, np.roll(symbols * is_s_type, 1))
    return order


def _append_to_buckets(
    order: np.ndarray, cursors: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append suffixes to their buckets, preserving their relative order."""
    counts = np.bincount(buckets, minlength=len(cursors))
    cursors += counts
    slots = np.arange(len(buckets)) + np.repeat(cursors - np.cumsum(counts), counts)
    order[slots] = suffixes[np.argsort(buckets, kind="stable")]


def _sweep_suffixes(
    order: np.ndarray, cursors: np.ndarray, bucket_before: np.ndarray
) -> None:
    """For each suffix i in ``order``, append suffix i - 1 to its bucket unless that bucket is 0."""
    slots = memoryview(order)
    next_free = memoryview(cursors)
    buckets = memoryview(bucket_before)
    for suffix in slots:
        if bucket := buckets[suffix]:
            slot = next_free[bucket]
            slots[slot] = suffix - 1
            next_free[bucket] = slot + 1


def _sweep_blocks(
    order: np.ndarray, cursors: np.ndarray, bucket_before: np.ndarray
) -> None:
    """Run a vectorized sweep for small alphabets, batching all slots before the first unfilled."""
    stops = cursors + np.bincount(bucket_before, minlength=len(cursors))
    n_processed = 0
    stops[0] = 0
    while len(unfilled := cursors[cursors < stops]):
        block = order[n_processed : unfilled.min()]
        n_processed += len(block)
        buckets = bucket_before.take(block)
        active = np.flatnonzero(buckets)
        _append_to_buckets(order, cursors, buckets[active], block[active] - 1)


def permuted_lcp(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by position.

    If both are preceded by the same byte, the value is the previous position's minus one. Only the
    remaining (irreducible) values need a comparison, which is done eight bytes at a time.
    """
    size = len(data)
    symbols = np.frombuffer(data, np.uint8)
    predecessor = np.empty(size, np.int32)
    predecessor[order] = np.append(size, order)[:-1]
    irreducible = (predecessor == 0) | (predecessor == size)
    irreducible |= np.roll(symbols, 1) != symbols.take(predecessor - 1)
    irreducible[:1] = True

    words = np.ndarray(size + 1, "<u8", data + bytes(8), strides=(1,))
    match_ends = np.zeros(size, np.int64)
    starts = pos = np.flatnonzero(irreducible)
    pred_pos = predecessor[starts]
    while len(starts):
        diff_bits = words[pos] ^ words[pred_pos]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(pos, pred_pos))
        match_ends[starts] = pos + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        starts = starts[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
