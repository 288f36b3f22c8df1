"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP (PLCP) array.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import numpy as np

from panelsmith.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    runs,
    stable_argsort,
)

_PENDING = -1
_MIN_BLOCK_SIZE = 256
_MAX_BLOCK_SIZE = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data.astype(np.int32) + 1
    return _sort_suffixes(symbols)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding one in the suffix array.

    When both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) values are computed by direct comparison.
    """
    n = len(data)
    previous = np.full(n, n, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    reducible = np.zeros(n, bool)
    reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(~reducible)
    match_end = np.zeros(n, np.int32)
    match_end[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_end) - np.arange(n, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must end with a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    # Induced sorting orders the leftmost S-type (LMS) substrings regardless of seed order within a bucket.
    order = lms_index[
        _induced_sort(
            symbols, is_s_type, lms_positions[stable_argsort(symbols[lms_positions])]
        )
    ]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix."""
    starts, sizes = runs(symbols)
    return np.repeat(np.append(np.diff(symbols[starts]) > 0, True), sizes)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, so equal substrings share a rank."""
    starts = lms_positions[order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = np.append(False, sizes[1:] != sizes[:-1])
    candidates = np.flatnonzero(~differs)[1:]
    if len(candidates):
        size = sizes[candidates]
        unequal = (
            symbols[concat_ranges(starts[candidates], size)]
            != symbols[concat_ranges(starts[candidates - 1], size)]
        )
        differs[candidates] = np.logical_or.reduceat(
            unequal, sizes_to_offsets(size)[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from sorted LMS seeds: L-type in a forward pass, then S-type in a backward pass."""
    n = len(symbols)
    sub_bucket_sizes = np.bincount(
        2 * symbols + is_s_type, minlength=2 * symbols.max() + 2
    )
    bucket_offsets = sizes_to_offsets(sub_bucket_sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it can serve as the placeholder for unused slots.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    starts, sizes = runs(symbols[seeds])
    slots[concat_ranges(bucket_offsets[symbols[seeds[starts]] + 1] - sizes, sizes)] = (
        seeds
    )
    predecessor_buckets = np.full(n, -1, np.int32)
    predecessor_buckets[1:] = np.where(is_s_type[:-1], -1, symbols[:-1])
    _induce_pass(slots, predecessor_buckets, bucket_offsets[:-1].copy())

    slots[1:][is_s_slot[1:]] = _PENDING
    predecessor_buckets[1:] = np.where(is_s_type[:-1], symbols[:-1], -1)
    _induce_pass(slots[::-1], predecessor_buckets, n - bucket_offsets[1:])
    return slots


def _induce_pass(
    slots: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots once, appending each suffix's predecessor to its bucket, if it has one.

    All slots before the next pending one are final, so they are processed as one vectorized block.
    When pending slots are close together, as in a long run of one symbol, a scalar loop is faster.
    """
    slots_view, buckets_view, heads_view = map(
        memoryview, (slots, predecessor_buckets, heads)
    )
    offset, size = 0, _MIN_BLOCK_SIZE
    while offset < len(slots):
        pending = slots[offset : offset + min(4 * size, _MAX_BLOCK_SIZE)] == _PENDING
        size = int(pending.argmax()) or len(pending)
        if size < _MIN_BLOCK_SIZE:
            size = _MIN_BLOCK_SIZE
            for suffix in slots_view[offset : offset + size]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            block = slots[offset : offset + size]
            buckets = predecessor_buckets.take(block)
            inducing = np.flatnonzero(buckets >= 0)
            inducing = inducing[stable_argsort(buckets[inducing])]
            starts, sizes = runs(buckets[inducing])
            target_buckets = buckets[inducing[starts]]
            slots[concat_ranges(heads[target_buckets], sizes)] = block[inducing] - 1
            heads[target_buckets] += sizes
        offset += size


def _common_prefix_lengths(
    data: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, increasing the stride as pairs finish."""
    n, words = len(data), sliding_uint64(data)
    max_lengths = n - np.maximum(a, b)
    lengths = np.zeros(len(a), np.int64)
    active_pairs = np.flatnonzero(max_lengths > 0)
    while len(active_pairs):
        n_words = max(1, min(_MAX_BLOCK_SIZE // len(active_pairs), n // 8))
        offsets = lengths[active_pairs, None] + 8 * np.arange(n_words)
        left, right = (
            words[np.minimum(starts[active_pairs, None] + offsets, n)]
            for starts in (a, b)
        )
        diff = left ^ right
        n_equal_words = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(active_pairs)), n_equal_words]
        n_equal_bytes = np.bitwise_count(~first_diff & first_diff - 1) // 8
        lengths[active_pairs] += np.where(
            first_diff == 0, 8 * n_words, 8 * n_equal_words + n_equal_bytes
        )
        active_pairs = active_pairs[
            (first_diff == 0) & (lengths[active_pairs] < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
