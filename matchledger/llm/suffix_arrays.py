"""Suffix array and longest common prefix (LCP) construction for a single shard.

Symbols are non-negative integers. A suffix sorts before any longer suffix that it is a prefix of.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matchledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    is_run_start,
    segment_sums,
)

# Marks a suffix array slot that the current induction pass has not filled yet.
_PENDING = -1
# Below this many ready slots, a plain loop is faster than vectorized operations.
_SHORT_RUN_LENGTH = 48
_COMPARISON_BATCH_SIZE = 2**22


def build_by_prefix_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    This suits word-level input, where the first few symbols break most ties.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] += symbols[offset:]
        keys[: size - offset] += 1
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        suffix_array[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def build_by_induced_sorting(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS, whose cost does not grow with the length of repeats.

    See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
    Construction" (2011).
    """
    with_sentinel = np.append(symbols.astype(np.int32) + 1, np.int32(0))
    return _sort_suffixes(with_sentinel)[1:]


def permuted_common_prefixes(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position, so only the remaining (irreducible) positions are compared.
    See Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
    """
    size = len(symbols)
    prev_suffix = np.full(size, size, suffix_array.dtype)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (np.roll(symbols, 1) == symbols[prev_suffix - 1])
        & (prev_suffix > 0)
        & (prev_suffix < size)
    )
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, suffix_array.dtype)
    match_ends[irreducible] = irreducible + _match_lengths(
        symbols, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=suffix_array.dtype)


def window_classes(
    symbols: np.ndarray, suffix_array: np.ndarray, width: int
) -> np.ndarray:
    """Return a class id per position, shared by positions that start the same ``width`` symbols."""
    is_class_start = permuted_common_prefixes(symbols, suffix_array) < width
    class_ids = np.empty_like(suffix_array)
    class_ids[suffix_array] = (
        np.cumsum(is_class_start[suffix_array], dtype=suffix_array.dtype) - 1
    )
    return class_ids


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    max_lengths = len(symbols) - np.maximum(left_starts, right_starts)
    padded = np.pad(symbols, (0, len(symbols) + 16))
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        matched = lengths[active]
        mismatches = (
            windows[left_starts[active] + matched]
            != windows[right_starts[active] + matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(all_equal, width, first_mismatch)
        active = active[all_equal & (matched + width < max_lengths[active])]
        if 2 * width * len(active) <= _COMPARISON_BATCH_SIZE:
            width = min(2 * width, len(symbols))
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on a text terminated by a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    text = text.astype(np.min_scalar_type(len(counts)))
    is_s_type = _is_s_type(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induce(
        text,
        is_s_type,
        counts,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    return _induce(text, is_s_type, counts, lms_positions[_sort_suffixes(names)])


def _is_s_type(text: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(text)
    return np.repeat(np.append(text[starts[:-1]] < text[starts[1:]], True), lengths)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, given their sorted order."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_order]
    is_new = is_run_start(lengths, text[starts])
    tied = np.flatnonzero(~is_new)
    sizes = lengths[tied] - 1
    positions = concat_ranges(starts[tied] + 1, sizes)
    mismatches = (
        text[positions]
        != text[positions + np.repeat(starts[tied - 1] - starts[tied], sizes)]
    )
    is_new[tied] = segment_sums(mismatches, lengths_to_offsets(sizes)) > 0
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(is_new) - 1
    return names


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from sorted LMS suffixes."""
    bucket_offsets = lengths_to_offsets(counts)
    s_type_counts = np.bincount(text.compress(is_s_type), minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
    # Position 0 has no predecessor, so it also marks a slot with nothing to induce.
    suffix_array = np.repeat(
        np.tile(np.array([_PENDING, 0], np.int32), len(counts)), sub_bucket_sizes
    )
    s_type_slots = suffix_array == 0

    lms_symbols = text[sorted_lms]
    cumulative_lms_counts = np.cumsum(np.bincount(lms_symbols, minlength=len(counts)))
    suffix_array[
        (bucket_offsets[1:] - cumulative_lms_counts)[lms_symbols]
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induction_pass(
        suffix_array,
        _bucket_of_predecessor(text, ~is_s_type),
        bucket_offsets[:-1].copy(),
    )

    # The S-type pass mirrors the L-type pass: right to left, with the symbol order reversed.
    s_type_slots[0] = False
    suffix_array[s_type_slots] = _PENDING
    tails = np.append(0, len(text) - bucket_offsets[:0:-1])
    _induction_pass(
        suffix_array[::-1], _bucket_of_predecessor(len(counts) - text, is_s_type), tails
    )
    return suffix_array


def _bucket_of_predecessor(buckets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the bucket of each position's predecessor, or 0 if ``mask`` excludes it."""
    return np.insert((buckets * mask)[:-1], 0, 0)


def _induction_pass(
    suffix_array: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array``, inserting each suffix's predecessor at the head of its bucket.

    Slots before the next pending one are final, so they are processed as a single batch.
    """
    suffix_view = memoryview(suffix_array)
    bucket_view = memoryview(buckets)
    head_view = memoryview(heads)
    cursor, lookahead = 0, 1024
    while cursor < len(suffix_array):
        window = suffix_array[cursor : cursor + lookahead]
        stop = int(window.argmin())
        ready = window[:stop] if window[stop] == _PENDING else window
        lookahead = 2 * len(ready) + 1024
        if len(ready) < _SHORT_RUN_LENGTH:
            for suffix in suffix_view[cursor : cursor + _SHORT_RUN_LENGTH]:
                if bucket := bucket_view[suffix]:
                    suffix_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
            cursor += _SHORT_RUN_LENGTH
            continue
        target_buckets = buckets.take(ready)
        source_indices = np.flatnonzero(target_buckets != 0)
        source_indices = source_indices[
            target_buckets[source_indices].argsort(kind="stable")
        ]
        target_buckets = target_buckets[source_indices].astype(np.intp)
        slots = np.arange(len(target_buckets))
        slots += heads[target_buckets] - np.maximum.accumulate(
            slots * is_run_start(target_buckets)
        )
        suffix_array[slots] = ready[source_indices] - 1
        np.add.at(heads, target_buckets, 1)
        cursor += len(ready)
