"""Enhanced suffix arrays over the texts in a single task.

The LCP interval tree and its use for finding repeats follow Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays" (2004). Texts are concatenated into one array
of integer symbols, each terminated by a unique sentinel, so no match crosses a text boundary.
"""

from collections.abc import Iterable, Iterator

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, for symbols from 0 to ``len(symbols) - 1``.

    Uses prefix doubling: each round doubles the compared length and sorts only the tied suffixes.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    rank = symbols.astype(np.int64)
    step = 1
    while tied.size:
        starts = suffix_array[tied]
        keys = rank[starts] * n + rank.take(starts + step, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[sort_order]
        is_new_key = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[starts] = np.maximum.accumulate(np.where(is_new_key[:-1], tied, 0))
        tied = tied[~(is_new_key[:-1] & is_new_key[1:])]
        step = 2 * step
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If an adjacent pair is another pair shifted by one symbol, its LCP is one less. Only the other
    (irreducible) pairs are compared, so a long repeat is scanned once.
    """
    predecessor = np.full(len(symbols), -1)
    same_first_symbol = symbols[suffix_array[1:]] == symbols[suffix_array[:-1]]
    predecessor[suffix_array[1:][same_first_symbol]] = suffix_array[:-1][
        same_first_symbol
    ]
    left = np.flatnonzero(predecessor >= 0)
    right = predecessor[left]
    is_irreducible = (np.diff(left, prepend=-2) != 1) | (
        np.diff(right, prepend=-2) != 1
    )
    ends = left[is_irreducible] + _match_lengths(
        symbols, left[is_irreducible], right[is_irreducible]
    )
    permuted_lcp = np.zeros(len(symbols), np.int64)
    permuted_lcp[left] = ends[np.cumsum(is_irreducible) - 1] - left
    return permuted_lcp[suffix_array]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs with the same first symbol, using doubling strides."""
    lengths, active, stride = np.ones(len(left), np.int64), np.arange(len(left)), 1
    while active.size:
        offsets = lengths[active, None] + np.arange(
            min(stride, len(symbols) // active.size)
        )
        left_symbols, right_symbols = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matching = np.logical_and.accumulate(left_symbols == right_symbols, axis=1)
        lengths[active] += matching.sum(axis=1)
        active, stride = active[matching[:, -1]], 2 * stride
    return lengths


def find_maximal_repeats(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
    """Find repeats of ``min_length`` or more symbols that lose an occurrence if extended either way.

    Returns ``starts`` and, for each repeat, ``(length, first, end)``: all its occurrences begin at
    ``starts[first:end]``. Each repeat is yielded before any repeat that is a prefix of it.
    """
    lcp = build_lcp_array(symbols, suffix_array)
    lcp[lcp < min_length] = 0
    is_repeated = (lcp > 0) | (np.roll(lcp, -1) > 0)
    starts = suffix_array[is_repeated]
    left_symbols = symbols[starts - 1]
    return starts, _iter_left_diverse_intervals(
        lcp[is_repeated], left_symbols != np.roll(left_symbols, 1)
    )


def _iter_left_diverse_intervals(
    lcp: np.ndarray, left_differs: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, keeping open intervals on a stack.

    An interval's common prefix is always right-maximal. It is also left-maximal if two of its
    adjacent suffixes are preceded by different symbols, as flagged by ``left_differs``.
    """
    stack, last_difference = [(0, 0)], 0
    entries = zip([*lcp[1:].tolist(), 0], [*left_differs[1:].tolist(), False])
    for end, (depth, is_different) in enumerate(entries, 1):
        first = end - 1
        while stack[-1][0] > depth:
            length, first = stack.pop()
            if last_difference > first:
                yield length, first, end
        if stack[-1][0] < depth:
            stack.append((depth, first))
        if is_different:
            last_difference = end


def longest_repeat_lengths(
    starts: np.ndarray, repeats: Iterable[tuple[int, int, int]]
) -> np.ndarray:
    """Return the length of the longest maximal repeat at each of ``starts``, or 0 if none."""
    longest = [0] * len(starts)
    pending = []
    prev_end = 0
    for length, first, end in repeats:
        pending.extend(range(prev_end, end))
        prev_end = end
        while pending and pending[-1] >= first:
            longest[pending.pop()] = length
    return np.array(longest, np.int64)
