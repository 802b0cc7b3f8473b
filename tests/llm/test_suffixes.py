"""Tests for suffix arrays and LCP interval trees against naive sorting and enumeration."""

from collections import defaultdict
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from formtrace.llm.suffixes import (
    build_lcp_array,
    longest_repeat_lengths,
    find_maximal_repeats,
    build_suffix_array,
)

texts = st.lists(st.integers(0, 2), min_size=3, max_size=40).map(
    lambda symbols: [*symbols, 3]
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(texts)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(np.array(text), suffix_array).tolist() == [0, *expected_lcp]


@deterministic_settings
@given(texts, st.integers(1, 4))
def test_maximal_repeats_include_all_occurrences(text, min_length):
    occurrences = defaultdict(list)
    for start in range(len(text)):
        for end in range(start + min_length, len(text)):
            occurrences[tuple(text[start:end])].append(start)
    expected = [
        (len(substring), starts)
        for substring, starts in occurrences.items()
        if len({text[offset - 1] for offset in starts}) > 1
        and len({text[offset + len(substring)] for offset in starts}) > 1
    ]
    symbols = np.array(text)
    starts, repeats = find_maximal_repeats(
        symbols, build_suffix_array(symbols), min_length
    )
    repeats = list(repeats)
    actual = [(length, sorted(starts[first:end])) for length, first, end in repeats]
    assert sorted(actual) == sorted(expected)
    expected_lengths = [
        max((n for n, group in expected if offset in group), default=0)
        for offset in starts
    ]
    assert longest_repeat_lengths(starts, repeats).tolist() == expected_lengths
