"""Quality filters for highly repetitive documents.

Words are split on ASCII whitespace. Maximal repeats in each text's word sequence are found with a
suffix array, so they are detected regardless of their length or the distance between occurrences.
Each text is evaluated independently, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from formtrace.functions import derive, double
from formtrace.llm.batches import apply_text_udf
from formtrace.llm.frames import with_struct_fields
from formtrace.llm.suffixes import (
    longest_repeat_lengths,
    find_maximal_repeats,
    build_suffix_array,
)

# Characters that are common in markup and spam, and rare in prose.
_SYMBOLS = b"#*$%&|<>"
# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_EXCLUDED_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

_SIGNALS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_fraction double, longest_repeat long"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. Lengths are in words."""

    # Base rules: a minimum word count and a cap on the percentage of words in repeated windows.
    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    # Maximal repeat rules. Repeats below the minimum length are ignored as ordinary phrases.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add quality signals and a ``kept`` flag for each ``text``.

    - ``n_words``, ``word_chars``: number of words and of characters in those words
    - ``n_symbols``: number of ``#*$%&|<>`` characters
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in repeated windows, including the first occurrence
    - ``covered_fraction``: fraction of word bytes covered by the union of all maximal repeats
    - ``longest_repeat``: length in words of the longest maximal repeat, or 0 if there is none
    - ``base_failed``: the text has too few words or too many repeated words
    - ``kept``: the text passes the base rules and is within the repeat thresholds (inclusive)

    Null or empty text gets all-zero signals and is not kept. Duplicate rows get identical results.
    """
    with_signals = with_struct_fields(
        docs, apply_text_udf(partial(_compute_signals, rules=rules), _SIGNALS_SCHEMA)
    )
    base_failed_expr = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_window_percent} * n_words"
    )
    within_limits_expr = (
        f"covered_fraction <= {double(rules.max_covered_fraction)} "
        f"AND longest_repeat <= {rules.max_repeat_words}"
    )
    passes_rules_expr = f"NOT ({base_failed_expr}) AND {within_limits_expr}"
    return derive(with_signals, base_failed=base_failed_expr, kept=passes_rules_expr)


def _compute_signals(texts: list[bytes], rules: RepetitionRules) -> dict:
    word_ids, word_sizes, text_starts = _encode_words(texts)
    min_length = min(rules.window_words, rules.min_repeat_words)
    starts, repeats = find_maximal_repeats(
        word_ids, build_suffix_array(word_ids), min_length
    )
    repeat_lengths = np.zeros(len(word_ids), np.int64)
    repeat_lengths[starts] = longest_repeat_lengths(starts, repeats)
    window_repeat_lengths = np.where(
        repeat_lengths >= rules.window_words, repeat_lengths, 0
    )
    qualifying_lengths = np.where(
        repeat_lengths >= rules.min_repeat_words, repeat_lengths, 0
    )
    covered_bytes = np.add.reduceat(
        word_sizes * _coverage_mask(qualifying_lengths), text_starts
    )
    return {
        "n_words": np.diff(text_starts, append=len(word_ids)) - 1,
        "word_chars": [len(text.translate(None, _EXCLUDED_BYTES)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": np.add.reduceat(
            _coverage_mask(window_repeat_lengths), text_starts, dtype=np.int64
        ),
        "covered_fraction": covered_bytes
        / np.maximum(np.add.reduceat(word_sizes, text_starts), 1),
        "longest_repeat": np.maximum.reduceat(qualifying_lengths, text_starts),
    }


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and byte size of each word and end-of-text marker, and each text's offset.

    A word's id is the global position of its first occurrence in its text, so texts share no ids.
    """
    word_ids, word_sizes, text_starts = [], [], [0]
    for text in texts:
        words = [*text.split(), b""]
        word_ids.append(
            np.fromiter(map({}.setdefault, words, count(text_starts[-1])), np.int64)
        )
        word_sizes.append(np.fromiter(map(len, words), np.int64))
        text_starts.append(text_starts[-1] + len(words))
    return (
        np.concatenate(word_ids),
        np.concatenate(word_sizes),
        np.array(text_starts[:-1]),
    )


def _coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any span ``[i, i + lengths[i])``."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
