"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from formtrace.llm.search import SearchConfig
from tests.llm.corpus import normalize_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
UINT64_MASK = 2**64 - 1


def remove_repeats_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                deduplicated,
            )
        )
    return normalize_rows(expected)


def find_repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(size)
    }


def compute_quality_signals(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    byte_lengths = [len(word.encode()) for word in words]
    n_repeat_words = len(find_repeated_ngram_positions(words, 8))
    covered_fraction = sum(
        byte_lengths[pos] for pos in find_repeated_ngram_positions(words, 5)
    ) / max(1, sum(byte_lengths))
    longest_repeat = 0
    while find_repeated_ngram_positions(words, max(5, longest_repeat + 1)):
        longest_repeat = max(5, longest_repeat + 1)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        covered_fraction,
        longest_repeat,
        base_failed,
        not base_failed and covered_fraction <= 0.3 and longest_repeat <= 200,
    )


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >= 2**63)


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    majority_bits = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(value << bit for bit, value in enumerate(majority_bits)))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def search_brute_force(
    vectors: np.ndarray, query_stride: int, config: SearchConfig
) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = vectors @ vectors[query_id]
        if config.metric == "euclidean":
            scores = -((vectors - vectors[query_id]) ** 2).sum(axis=1)
        candidates = sorted(
            (-score, i) for i, score in enumerate(scores.tolist()) if i != query_id
        )
        expected += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(candidates[: config.k], 1)
        ]
    return expected
