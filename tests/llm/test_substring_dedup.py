"""Tests for substring deduplication against a brute-force count of every window."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from formtrace import settings
from formtrace.llm.batches import BATCH_BYTES
from formtrace.llm.substring_dedup import remove_repeats, find_repeat_groups
from tests.conftest import LARGE_SCALE_CONF, configured
from tests.llm.brute_force import remove_repeats_brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)


def collect_dedup_results(
    spark, rows: list[tuple], min_length: int, **options
) -> list[tuple]:
    result = remove_repeats(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), min_length, **options
    ).collect()
    return normalize_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )


def collect_duplicate_groups(spark, rows: list[tuple], min_length: int) -> set[tuple]:
    occurrences = defaultdict(list)
    for row in find_repeat_groups(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), min_length
    ).collect():
        occurrences[row.group_id, row.length].append((row.doc_id, row.start))
    groups = {
        (length, frozenset(positions)) for (_, length), positions in occurrences.items()
    }
    assert sum(len(positions) for _, positions in groups) == sum(
        map(len, occurrences.values())
    )
    return groups


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    passage = generate_text(1, 120, "fr")
    licence = generate_text(2, 80)
    rows = make_edge_case_documents() + [
        (1, f"{generate_text(3, 70)} {passage} {generate_text(4, 70)}"),
        (2, f"{passage}|{generate_text(5, 40)}|{passage[:250]}"),
        (3, f"<{licence[:200]}>"),
        (4, f"[{licence[:200]}]"),
        (5, f"<{licence[201:400]}>"),
        (6, f"[{licence[201:400]}]"),
        (7, generate_text(7, 50)[:150]),
        (8, generate_text(7, 50)[150:]),
        (9, generate_text(7, 50)),
        (10, "z" * 200),
        (11, "y" * 201),
        (12, "x" * 300_000),
        (13, f"{generate_text(13, 40)}{'tick tock ' * 22}{generate_text(14, 40)}"),
        (
            14,
            f"{generate_text(15, 60)} {generate_text(16, 60)} {generate_text(15, 60)}",
        ),
        (15, generate_text(905, 60_000)[262_000:262_400]),
    ]
    assert collect_dedup_results(spark, rows, 200) == remove_repeats_brute_force(
        rows, 200
    )


@pytest.mark.parametrize("length, task_rows", [(1, "60"), (12, "100000"), (16, "5")])
def test_splits_oversized_buckets_without_missing_repeats(spark, length, task_rows):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(100)
    ] + [(-1, "c")]
    with configured(spark, LARGE_SCALE_CONF | {settings.TASK_ROWS: task_rows}):
        assert collect_dedup_results(spark, rows, length) == remove_repeats_brute_force(
            rows, length
        )


def test_whole_characters_expands_spans_to_utf8_boundaries(spark):
    rows = [(1, "aé0123456789èb"), (2, "cĩ0123456789êd")]
    assert collect_dedup_results(spark, rows, 10, whole_characters=True) == [
        (1, [(1, 15)], b"ab"),
        (2, [(1, 15)], b"cd"),
    ]


def test_group_contains_full_repeat_and_all_occurrences(spark):
    passage = generate_text(1, 300)
    suffix = generate_text(2, 6)
    duplicate_text = generate_text(3, 200)
    rows = [
        (1, f"<{passage}>"),
        (2, f"[[{passage}+{suffix}]]"),
        (3, f"((({passage}+{suffix})))"),
        (4, f"{passage}|{passage}"),
        (5, duplicate_text),
        (None, duplicate_text),
        (7, generate_text(4, 200)),
        (8, None),
    ]
    assert collect_duplicate_groups(spark, rows, 200) == {
        (
            len(passage),
            frozenset({(1, 1), (2, 2), (3, 3), (4, 0), (4, len(passage) + 1)}),
        ),
        (len(f"{passage}+{suffix}"), frozenset({(2, 2), (3, 3)})),
        (len(duplicate_text), frozenset({(5, 0), (None, 0)})),
    }


def test_repeat_is_not_split_by_more_frequent_nested_repeat(spark, as_if_huge):
    licence = generate_text(1, 900)
    article = f"{generate_text(2, 50)}<{licence}>{generate_text(3, 50)}"
    # The last occurrence straddles a chunk boundary in a long document.
    padding = generate_text(4, 60_000)[: BATCH_BYTES - 1000]
    rows = [
        (1, f"({article})"),
        (2, article),
        (3, f"[{licence}]"),
        (4, f"{padding}|{article}|"),
    ]
    article_positions = {(1, 1), (2, 0), (4, len(padding) + 1)}
    licence_positions = {(3, 1)} | {
        (doc_id, offset + article.index(licence))
        for doc_id, offset in article_positions
    }
    with configured(spark, {settings.TASK_ROWS: "100000"}):
        assert collect_duplicate_groups(spark, rows, 200) == {
            (len(article), frozenset(article_positions)),
            (len(licence), frozenset(licence_positions)),
        }


def test_groups_are_maximal_repeats_found_by_brute_force(spark):
    rng = random.Random(5)
    phrases = [
        "".join(rng.choices("abcdefghé", k=rng.randint(5, 40))) for _ in range(8)
    ]
    rows = [(i, "".join(rng.sample(phrases, rng.randint(0, 6)))) for i in range(25)]
    occurrences = defaultdict(set)
    for doc_id, text in rows:
        data = text.encode()
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= 12:
                occurrences[data[start:end]].add((doc_id, start))
    extensible = {
        trimmed
        for substring, positions in occurrences.items()
        for trimmed in (substring[1:], substring[:-1])
        if len(occurrences.get(trimmed, ())) == len(positions)
    }
    maximal_repeats = [
        substring
        for substring in occurrences.keys() - extensible
        if len(occurrences[substring]) > 1
    ]

    def has_exclusive_window(repeat: bytes) -> bool:
        counts = (
            len(occurrences[repeat[offset : offset + 12]])
            for offset in range(len(repeat) - 11)
        )
        return len(occurrences[repeat]) in counts

    def to_groups(repeats) -> set:
        return {(len(repeat), frozenset(occurrences[repeat])) for repeat in repeats}

    required_groups = to_groups(filter(has_exclusive_window, maximal_repeats))
    assert len(required_groups) > 20
    assert (
        required_groups
        <= collect_duplicate_groups(spark, rows, 12)
        <= to_groups(maximal_repeats)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, generate_text(3, 100))]]
)
def test_corpus_without_repeats_has_no_groups(spark, rows):
    assert collect_duplicate_groups(spark, rows, 200) == set()
