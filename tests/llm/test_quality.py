"""Test quality signals against the brute-force reference and at their threshold boundaries."""

import random

from formtrace.llm.quality import judge_repetition
from tests.llm.brute_force import compute_quality_signals
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)


def make_distinct_words(n: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i:04}" for i in range(n))


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é ", "a\n", "#\r\n", "\n"]
    rows = make_edge_case_documents() + [
        *(
            (i, "".join(rng.choices(fragments, k=rng.randint(0, 300))))
            for i in range(60)
        ),
        *(
            (i, f"{generate_text(i, 30)}\n{generate_text(0, i - 57)}\n" * 2)
            for i in range(60, 70)
        ),
    ]
    actual = judge_repetition(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).drop(
        "text"
    )
    expected = [(doc_id, *compute_quality_signals(text)) for doc_id, text in rows]
    assert normalize_rows(actual.collect()) == normalize_rows(expected)


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeat(n_repeated: int, n_unique: int) -> str:
        return " ".join(
            [make_distinct_words(n_repeated, "r"), make_distinct_words(n_unique)] * 2
        )[: -6 * n_unique]

    phrases = " ".join(f"{make_distinct_words(5, 'r')} x{i:04}" for i in range(9))
    cases = {
        make_distinct_words(19): (True, False),
        make_distinct_words(20): (False, True),
        make_text_with_repeat(15, 70): (False, True),
        make_text_with_repeat(15, 69): (True, False),
        make_text_with_repeat(200, 2000): (False, True),
        make_text_with_repeat(201, 2000): (False, False),
        f"{phrases} {make_distinct_words(96)}": (False, True),
        f"{phrases} {make_distinct_words(95)}": (False, False),
    }
    actual = judge_repetition(
        spark.createDataFrame(enumerate(cases), DOCUMENTS_SCHEMA)
    ).collect()
    assert {row.text: (row.base_failed, row.kept) for row in actual} == cases


def test_measures_long_single_word_repeat_without_truncation(spark):
    row = judge_repetition(
        spark.createDataFrame([(1, "la " * 200_000)], DOCUMENTS_SCHEMA)
    ).first()
    assert (row.n_repeat_words, row.longest_repeat, row.covered_fraction) == (
        200_000,
        199_999,
        1,
    )
