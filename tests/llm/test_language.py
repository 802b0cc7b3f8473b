"""Test language identification against a reference naive Bayes classifier and on held-out text."""

import math
from collections import Counter
from itertools import groupby

import pytest

from formtrace.llm.language import NgramHasher, identify_languages, train_language_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    to_cyrillic,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(i, 80, lang), lang) for i in range(20) for lang in SYLLABLES]
    edge_case_rows = [(None, "en"), ("123", "xx"), (generate_text(1, 500, "fr"), None)]
    return train_language_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ("de", "en", "fr")
    rows = [
        (generate_text(100 + i, 5, lang).upper(), lang)
        for i in range(50)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(rows)


def test_scores_full_text_and_returns_undetermined_without_letters(spark, model):
    mostly_french = generate_text(1, 20_000, "de") + generate_text(2, 60_000, "fr")
    rows = make_edge_case_documents() + [(1, "12 + ½ ²"), (2, mostly_french)]
    predictions = identify_languages(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (1 / 3 <= row.score <= 1)
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["fr"]


def test_scores_match_naive_bayes_posteriors(spark):
    def count_ngrams(text: str) -> Counter:
        words = [
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalpha)
            if is_word
        ]
        text = f" {' '.join(words)} "
        return Counter(
            text[pos : pos + n] for n in (1, 2, 3) for pos in range(len(text) - n + 1)
        )

    examples = [("Abba, baa!", "x"), ("cab", "x"), ("cab", "x"), ("bac  acca", "y")]
    counts = {"x": Counter(), "y": Counter()}
    for text, lang in examples:
        counts[lang] += count_ngrams(text)
    known_ngrams = counts["x"] | counts["y"]

    def joint_probability(text: str, lang: str) -> float:
        total = counts[lang].total() + len(known_ngrams)
        likelihoods = (
            (counts[lang][g] + 1) / total
            for g in count_ngrams(text).elements()
            if g in known_ngrams
        )
        return {"x": 3 / 4, "y": 1 / 4}[lang] * math.prod(likelihoods)

    model = train_language_model(
        spark.createDataFrame(examples, LABELLED_SCHEMA),
        NgramHasher(3, 20),
        smoothing=1,
    )
    docs = spark.createDataFrame(
        enumerate(["a", "ac", "b-ca", "zz c"]), DOCUMENTS_SCHEMA
    ).coalesce(1)
    for row in identify_languages(docs, model).collect():
        p_x = joint_probability(row.text, "x")
        p_y = joint_probability(row.text, "y")
        assert row.lang_pred == ("x" if p_x > p_y else "y")
        assert row.score == pytest.approx(max(p_x, p_y) / (p_x + p_y), rel=1e-5)


def test_familiarity_is_fraction_of_text_in_predicted_language(spark, model):
    known_text = generate_text(200, 300)
    foreign_text = to_cyrillic(generate_text(201, 300))
    texts = [known_text, f"{known_text} {foreign_text}", foreign_text, "12", None]
    predictions = identify_languages(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA), model
    )
    familiarities = [row.familiarity for row in sorted(predictions.collect())]
    assert familiarities == pytest.approx([1, 0.5, 0, 0, 0], abs=0.1)


def test_breaks_ties_alphabetically(spark):
    docs = spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    predictions = identify_languages(docs, train_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("a", 0.5)}


def test_returns_undetermined_without_training_labels(spark):
    docs = spark.createDataFrame([("some text", None)], LABELLED_SCHEMA)
    assert identify_languages(docs, train_language_model(docs)).first()[2:] == (
        "und",
        0.0,
        0.0,
    )


def test_rejects_model_too_large_to_broadcast(spark):
    docs = spark.range(200).selectExpr("'text' AS text", "CAST(id AS STRING) AS lang")
    with pytest.raises(ValueError, match="128 languages"):
        train_language_model(docs)
