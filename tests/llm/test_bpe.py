"""Test that BPE encoding over distinct words matches tiktoken and decodes to the original text."""

import sys

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from formtrace.llm import bpe
from formtrace.llm.vocabulary import Vocabulary, with_token_counts, word_splitter
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "I'll say it's   'so'\n\n  \n we've\tdone 12345678 ²½ ",
    "<|endoftext|> is ordinary text\r\n",
    "é   ﷽ 👩‍👩‍👧 �",
    "a" * 5001,
    "letters of Unicode 17: \u088f's a\ua7cf'll 1\U000323b0't",
]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("aaabeinrstüé漢", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(vocabulary, tokenizer, word):
    assert vocabulary.encode_word(word.encode()) == tokenizer.encode_ordinary(word)


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(
    vocabulary, tokenizer
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    text = "".join(f"{character}'s {character}1\n" for character in assigned_chars)
    words = word_splitter(vocabulary.pattern)(text)
    encoded = {word: vocabulary.encode_word(word.encode()) for word in set(words)}
    assert [
        token for word in words for token in encoded[word]
    ] == tokenizer.encode_ordinary(text)


def assert_round_trip(spark, rows, vocabulary, tokenizer, **options):
    encoded = bpe.encode(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), vocabulary, **options
    )
    actual = [
        (i, ids, bytes(data))
        for i, ids, data in bpe.decode(encoded, vocabulary).collect()
    ]
    texts = [(i, text or "") for i, text in rows]
    expected = [
        (i, tokenizer.encode_ordinary(text), text.encode()) for i, text in texts
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_edge_case_texts_round_trip(spark, vocabulary, tokenizer):
    assert_round_trip(
        spark,
        make_edge_case_documents() + list(enumerate(EDGE_CASE_TEXTS)),
        vocabulary,
        tokenizer,
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("formtrace")
    ]


def test_round_trip_across_multiple_blocks(spark, vocabulary, tokenizer, as_if_huge):
    rows = [(i, None) for i in range(40)] + [
        (i, generate_text(i % 30, i, "de")) for i in range(60)
    ]
    assert_round_trip(spark, rows, vocabulary, tokenizer, block_bytes=300)


def test_preserves_token_ids_wider_than_16_bits(spark):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    large_id_vocabulary = Vocabulary(byte_ranks | {b"ab": 65_535, b"abc": 70_000})
    docs = spark.createDataFrame([(1, "abc,abd")], DOCUMENTS_SCHEMA)
    assert bpe.encode(docs, large_id_vocabulary).first().ids == [
        70_000,
        44,
        65_535,
        100,
    ]


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([0, 99_999],), ([None],), ([],), ([0, 0],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded.collect()] == [None, None, None, b"", b"!!"]


def test_counts_tokens_in_texts_of_any_length(spark, vocabulary, tokenizer):
    rows = make_edge_case_documents() + [(1, "\x0b" * 1_100_000)]
    for row in with_token_counts(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), vocabulary
    ).collect():
        expected = (
            1_100_000
            if row.doc_id == 1
            else len(tokenizer.encode_ordinary(row.text or ""))
        )
        assert row.n_tokens == expected
