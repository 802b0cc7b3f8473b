"""Test that each pipeline stage removes the dirty data it targets and preserves the rest."""

import corpus_pipeline
from formtrace.llm import packing
from formtrace.llm.vocabulary import with_token_counts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    normalize_rows,
    to_cyrillic,
    make_edge_case_documents,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PASSAGE = generate_text(100, 70, "fr")
CLEAN_TEXTS = {
    i: generate_text(i, 300, ("en", "de", "fr")[i % 3]) for i in range(12)
} | {12: generate_text(12, 60_000)}
DIRTY_TEXTS = {
    20: None,
    21: "",
    22: "buy it now and save " * 30,
    30: " ".join(map(str, range(100))),
    31: f"{generate_text(31, 30)} {to_cyrillic(generate_text(32, 300))}",
    40: CLEAN_TEXTS[0],
    41: CLEAN_TEXTS[3].upper(),
    50: f"{generate_text(50, 60, 'fr')}é{PASSAGE}è",
    51: f"ĩ{PASSAGE}ê{generate_text(51, 60, 'fr')}",
    52: f"{PASSAGE}\n",
}


def documents(spark):
    clean_rows = [
        (i, text, ("en", "de", "fr")[i % 3], "web", len(text))
        for i, text in CLEAN_TEXTS.items()
    ]
    dirty_rows = [(i, text, None, None, None) for i, text in DIRTY_TEXTS.items()]
    edge_case_rows = [
        clean_rows[1],
        (None, generate_text(60, 50), None, None, None),
        (None,) * 5,
    ]
    return spark.createDataFrame(clean_rows + dirty_rows + edge_case_rows, SCHEMA)


def test_each_stage_drops_expected_documents(spark):
    docs, dropped_ids = documents(spark), []
    input_ids = {row.doc_id for row in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, "").collect()
        docs, output_ids = spark.createDataFrame(rows, SCHEMA), {
            row.doc_id for row in rows
        }
        dropped_ids.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_ids == [{20, 21, 22}, {30, 31}, {40, 41}, {52}]
    expected = CLEAN_TEXTS | {
        50: generate_text(50, 60, "fr"),
        51: generate_text(51, 60, "fr"),
        None: generate_text(60, 50),
    }
    assert len(rows) == len(expected)
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows if row.doc_id is not None)


def test_drops_unknown_language_in_known_script(spark):
    # Synthetic Dutch and Indonesian sentences.
    foreign_texts = [
        "De oude heren gaan in de regen naar het strand en eten daar een lange haring.",
        "Orang tua itu datang dengan senang hati dan tinggal di sana selama tiga hari.",
    ]
    held_out_texts = [generate_text(70, 60, lang) for lang in ("en", "de", "fr")]
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate(foreign_texts + held_out_texts, 70)
    ]
    docs = documents(spark).union(spark.createDataFrame(rows, SCHEMA))
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, "").filter(
        "doc_id >= 70"
    )
    assert {row.text for row in filtered_docs.collect()} == set(held_out_texts)


def test_pipeline_packs_all_tokens_of_cleaned_documents(spark, tmp_path, tokenizer):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected = CLEAN_TEXTS | {
        50: generate_text(50, 60, "fr"),
        51: generate_text(51, 60, "fr"),
        None: generate_text(60, 50),
    }
    assert dict(packed.groupBy("doc_id").sum("n_tokens").collect()) == {
        doc_id: len(tokenizer.encode_ordinary(text))
        for doc_id, text in expected.items()
    }


def test_pipeline_output_is_sufficient_to_build_sequences(spark, tmp_path, tokenizer):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in packed.columns
    expected = CLEAN_TEXTS | {
        50: generate_text(50, 60, "fr"),
        51: generate_text(51, 60, "fr"),
        None: generate_text(60, 50),
    }
    sequences = {
        row.sequence_id: row
        for row in packing.concat_packed_pieces(packed, pad_id=-1).collect()
    }
    tokens = {doc_id: [] for doc_id in expected}
    for piece in packed.orderBy("token_start").collect():
        input_ids = sequences[piece.sequence_id].input_ids
        assert len(input_ids) == piece.capacity
        tokens[piece.doc_id] += input_ids[piece.sequence_offset :][: piece.n_tokens]
    assert {doc_id: tokenizer.decode(ids) for doc_id, ids in tokens.items()} == expected


def test_preserves_tokens_of_rows_with_duplicate_or_null_ids(
    spark, vocabulary, tokenizer
):
    docs = spark.createDataFrame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    packed = corpus_pipeline.pack_documents(spark, docs, "")
    encoded = [
        (doc_id, tokenizer.encode_ordinary(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    assert normalize_rows(
        packed.select("doc_id", "token_start", "ids").collect()
    ) == normalize_rows(
        (doc_id, start, ids[start : start + 8192])
        for doc_id, ids in encoded
        for start in range(0, max(len(ids), 1), 8192)
    )
    assignments = packing.pack_sequences(with_token_counts(docs, vocabulary))
    assert normalize_rows(packed.drop("ids").collect()) == normalize_rows(
        assignments.collect()
    )
