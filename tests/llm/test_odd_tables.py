"""Test that every operator and stage handles empty inputs and column name collisions."""

import pytest

import corpus_pipeline
from formtrace.llm import bpe, search, warc
from formtrace.llm.language import identify_languages, train_language_model
from formtrace.llm.packing import pack_sequences
from formtrace.llm.preferences import format_preferences
from formtrace.llm.quality import judge_repetition
from formtrace.llm.sharding import assign_shards
from formtrace.llm.simhash import near_duplicate_groups
from formtrace.llm.substring_dedup import remove_repeats
from formtrace.llm.vocabulary import Vocabulary
from formtrace.sources.scratch import scratch_folder
from tests.llm.corpus import generate_text

SCHEMA = """doc_id long, text string, lang string, n_tokens long, page_id long, url string,
    html string, vec_id long, embedding array<float>, conv_id long, turn long, role string"""
CONFLICTING_COLUMNS = """row id key data start length bucket spans kept_bytes removed_spans KEPT n_words score
    lang_pred fingerprint root component_id size shard slot unit rank batch total block ids decoded
    vector cell payload content original segment chosen is_chosen familiarity a.b""".split()


def archived(pages):
    archive_dir = f"{scratch_folder(pages.sparkSession).uri}/archives"
    warc.write_warc(pages, archive_dir)
    return warc.read_warc(pages.sparkSession, archive_dir)


OPERATORS = {
    "remove_repeats": remove_repeats,
    "pack_sequences": pack_sequences,
    "identify_languages": lambda docs: identify_languages(
        docs, train_language_model(docs)
    ),
    "warc": archived,
    "near_duplicate_groups": near_duplicate_groups,
    "assign_shards": assign_shards,
    "format_preferences": lambda turns: format_preferences(
        turns, turns, Vocabulary.load()
    ),
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, Vocabulary.load()), Vocabulary.load()
    ),
    "judge_repetition": judge_repetition,
    "top_k": lambda df: search.top_k(search.quantize(df), search.quantize(df)),
}


@pytest.fixture
def table(spark):
    rows = [
        (i, generate_text(i, 60), "en", 9, i, "u", "<p>", i, [0.5], i, 0, "user")
        for i in (1, 2)
    ]
    conflicting_exprs = (
        f"map('own', doc_id) AS `{name}`" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_exprs)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_overwrites_only_its_output_columns(table, name):
    result = OPERATORS[name](table)
    empty_result = OPERATORS[name](table.filter("doc_id < 0"))
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = result.collect()
    assert len(rows) == 2
    if "text" in result.columns:
        assert {column.lower() for column in table.columns} <= {
            c.lower() for c in result.columns
        }
        assert all(row["row"] == row["a.b"] == {"own": row.doc_id} for row in rows)
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_clean_rows_and_input_columns(spark, table, name, stage):
    result = stage(spark, table, "")
    empty_result = stage(spark, table.filter("doc_id < 0"), "")
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
    if stage is corpus_pipeline.pack_documents:
        assert sorted(row.doc_id for row in result.collect()) == [1, 2]
    else:
        assert (result.dtypes, sorted(result.collect())) == (
            table.dtypes,
            table.collect(),
        )
