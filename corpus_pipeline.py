"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtrace.llm.checkpoints import store
from formtrace.llm.frames import unnest_row, nest_row
from formtrace.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from formtrace.llm.packing import pack_tokens
from formtrace.llm.quality import judge_repetition
from formtrace.llm.simhash import drop_near_duplicates
from formtrace.llm.substring_dedup import remove_repeats
from formtrace.llm.vocabulary import Vocabulary, with_token_ids
from formtrace.session import logged_step
from formtrace.sources.inputs import input_path
from formtrace.sources.scratch import scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.65
# Clean held-out documents score 0.7 or higher; unseen languages score about 0.3.
MIN_FAMILIARITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including null and empty ones."""
    return unnest_row(judge_repetition(nest_row(docs, text="text")).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Null texts, texts without letters and texts that match no known language are dropped.
    A null ``lang`` only excludes a row from training. If no row is labeled, there is no training
    data and all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions_df = identify_languages(nest_row(docs, text="text"), model)
    is_confident = f"score >= {MIN_LANGUAGE_SCORE} AND familiarity >= {MIN_FAMILIARITY}"
    return unnest_row(
        predictions_df.filter(f"lang_pred != '{UNDETERMINED}' AND {is_confident}")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicated passage and update ``n_chars``.

    Documents left with only whitespace are dropped. Documents with nothing to remove, including
    null and empty ones, pass through unchanged.
    """
    deduped_df = remove_repeats(nest_row(docs, text="text"), whole_characters=True)
    is_unchanged = F.size("removed_spans") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    updated_row = F.col("row").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        length = F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_rows = F.when(is_unchanged, F.array("row")).when(
        remaining_text.rlike(r"\S"), F.array(updated_row)
    )
    return deduped_df.select(F.inline(output_rows))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens a position in a sequence. Null or empty text gets an unassigned row.

    Each piece includes its token ``ids``, so ``concat_packed_pieces`` can build the sequences.
    """
    return pack_tokens(with_token_ids(docs.select("doc_id", "text"), Vocabulary.load()))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    previous_dir = None
    for name, stage in STAGES:
        output_dir = scratch_folder(spark)
        with logged_step(spark, name), scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs
