"""Jobs that run the text operators on a data directory and report per-row results."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.llm import bpe, search, warc
from formtrace.llm.frames import utf8_bytes_expr
from formtrace.llm.language import identify_languages, train_language_model
from formtrace.llm.packing import pack_sequences
from formtrace.llm.quality import judge_repetition
from formtrace.llm.sharding import assign_shards
from formtrace.llm.simhash import near_duplicate_groups
from formtrace.llm.substring_dedup import remove_repeats
from formtrace.llm.vocabulary import Vocabulary, with_token_counts
from formtrace.sources.inputs import input_path
from formtrace.sources.scratch import scratch_folder

_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table)).selectExpr(*columns)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return _read_table(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"CAST(length({utf8_bytes_expr()}) AS LONG) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "CAST(size(removed_spans) AS LONG) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "removed_spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8192 tokens."""
    return pack_sequences(
        with_token_counts(_read_documents(spark, data_dir), Vocabulary.load())
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = _read_documents(spark, data_dir, "lang", f"{_IS_HELD_OUT} AS held_out")
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the records read back from them."""
    archive_dir = f"{scratch_folder(spark).uri}/archives"
    warc.write_warc(
        _read_table(spark, data_dir, "pages", "page_id", "url", "html"), archive_dir
    )
    return warc.read_warc(spark, archive_dir).selectExpr(
        f"{warc.page_id_expr('record_id')} AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{warc.page_id_expr('refers_to')} AS refers_to",
        "error",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards.

    ``law`` names the balancing guarantee: near-equal byte sizes. Assignments depend on the whole
    corpus rather than on a key, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    docs = _read_documents(spark, data_dir, f"crc32({utf8_bytes_expr()}) AS text_crc32")
    docs_with_counts = with_token_counts(docs, Vocabulary.load())
    return assign_shards(docs_with_counts, shards=16, keep_text=False).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE; return digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS LONG) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the repetition rules."""
    return judge_repetition(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = search.quantize(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    )
    return search.top_k(vectors.filter("vec_id % 20 = 0"), vectors)
