"""Test the jobs on a small dataset with edge cases, using brute-force and round-trip checks."""

import hashlib
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from formtrace.llm import queries
from formtrace.llm.search import SearchConfig
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
REGULAR_DOCUMENTS = [
    (i, generate_text(i, 40 + i, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(90)
]
EDGE_CASE_DOCUMENTS = [
    (i, text, None) for i, (_, text) in enumerate(make_edge_case_documents(), 100)
]
TEXTS = {
    doc_id: (text or "").encode()
    for doc_id, text, _ in REGULAR_DOCUMENTS + EDGE_CASE_DOCUMENTS
}
PAGES = {1: "é" * 500, 2: "é" * 500, 3: "x" * 999, 4: "x" * 999, 5: None}
VECTORS = np.random.default_rng(0).normal(0, 0.05, (90, 8)).astype(np.float32)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    embeddings = [*enumerate(VECTORS.tolist()), (100, None), (101, [float("nan")] * 8)]
    pages = [(page_id, None, html) for page_id, html in PAGES.items()]
    tables = {
        "documents": (
            REGULAR_DOCUMENTS + EDGE_CASE_DOCUMENTS,
            "doc_id long, text string, lang string",
        ),
        "pages": (pages, "page_id long, url string, html string"),
        "embeddings": (embeddings, "vec_id long, embedding array<float>"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(data_dir / f"{name}.parquet"))
    return lambda job: job(spark, str(data_dir)).collect()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(run):
    expected = [
        (
            i,
            len(TEXTS[i]),
            len(TEXTS[i]) - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for i, spans, deduplicated in brute_force.remove_repeats_brute_force(
            [d[:2] for d in REGULAR_DOCUMENTS + EDGE_CASE_DOCUMENTS], 200
        )
    ]
    assert sorted(row[:5] for row in run(queries.repeated_passages)) == sorted(expected)


def test_packed_sequences(run, tokenizer):
    token_counts = Counter()
    for row in run(queries.packed_sequences):
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        i: len(tokenizer.encode_ordinary(text.decode())) for i, text in TEXTS.items()
    }


def test_predicted_languages(run):
    actual = {row.doc_id: row[1:3] for row in run(queries.predicted_languages)}
    assert actual.keys() == TEXTS.keys()
    assert all(
        actual[i] == (crc32(b"%d" % i) % 3 == 1, lang)
        for i, _, lang in REGULAR_DOCUMENTS
    )
    assert {actual[i][1] for i, text in TEXTS.items() if not text.strip()} == {"und"}


def test_archived_pages(run):
    record_metadata = dict.fromkeys(PAGES, ("response", None)) | {1: ("revisit", 2)}
    expected = [
        (i, len(data), hashlib.sha1(data).hexdigest(), *record_metadata[i], None)
        for i, html in PAGES.items()
        for data in [(html or "").encode()]
    ]
    assert normalize_rows(run(queries.archived_pages)) == expected


def test_near_duplicates(run):
    fingerprints = {
        i: brute_force.compute_simhash(text.decode()) for i, text in TEXTS.items()
    }
    components = brute_force.find_connected_components(
        fingerprints.values(),
        brute_force.find_near_duplicate_pairs(fingerprints.values()),
    )
    assert sorted(run(queries.near_duplicates)) == [
        (
            i,
            f"{fingerprint % 2**64:016x}",
            min(
                j
                for j in fingerprints
                if components[fingerprints[j]] == components[fingerprint]
            ),
        )
        for i, fingerprint in fingerprints.items()
    ]


def test_balanced_shards(run):
    assignments = run(queries.balanced_shards)
    assert sorted(row[:4] for row in assignments) == [
        (i, len(text) + 1, crc32(text), "bytes") for i, text in TEXTS.items()
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    expected_slots = [
        (shard, slot, None) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert sorted(row[4:] for row in assignments) == expected_slots
    assert len(shard_sizes) == 16


def test_encoded_documents(run, tokenizer):
    assert sorted(run(queries.encoded_documents)) == [
        (i, len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text))
        for i, text in TEXTS.items()
        for ids in [tokenizer.encode_ordinary(text.decode())]
    ]


def test_repetition_quality(run):
    actual = {
        row[0]: (*row[1:6], *row[8:], *row[6:8])
        for row in run(queries.repetition_quality)
    }
    assert actual == {
        i: brute_force.compute_quality_signals(text.decode())
        for i, text in TEXTS.items()
    }


def test_top_inner_products(run):
    quantized = np.floor(64 * VECTORS.astype(float)).astype(int)
    expected = brute_force.search_brute_force(quantized, 20, SearchConfig())
    assert sorted(run(queries.top_inner_products)) == expected
