"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest

from formtrace.llm.components import EDGE_SCHEMA, connected_components
from formtrace.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    link_near_fingerprints,
)
from tests.llm.brute_force import (
    UINT64_MASK,
    compute_simhash,
    find_connected_components,
    find_near_duplicate_pairs,
    signed,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    normalize_rows,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    overlapping_docs = [
        (i, " ".join(generate_text(1, 900).split()[2 * i :][:600])) for i in range(40)
    ]
    text_variants = [(50, "Two WORDS"), (51, "two\twords "), (52, "É a"), (53, "é a")]
    return (
        make_edge_case_documents()
        + overlapping_docs
        + text_variants
        + [(54, generate_text(2, 80)), (None, generate_text(2, 80))]
    )


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    roots = find_connected_components(distinct, find_near_duplicate_pairs(distinct))

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            i
            for i, other_fp in fingerprints
            if i is not None and roots[other_fp] == roots[fp]
        )
        return min(ids, default=None)

    return normalize_rows(
        (doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints
    )


def test_groups_match_brute_force(spark, rows, expected):
    assert (
        len({fp for _, fp, _ in expected}) > len({group for *_, group in expected}) + 10
    )
    groups_df = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert normalize_rows(groups_df.collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    deduped_rows = drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert set(map(tuple, deduped_rows)) <= set(rows)
    # Two unrelated texts share doc_id 906, and each forms its own group.
    groups = [*{(group,) for *_, group in expected}, (906,)]
    assert normalize_rows(row[:1] for row in deduped_rows) == normalize_rows(groups)


@pytest.mark.parametrize(
    "radius, shelf_size, tile_size", [(3, 10_000, 16), (3, 40, 3), (0, 40, 3)]
)
def test_preserves_connectivity_across_buckets_and_tiles(
    spark, radius, shelf_size, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, UINT64_MASK, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 3, 4]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_near_fingerprints(
        fingerprints_df, SimHashConfig(3, radius, shelf_size, tile_size)
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_merges_components_spanning_multiple_tasks(spark, as_if_huge):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 320)),
        (500, 500),
    ]
    rng.shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges * 2, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
