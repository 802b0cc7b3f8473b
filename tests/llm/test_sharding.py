"""Tests that sharding balances bytes, tokens and rows while co-locating duplicate texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from formtrace.llm.sharding import assign_shards, dot_product_fit, write_shards
from tests.llm.corpus import normalize_rows, make_edge_case_documents

TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long"


def make_mixed_documents(n: int) -> list[tuple]:
    """Build documents with independent byte and token counts, so each needs its own balancing."""
    rng = random.Random(0)
    return [
        (i, f"{i} ".ljust(rng.randint(9, 300)), rng.choice([5, 5, 200]))
        for i in range(n)
    ]


def compute_shard_imbalance(assigned_rows: list, shards: int) -> np.ndarray:
    """Return (max - min) / mean of the shard loads for bytes, tokens and rows."""
    loads = np.zeros((shards, 3))
    slots_by_shard = defaultdict(list)
    for row in assigned_rows:
        loads[row.shard] += row.size, row.n_tokens or 0, 1
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_dot_product_fit_matches_demand_to_remaining_capacity():
    demands = np.array([[1, 9], [1, 1]])
    assert dot_product_fit(demands, np.array([[2, 2], [1, 9]])).tolist() == [1, 0]


@pytest.mark.parametrize("batch_groups", [50_000, 400])
def test_balances_bytes_tokens_and_rows_with_skewed_groups(spark, batch_groups):
    duplicates = [(-i, "a common text".ljust(150), 60) for i in range(1, 300)]
    rows = (
        make_mixed_documents(2000) + duplicates + [(5000, "long".ljust(30_000), 9000)]
    )
    assigned_rows = assign_shards(
        spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA), 4, True, batch_groups
    ).collect()
    assert normalize_rows(row[:3] for row in assigned_rows) == normalize_rows(rows)
    assert len({row.shard for row in assigned_rows if row.doc_id < 0}) == 1
    assert (compute_shard_imbalance(assigned_rows, 4) < [0.01, 0.05, 0.05]).all()


def test_splits_oversized_duplicate_group_across_shards(spark):
    rows = make_mixed_documents(600) + [(7, "a third of all rows".ljust(150), 60)] * 300
    assigned_rows = assign_shards(
        spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA), 8, keep_text=False
    ).collect()
    assert len(assigned_rows) == len(rows)
    assert compute_shard_imbalance(assigned_rows, 8)[0] < 0.02


def test_writes_edge_case_rows_to_shards_in_slot_order(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    write_shards(
        assign_shards(spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA), 3),
        str(tmp_path / "shards"),
    )
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    written_rows = shards_df.orderBy(
        "_metadata.file_path", "_metadata.row_index"
    ).collect()
    assert normalize_rows(row[:3] for row in written_rows) == normalize_rows(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in written_rows)
    assert len({row.shard for row in written_rows if not row.text}) == 1
    for shard in range(3):
        slots = [row.slot for row in written_rows if row.shard == shard]
        assert slots == list(range(len(slots)))
