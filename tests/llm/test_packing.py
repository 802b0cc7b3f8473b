"""Test that packing assigns each token exactly once and selects and shrinks bins by cost."""

import random
from collections import Counter, defaultdict

from formtrace.llm.packing import (
    best_fit_decreasing,
    materialize_sequences,
    pack_sequences,
    training_costs,
)

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_assigns_item_to_best_fit_bin():
    assert best_fit_decreasing([7, 4, 4, 2], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_opens_bin_with_lowest_cost_per_token():
    assert best_fit_decreasing([4] * 4, {4: 5, 8: 9})[2] == [8, 8]
    assert best_fit_decreasing([4] * 4, {4: 4, 8: 9})[2] == [4, 4, 4, 4]
    assert best_fit_decreasing([6, 4, 2], {4: 4, 8: 9}) == (
        [0, 1, 0],
        [0, 0, 6],
        [8, 4],
    )


def test_shrinks_bin_to_cheapest_sufficient_capacity():
    assert best_fit_decreasing([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]
    assert best_fit_decreasing([6, 6, 6], {6: 8, 7: 7.5, 10: 10})[2] == [7, 7, 7]


def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(i, int(rng.lognormvariate(6, 1.2))) for i in range(900)]
    rows += [
        (None, 70),
        (None, None),
        (-1, 0),
        (-2, -5),
        (-3, 8192),
        (-4, 1_000_001),
        *rows[:3],
    ]
    docs = spark.createDataFrame(rows, LENGTHS_SCHEMA)
    assignments = pack_sequences(docs, batch_pieces=300).collect()
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, start, min(8192, total - start))
        for doc_id, n in rows
        for total in [max(n or 0, 0)]
        for start in range(0, max(total, 1), 8192)
    )
    sequences = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.sequence_offset or 0):
        assert (row.sequence_id is None) == (row.n_tokens == 0)
        sequences[row.sequence_id].append(row)
    del sequences[None]
    for pieces in sequences.values():
        end_offsets = [piece.sequence_offset + piece.n_tokens for piece in pieces]
        assert [piece.sequence_offset for piece in pieces] == [0, *end_offsets[:-1]]
        min_capacity = min(
            length for length in training_costs() if length >= end_offsets[-1]
        )
        assert {piece.capacity for piece in pieces} == {min_capacity}
    capacities = [pieces[0].capacity for pieces in sequences.values()]
    assert len(set(capacities)) >= 3
    assert sum(row.n_tokens for row in assignments) > 0.99 * sum(capacities)
    repartitioned_assignments = pack_sequences(
        docs.repartition(5), batch_pieces=300
    ).collect()
    assert Counter(repartitioned_assignments) == Counter(assignments)


def test_materializes_sequences_from_assigned_pieces(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6, 7]), (None, [8]), (None, [8]), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assignments = pack_sequences(
        encoded.selectExpr("doc_id", "size(ids) AS n_tokens"), {5: 5}
    )
    assert sorted(materialize_sequences(assignments, encoded, pad_id=0).collect()) == [
        (0, [1, 2, 3, 4, 5], [1], [5]),
        (1, [6, 7, 8, 8, 0], [1, None, None], [2, 1, 1]),
    ]
