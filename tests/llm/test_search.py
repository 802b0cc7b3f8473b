"""Test pruned top-k vector search against brute-force search."""

import math

import numpy as np
import pytest

from formtrace.llm.search import SearchConfig, quantize, segment_statistics, top_k
from tests.llm.brute_force import search_brute_force

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_distance_lower_bounds_tighten_with_finer_segments():
    vectors = np.random.default_rng(0).integers(-50, 50, (200, 32))
    levels = [
        *(segment_statistics(vectors, length) for length in (32, 16, 4, 2)),
        vectors,
    ]
    squared_distances = np.array(
        [((level - level[0]) ** 2).sum(axis=1) for level in levels]
    )
    assert (np.diff(squared_distances, axis=0) > -1e-6).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force(spark, metric):
    rng = np.random.default_rng(1)
    vector_groups = [
        rng.integers(-1, 2, (400, 21)),
        rng.integers(-3, 4, (700, 21)).cumsum(axis=1),
        np.tile(rng.integers(-9, 9, 21), (500, 1)),
        2**27 + rng.integers(0, 3, (40, 21)),
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(
        k=45, metric=metric, block_rows=700 if metric == "euclidean" else 150
    )
    actual = top_k(vectors_df.filter("vec_id % 7 = 0"), vectors_df, config).collect()
    assert sorted(map(tuple, actual)) == search_brute_force(vectors, 7, config)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.75]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        *enumerate([None, [None], [math.nan], [1.0, math.inf], [1e30], [1e9]], 4),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    actual = top_k(vectors_df.filter("vec_id % 4 = 0"), vectors_df).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 2048), (0, 2, 2, 0), (0, 3, 3, -64)]
