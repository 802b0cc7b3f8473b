"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

Over a segment of n components, the squared distance between two vectors is at least
``n * ((mean - mean')**2 + (std - std')**2)`` (Hwang, Han and Ahn, "A fast nearest neighbor search
algorithm by nonlinear embedding", 2012). Shorter segments give a tighter bound at a higher cost.
Since ``2 * q.x = |q|**2 + |x|**2 - distance**2``, this also gives an upper bound on the inner
product. A pair is pruned at the first resolution that shows it cannot beat the query's current k-th
best score, and the remaining pairs are scored exactly.

Each pair of query and candidate blocks is processed in one task and yields up to k rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, lcm
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from formtrace.functions import aggregate, derive, over
from formtrace.llm.batches import ddl_to_arrow_schema
from formtrace.llm.checkpoints import store

_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Up to this squared norm, every score fits in a long.
_MAX_SQUARED_NORM = 2**60
# Up to this squared norm, inner products are also exact in doubles, which multiply much faster.
_MAX_EXACT_FLOAT_INT = 2**53
# Number of queries and candidates whose bounds are computed at a time.
_TILE_SIZE = 512
_DENSE_FRACTION_THRESHOLD = 1 / 16
# Relative to the squared norms; well above the rounding error of a bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Segment lengths and block size affect performance, not the result."""

    k: int = 20
    metric: Literal["inner_product", "euclidean"] = "inner_product"
    segment_lengths: tuple[int, ...] = (16, 4, 2)
    block_rows: int = 8192


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Add ``vector``: ``floor(scale * x)`` for each component of ``embedding``, cast to double.

    The vector is null if the embedding is null, or has a component that is null, is not finite or
    would overflow a long.
    """
    scaled = f"{scale} * CAST(x AS DOUBLE)"
    is_valid = f"forall(embedding, x -> abs({scaled}) < 9e18D)"
    return derive(
        vectors,
        vector=f"IF({is_valid}, transform(embedding, x -> floor({scaled})), NULL)",
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` best candidates per query, as rows ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. The score is the inner product, or the
    negated squared distance. Ranks start at 1, and ties go to the smaller id. The candidate with
    the query's own id is excluded. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the smallest vector. A row is dropped if its id, its vector or a component is null, or
    if its norm is 2**30 or more, since scores could then overflow.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    grid_cols, grid_rows = (
        df.count() // config.block_rows + 1 for df in (candidates, queries)
    )

    def group_by_cell(
        df: DataFrame, num_blocks: int, num_replicas: int, cell_expr: str
    ) -> GroupedData:
        replicated = derive(
            df,
            own=f"pmod(xxhash64(vec_id), {num_blocks})",
            other=f"explode(sequence(0L, {num_replicas - 1}))",
        )
        return replicated.selectExpr(
            f"{cell_expr} AS cell", "vec_id", "vector"
        ).groupBy("cell")

    schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = (
            _search_cell(query_table, candidate_table, config)
            if len(query_table) and len(candidate_table)
            else []
        )
        return pa.Table.from_batches(
            (pa.record_batch(hits, schema) for hits in results), schema
        )

    query_cells = group_by_cell(
        queries, grid_rows, grid_cols, f"own * {grid_cols} + other"
    )
    candidate_cells = group_by_cell(
        candidates, grid_cols, grid_rows, f"other * {grid_cols} + own"
    )
    hits = query_cells.cogroup(candidate_cells).applyInArrow(search_cell, _HIT_SCHEMA)
    ranked = derive(
        hits, rank=f"row_number() {over(['query_id'], 'score DESC, vec_id')}"
    )
    return ranked.filter(f"rank <= {config.k}").select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x)"
    valid = df.filter(f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}")
    typed = valid.selectExpr("CAST(vec_id AS LONG)", "CAST(vector AS ARRAY<LONG>)")
    return store(aggregate(typed, ["vec_id"], vector="min(vector)"))


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by id, with their squared norms and segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, table: pa.Table, dimensions: int, segment_lengths: tuple[int, ...]
    ) -> "_Block":
        table = table.sort_by("vec_id")
        list_array = table["vector"].combine_chunks()
        vectors = np.zeros((len(table), dimensions), np.int64)
        has_value = (
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        )
        vectors[has_value] = list_array.flatten().to_numpy()
        levels = [segment_statistics(vectors, length) for length in segment_lengths]
        return cls(
            table["vec_id"].to_numpy(), vectors, (vectors**2).sum(axis=1), levels
        )

    def tile(self, start: int, size: int) -> "_Block":
        rows = slice(start, start + size)
        levels = [level[rows] for level in self.levels]
        return _Block(self.ids[rows], self.vectors[rows], self.squares[rows], levels)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the scaled mean and standard deviation of each segment.

    Distances between the resulting rows are lower bounds on the distances between the vectors, and
    each row has the same norm as its vector.
    """
    segments = vectors.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _search_cell(
    query_table: pa.Table, candidate_table: pa.Table, config: SearchConfig
) -> Iterator[list]:
    max_length = max(
        pc.max(pc.list_value_length(t["vector"])).as_py()
        for t in (query_table, candidate_table)
    )
    segment_lcm = lcm(*config.segment_lengths)
    dimensions = max(1, ceil(max_length / segment_lcm)) * segment_lcm
    queries = _Block.of(query_table, dimensions, config.segment_lengths)
    candidates = _Block.of(candidate_table, dimensions, config.segment_lengths)
    for start in range(0, len(queries.ids), _TILE_SIZE):
        yield _scan_top_k(queries.tile(start, _TILE_SIZE), candidates, config)


def _scan_top_k(
    queries: _Block, candidates: _Block, config: SearchConfig
) -> list[np.ndarray]:
    """Scan the candidates in tiles that start small, to establish a pruning threshold early."""
    best = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    start = 0
    while start < len(candidates.ids):
        size = min(_TILE_SIZE, start + 2 * config.k)
        best = np.hstack(
            [
                best,
                _prune_and_score_pairs(
                    queries, candidates.tile(start, size), thresholds, config
                ),
            ]
        )
        query, _, score = best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        thresholds[query[rank == config.k]] = score[rank == config.k]
        best = best[:, rank <= config.k]
        start = start + size
    return [queries.ids[best[0]], best[1], best[2]]


def _prune_and_score_pairs(
    queries: _Block, tile: _Block, thresholds: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Return the query index, candidate id and score of each pair above its query's threshold.

    Ties are excluded because candidates are scanned in ascending id order. While many of the tile's
    pairs remain active, one dense matrix product is cheaper than gathering them individually.
    """

    def compute_scores(products: np.ndarray, rows, columns) -> np.ndarray:
        if config.metric == "inner_product":
            return products
        return 2 * products - queries.squares[rows] - tile.squares[columns]

    max_squared_norm = max(queries.squares.max(), tile.squares.max())
    min_scores = thresholds + 1 - _TOLERANCE * max_squared_norm
    active = queries.ids[:, None] != tile.ids
    for query_stats, tile_stats in zip(queries.levels, tile.levels):
        if np.count_nonzero(active) > _DENSE_FRACTION_THRESHOLD * active.size:
            active &= (
                compute_scores(query_stats @ tile_stats.T, np.s_[:, None], np.s_[:])
                >= min_scores[:, None]
            )
        else:
            rows, columns = np.nonzero(active)
            bounds = compute_scores(
                np.vecdot(query_stats[rows], tile_stats[columns]), rows, columns
            )
            active[rows, columns] = bounds >= min_scores[rows]

    rows, columns = np.nonzero(active)
    if len(rows) > _DENSE_FRACTION_THRESHOLD * active.size:
        dtype = float if max_squared_norm < _MAX_EXACT_FLOAT_INT else np.int64
        products = (queries.vectors.astype(dtype) @ tile.vectors.astype(dtype).T)[
            active
        ]
    else:
        products = np.vecdot(queries.vectors[rows], tile.vectors[columns])
    scores = compute_scores(products.astype(np.int64), rows, columns)
    is_hit = scores > thresholds[rows]
    return np.stack([rows[is_hit], tile.ids[columns[is_hit]], scores[is_hit]])
