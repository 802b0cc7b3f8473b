"""Exact dynamic time warping (DTW) of each run's force curve against its design's benchmark.

Both curves are split into pieces, which partitions the cost matrix into tiles of bounded area. A
tile depends only on the last row of the tile above it and the last column of the tile to its left,
so each anti-diagonal (wavefront) is one Spark job over all runs. Typical runs fit in a single tile.
"""

from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import aggregate, derive, floor_to, stack
from formtrace.operators.groups import pack
from formtrace.operators.joins import LookupTable, lookup_join
from formtrace.operators.series import with_running_aggregates
from formtrace.schema import RUN_KEY
from formtrace.sources.scratch import materialize

_PAIR_KEY = ["run_uuid", "design_id", "benchmark_uuid", "points"]
# Tile cells per row of the task row limit. With the default limit, a tile takes a few seconds.
_CELLS_PER_ROW = 2000


def compute_dtw_distances(forces: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the DTW distance between each run's per-second mean force and its benchmark's.

    The benchmark is the design's first unscrapped run. ``forces`` holds the samples of one robot.
    """
    per_second = aggregate(
        derive(forces, ts=floor_to("ts", 1000)), ["run_uuid", "ts"], f="avg(f)"
    )
    points = materialize(
        with_running_aggregates(per_second, RUN_KEY, sums={"number": "1"})
    )
    curve_stats = aggregate(points, RUN_KEY, start="min(ts)", points="count(*)")
    runs = materialize(
        curve_stats.join(register.where("design_id IS NOT NULL"), "run_uuid")
    )
    earliest_run = "min(struct(start, run_uuid, points))"
    benchmarks = aggregate(
        runs.where("NOT scrapped"),
        ["design_id"],
        benchmark_uuid=f"{earliest_run}.run_uuid",
        width=f"{earliest_run}.points",
    )
    benchmarks = materialize(benchmarks)
    pairs = lookup_join(runs, benchmarks, ["design_id"])

    # A short benchmark allows taller tiles, which reduces the number of Spark jobs.
    max_rows = settings.task_rows(forces.sparkSession)
    max_cells = max_rows * _CELLS_PER_ROW
    tile_width = min(isqrt(max_cells), max_rows)
    heights = derive(
        pairs, length=f"least({max_cells} DIV least(width, {tile_width}), {max_rows})"
    )
    widths = derive(pairs.where("run_uuid = benchmark_uuid"), length=str(tile_width))
    run_pieces = materialize(
        _split_curves(points, heights).toDF("run_uuid", "i", "last_i", "own")
    )
    benchmark_pieces = materialize(
        _split_curves(points, widths).toDF("benchmark_uuid", "j", "last_j", "other")
    )
    benchmark_lookup = LookupTable(benchmark_pieces, ["benchmark_uuid", "j"])
    pairs = pairs.select(*_PAIR_KEY)

    results = [derive(pairs.where("run_uuid = benchmark_uuid"), distance="0D")]
    null_edge = "CAST(NULL AS ARRAY<DOUBLE>)"
    wavefront = derive(
        pairs.where("run_uuid != benchmark_uuid"),
        i="0",
        j="0",
        top=null_edge,
        side=null_edge,
    )
    while wavefront is not None:
        solved = materialize(
            _solve_wavefront(
                wavefront.join(run_pieces, ["run_uuid", "i"]), benchmark_lookup
            )
        )
        results.append(solved.where("last_i AND last_j").select(*_PAIR_KEY, "distance"))
        wavefront = (
            None
            if solved.where("NOT (last_i AND last_j)").isEmpty()
            else _build_next_wavefront(solved)
        )
    return reduce(DataFrame.unionByName, results)


def _solve_wavefront(tiles: DataFrame, benchmark_lookup: LookupTable) -> DataFrame:
    """Solve each tile, returning its last cell as ``distance`` and the edges later tiles need."""
    # Tiles are small but CPU-heavy, so set the partition count instead of sizing tasks by bytes.
    num_partitions = tiles.sparkSession.sparkContext.defaultParallelism
    tiles = benchmark_lookup.join(tiles.repartition(num_partitions, "run_uuid", "i"))
    solve_udf = F.pandas_udf(
        _solve_tiles, "last_row ARRAY<DOUBLE>, last_column ARRAY<DOUBLE>"
    )
    return tiles.withColumn(
        "edges", solve_udf("own", "other", "top", "side")
    ).selectExpr(
        *_PAIR_KEY,
        "i",
        "j",
        "last_i",
        "last_j",
        "element_at(edges.last_row, -1) AS distance",
        "IF(last_i, NULL, edges.last_row) AS last_row",
        "IF(last_j, NULL, edges.last_column) AS last_column",
    )


def _split_curves(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Split each run's curve into numbered arrays of at most ``length`` values.

    ``runs`` supplies ``length`` and the curve's total number of ``points``.
    """
    with_sizes = lookup_join(
        points, materialize(runs.select("run_uuid", "points", "length")), RUN_KEY
    )
    numbered = derive(with_sizes, piece="(number - 1) DIV length")
    flagged = derive(numbered, is_last="(piece + 1) * length >= points")
    return pack(flagged, ["run_uuid", "piece", "is_last"], ["ts", "f"]).drop("ts")


def _build_next_wavefront(solved: DataFrame) -> DataFrame:
    below = {
        "wanted": "NOT last_i",
        "i": "i + 1",
        "j": "j",
        "top": "last_row",
        "side": "NULL",
    }
    right = {
        "wanted": "NOT last_j",
        "i": "i",
        "j": "j + 1",
        "top": "NULL",
        "side": "last_column",
    }
    edges = stack(solved, _PAIR_KEY, [below, right]).where("wanted")
    return aggregate(
        edges, [*_PAIR_KEY, "i", "j"], top="first(top, true)", side="first(side, true)"
    )


def _solve_tiles(
    own: pd.Series, other: pd.Series, top: pd.Series, side: pd.Series
) -> pd.DataFrame:
    edges = map(_solve_tile, own, other, top, side)
    return pd.DataFrame(edges, columns=["last_row", "last_column"])


def _solve_tile(
    down: np.ndarray,
    across: np.ndarray,
    top: np.ndarray | None,
    side: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a tile's last row and column from the row above it and the column to its left.

    Every edge starts with the cell preceding the tile; None denotes the matrix boundary. Each
    anti-diagonal depends only on the previous two, which are stored in buffers indexed by row.
    """
    n, m = len(down), len(across)
    if top is None:
        top = np.append(0 if side is None else np.inf, np.full(m, np.inf))
    side = np.full(n + 1, np.inf) if side is None else side
    prev2, prev, current = np.full((3, n + 1), np.inf)
    last_row = np.empty(m + 1)
    last_column = np.empty(n + 1)
    across_reversed = across[::-1].copy()
    for d in range(n + m + 1):
        lo, hi = max(0, d - m - 1), max(0, min(n, d - 1))
        min_costs = np.minimum(
            np.minimum(prev[lo:hi], prev[lo + 1 : hi + 1]), prev2[lo:hi]
        )
        current[lo + 1 : hi + 1] = min_costs + np.abs(
            down[lo:hi] - across_reversed[m - d + lo + 1 :][: hi - lo]
        )
        if d <= n:
            current[d] = side[d]
        if d <= m:
            current[0] = top[d]
        if d >= n:
            last_row[d - n] = current[n]
        if d >= m:
            last_column[d - m] = current[d - m]
        prev2, prev, current = prev, current, prev2
    return last_row, last_column
