"""Exact k-nearest-neighbour search over run force profiles, without an all-pairs comparison.

A k-d tree partitions the profiles into cells of roughly equal size using median splits. A profile's
neighbours in its own cell bound the search radius, and only cells within that radius are searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double, over
from formtrace.mechanics.forces import PHASES, compute_phase_means
from formtrace.operators.groups import pack
from formtrace.operators.joins import lookup_join
from formtrace.schema import RUN_KEY
from formtrace.sources.scratch import materialize

_SMALLEST_CELL, _LARGEST_CELL = 32, 2048
# The tree is serialized with every task. This depth keeps it under 40 MB and fits 8 billion runs.
_MAX_DEPTH = 22
_LEVELS_PER_PASS = 8
_SAMPLES_PER_CELL = 64
# Replaces an infinite mean force. Its distance to any other value is infinite, but never NaN.
_OVERFLOW_SENTINEL = 1e300


def build_force_profiles(forces_df: DataFrame) -> DataFrame:
    """Return ``run_uuid, profile``: one robot's mean force per phase, for runs with all phases."""
    means_df = derive(
        compute_phase_means(forces_df),
        mean_force=f"least(mean_force, {double(_OVERFLOW_SENTINEL)})",
    )
    phases_df = pack(means_df, RUN_KEY, ["phase", "mean_force"])
    return phases_df.where(f"size(phase) = {PHASES}").selectExpr(
        "run_uuid", "mean_force AS profile"
    )


def find_nearest_runs(profiles_df: DataFrame, k: int = 5) -> DataFrame:
    """Return ``run_uuid, place, neighbour_uuid, distance``, ranked by Euclidean distance, then ID."""
    profiles_df = materialize(profiles_df)
    # Allow for the self-match. Among duplicate profiles, only the lowest IDs can be neighbours.
    k_with_self = k + 1
    ranked_df = derive(
        profiles_df, copy=f"row_number() {over(['profile'], 'run_uuid')}"
    )
    points_df = materialize(ranked_df.where(f"copy <= {k_with_self}"))
    nearest_df = aggregate(
        _select_top_k(_find_candidate_pairs(points_df, k_with_self), k_with_self),
        RUN_KEY,
        nearest="collect_list(struct(neighbour_uuid, distance))",
    )
    nearest_by_profile_df = (
        points_df.where("copy = 1")
        .join(nearest_df, "run_uuid")
        .select("profile", "nearest")
    )
    candidates_df = lookup_join(
        profiles_df, materialize(nearest_by_profile_df), ["profile"]
    )
    neighbours_df = candidates_df.selectExpr("run_uuid", "inline(nearest)").where(
        "neighbour_uuid != run_uuid"
    )
    return _select_top_k(neighbours_df, k).select(
        "run_uuid", "place", "neighbour_uuid", "distance"
    )


def _select_top_k(pairs: DataFrame, count: int) -> DataFrame:
    rank_expr = f"row_number() {over(RUN_KEY, 'distance, neighbour_uuid')}"
    return derive(pairs, place=rank_expr).where(f"place <= {count}")


def _find_candidate_pairs(points: DataFrame, count: int) -> DataFrame:
    """Return candidate pairs guaranteed to include each point's ``count`` nearest neighbours."""
    tree = _build_kd_tree(points)
    cells_df = materialize(
        pack(tree.with_cell(points), ["cell"], ["run_uuid", "profile"])
    )

    def build_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for source_cell in (row for batch in batches for row in batch.itertuples()):
            query_points = np.stack(source_cell.profile)
            radii = _kth_smallest(
                _pairwise_distances(query_points, query_points), count
            )
            point_idx, cell_ids = tree.cells_within(query_points, radii)
            indices_by_cell = [
                (cell, point_idx[cell_ids == cell]) for cell in np.unique(cell_ids)
            ]
            yield pd.DataFrame(
                [
                    (cell, source_cell.run_uuid[i], query_points[i].ravel(), radii[i])
                    for cell, i in indices_by_cell
                ]
            )

    def search_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for probe in (row for batch in batches for row in batch.itertuples()):
            distances = _pairwise_distances(
                probe.points.reshape(len(probe.ids), -1), np.stack(probe.profile)
            )
            i, j = np.nonzero(
                distances
                <= np.minimum(probe.radii, _kth_smallest(distances, count))[:, None]
            )
            pairs = {"run_uuid": probe.ids[i], "neighbour_uuid": probe.run_uuid[j]}
            yield pd.DataFrame(pairs | {"distance": distances[i, j]})

    probes_df = cells_df.mapInPandas(
        build_probes,
        "cell BIGINT, ids ARRAY<BIGINT>, points ARRAY<DOUBLE>, radii ARRAY<DOUBLE>",
    )
    return probes_df.join(cells_df, "cell").mapInPandas(
        search_cells, "run_uuid BIGINT, neighbour_uuid BIGINT, distance DOUBLE"
    )


def _pairwise_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in zip(points.T, other.T)))


def _kth_smallest(rows: np.ndarray, k: int) -> np.ndarray:
    if rows.shape[1] < k:
        return np.full(len(rows), np.inf)
    return np.partition(rows, k - 1)[:, k - 1]


def _apply_dct(points: np.ndarray) -> np.ndarray:
    """Apply an orthonormal DCT, which preserves distances and gives mean and slope separate axes."""
    num_dims = points.shape[1]
    basis = np.cos(
        np.outer(np.arange(num_dims) + 0.5, np.arange(num_dims)) * np.pi / num_dims
    )
    return points @ (basis / np.linalg.norm(basis, axis=0))


@dataclass(frozen=True)
class _KDTree:
    """Array-backed k-d tree.

    Node i routes a point to child 2i + 1 if it exceeds ``cut[i]`` on ``axis[i]``, otherwise to 2i.
    """

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    def with_cell(self, points: DataFrame) -> DataFrame:
        @F.pandas_udf("BIGINT")
        def assign_cell(profiles: pd.Series) -> pd.Series:
            rotated = _apply_dct(np.stack(profiles.to_list()))
            point_idx = np.arange(len(rotated))
            node = np.ones(len(rotated), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rotated[point_idx, self.axis[node]] > self.cut[node])
            return pd.Series(node)

        return points.withColumn("cell", assign_cell("profile"))

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells within each point's radius."""
        rotated = _apply_dct(points)
        # Pad the radii to allow for floating-point error in the rotation.
        padded_radii = radii + 1e-9 * (radii + np.abs(points).max(axis=1))
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        cell_offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            split_offset = rotated[point_idx, self.axis[node]] - self.cut[node]
            near_child = 2 * node + (split_offset > 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            crosses_split = (
                np.linalg.norm(far_offsets, axis=1) <= padded_radii[point_idx]
            )
            point_idx = np.append(point_idx, point_idx[crosses_split])
            node = np.append(near_child, near_child[crosses_split] ^ 1)
            cell_offsets = np.vstack([cell_offsets, far_offsets[crosses_split]])
        return point_idx, node


def _build_kd_tree(points: DataFrame) -> _KDTree:
    """Build the k-d tree in passes, each adding several levels from a bounded-size sample."""
    num_points = points.count()
    points_per_task = num_points // points.sparkSession.sparkContext.defaultParallelism
    cell_size = min(max(points_per_task, _SMALLEST_CELL), _LARGEST_CELL)
    depth = min(math.ceil(math.log2(max(num_points / cell_size, 1))), _MAX_DEPTH)
    tree = _KDTree(0, np.zeros(2**depth, dtype=np.int8), np.full(2**depth, np.inf))
    while tree.depth < depth:
        levels = min(_LEVELS_PER_PASS, depth - tree.depth)
        fraction = min(1.0, _SAMPLES_PER_CELL * 2 ** (tree.depth + levels) / num_points)
        splits_pdf = _compute_median_splits(
            tree.with_cell(points.sample(fraction, seed=1)), levels
        ).toPandas()
        axes = tree.axis.copy()
        thresholds = tree.cut.copy()
        axes[splits_pdf["node"]], thresholds[splits_pdf["node"]] = (
            splits_pdf["axis"],
            splits_pdf["cut"],
        )
        tree = _KDTree(tree.depth + levels, axes, thresholds)
    return tree


def _compute_median_splits(sample_df: DataFrame, levels: int) -> DataFrame:
    def split_node(
        node: int, points: np.ndarray, remaining_levels: int
    ) -> Iterator[tuple]:
        if remaining_levels and len(points):
            axis = points.std(axis=0).argmax()
            median = np.median(points[:, axis])
            yield node, axis, median
            yield from split_node(
                2 * node, points[points[:, axis] <= median], remaining_levels - 1
            )
            yield from split_node(
                2 * node + 1, points[points[:, axis] > median], remaining_levels - 1
            )

    def split_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        points = _apply_dct(np.stack(cell_pdf["profile"].to_list()))
        return pd.DataFrame(split_node(cell_pdf["cell"].iloc[0], points, levels))

    return sample_df.groupBy("cell").applyInPandas(
        split_cell, "node BIGINT, axis INT, cut DOUBLE"
    )
