"""Compare runs with their design's layers, programmed path and other runs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double, finite, over
from formtrace.functions.geometry import segment_distances
from formtrace.mechanics.forces import compute_phase_means
from formtrace.operators.groups import pack, unpack
from formtrace.operators.joins import lookup_join
from formtrace.operators.ranks import with_quantiles
from formtrace.operators.runs import sheets, with_design_id
from formtrace.operators.series import with_chunk, with_neighbours
from formtrace.schema import AXES, ROBOT_KEY
from formtrace.sources.scratch import materialize

# Maximum number of segments and samples in each pairwise distance computation.
_SEGMENTS_PER_PIECE = 1024
_SAMPLES_PER_BATCH = 512


def find_top_peaks(
    samples: DataFrame, run_metadata: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top local force maxima per design and robot, from force samples with positions."""
    windowed = with_neighbours(samples, ROBOT_KEY, ["f"], before=1, after=1)
    peaks = windowed.where("f > previous_f AND f > next_f")
    # Spark applies the limit in each task before the shuffle, so common designs do not cause skew.
    rank_expr = (
        f"row_number() {over(['design_id', 'robot_id'], 'f DESC, run_uuid, ts')}"
    )
    return (
        derive(with_design_id(peaks, run_metadata), place=rank_expr)
        .where(f"place <= {top_n}")
        .select("design_id", "robot_id", "place", "run_uuid", "ts", "f", *AXES)
    )


def with_layer(
    samples: DataFrame, run_metadata: DataFrame, paths: DataFrame
) -> DataFrame:
    """Add the nearest ``layer`` of the run's design, and its ``height``, to each sample."""
    layer_heights = aggregate(
        paths.where(finite("z")), ["design_id", "layer"], height="max(z)"
    )
    distinct_heights = aggregate(
        layer_heights, ["design_id", "height"], layer="min(layer)"
    )
    design_layers = materialize(
        pack(distinct_heights, ["design_id"], ["layer", "height"])
    )
    df = lookup_join(
        with_design_id(samples, run_metadata), design_layers, ["design_id"]
    )
    df = derive(df, away="transform(height, level -> abs(z - level))")
    df = derive(df, nearest="array_position(away, array_min(away)) - 1")
    return derive(df, layer="layer[nearest]", height="height[nearest]").drop(
        "away", "nearest"
    )


def layer_statistics(
    samples: DataFrame, run_metadata: DataFrame, paths: DataFrame
) -> DataFrame:
    """Compute timing and force statistics per run and layer."""
    return aggregate(
        with_layer(samples, run_metadata, paths),
        ["run_uuid", "layer"],
        samples="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        mean_force="avg(f)",
        peak_force="max(f)",
    )


def force_map(
    samples: DataFrame, run_metadata: DataFrame, grid_size_mm: float = 20
) -> DataFrame:
    """Aggregate force across all runs by design and sheet grid cell."""
    grid_exprs = [
        f"floor({axis} / {double(grid_size_mm)}) AS grid_{axis}" for axis in "xy"
    ]
    run_stats = aggregate(
        samples, ["run_uuid", *grid_exprs], n="count(*)", total="sum(f)", peak="max(f)"
    )
    return aggregate(
        with_design_id(run_stats, run_metadata),
        ["design_id", "grid_x", "grid_y"],
        samples="sum(n)",
        runs="count(*)",
        mean_force="sum(total) / sum(n)",
        peak_force="max(peak)",
    )


def compute_force_envelope(forces: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Return one robot's mean force per run and phase, with percentiles across peer runs.

    Peer runs share the same design, material and sheet thickness.
    """
    peer_keys = ["design_id", "material", "thickness_mm", "phase"]
    phase_means = compute_phase_means(forces).join(
        sheets(run_metadata).dropna(), "run_uuid"
    )
    envelope = with_quantiles(
        phase_means,
        peer_keys,
        "mean_force",
        "run_uuid",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )
    return envelope.selectExpr(
        "run_uuid",
        "phase",
        "mean_force",
        "group_size AS peer_runs",
        "p10",
        "p50",
        "p90",
    )


def path_deviation(
    positions: DataFrame,
    run_metadata: DataFrame,
    paths: DataFrame,
    tolerance_mm: float = 1.0,
) -> DataFrame:
    """Compute per-run statistics of one robot's deviation from the programmed path."""
    position_chunks = pack(with_chunk(positions), ["run_uuid", "chunk"], ["ts", *AXES])
    path_chunks = materialize(_split_paths(paths))
    joined = lookup_join(
        with_design_id(position_chunks, run_metadata), path_chunks, ["design_id"]
    )
    distance_udf = F.pandas_udf(_nearest_distances, "ARRAY<DOUBLE>")
    distances = joined.withColumn("away", distance_udf(*AXES, "segments"))
    keys = ["run_uuid", "design_id"]
    deviations = aggregate(
        unpack(distances, keys, ["ts", "away"]), [*keys, "ts"], away="min(away)"
    )
    return aggregate(
        deviations,
        keys,
        samples="count(*)",
        mean_deviation="avg(away)",
        rms_deviation="sqrt(avg(away * away))",
        max_deviation="max(away)",
        samples_off_path=f"count_if(away > {double(tolerance_mm)})",
    )


def _split_paths(paths: DataFrame) -> DataFrame:
    """Pack each design's segments into arrays of bounded length, six coordinates per segment.

    The last segment of each path has zero length.
    """
    window = over(["design_id"], "point_id")
    endpoint_exprs = [
        *AXES,
        *(f"coalesce(lead({axis}) {window}, {axis})" for axis in AXES),
    ]
    segments = paths.where(" AND ".join(map(finite, AXES))).selectExpr(
        "design_id",
        f"row_number() {window} DIV {_SEGMENTS_PER_PIECE} AS piece",
        f"array({', '.join(endpoint_exprs)}) AS ends",
    )
    return aggregate(
        segments, ["design_id", "piece"], segments="flatten(collect_list(ends))"
    )


def _nearest_distances(
    x: pd.Series, y: pd.Series, z: pd.Series, segments: pd.Series
) -> pd.Series:
    def compute_min_distances(*arrays: np.ndarray) -> np.ndarray:
        points = np.stack(arrays[:3])[:, :, None]
        starts, ends = np.split(arrays[3].reshape(-1, 6).T[:, None], 2)
        split_indices = range(_SAMPLES_PER_BATCH, points.shape[1], _SAMPLES_PER_BATCH)
        batches = np.split(points, split_indices, axis=1)
        return np.concatenate(
            [segment_distances(b, starts, ends).min(axis=1) for b in batches]
        )

    return pd.Series(list(map(compute_min_distances, x, y, z, segments)))
