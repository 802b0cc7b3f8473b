"""Tests for the iterative and numerical jobs against textbook reference implementations."""

import math
import statistics
from collections import defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pandas as pd
import pytest

from formtrace import settings
from formtrace.catalog import QUERIES
from formtrace.learning import neighbours
from formtrace.mechanics import simplify
from formtrace.mechanics.hotspots import find_hotspot_regions
from formtrace.mechanics.simplify import simplify_paths
from formtrace.mechanics.warping import compute_dtw_distances
from formtrace.quality.sigma_clip import sigma_clipped_stats
from formtrace.schema import AXES, CHANNEL_KEY, CHANNELS, FORCES, ROBOT_KEY
from tests.compare import assert_same_rows, run_reference_query
from tests.conftest import configured


def load_reference_series(data_dir: str, query_name: str, group_keys):
    return (
        run_reference_query(data_dir, query_name)
        .to_pandas()
        .sort_values("ts")
        .groupby(list(group_keys))
    )


def test_sigma_clipping(spark, both_scales, odd_dir):
    expected = []
    for key, rows in load_reference_series(odd_dir, "observations", CHANNEL_KEY):
        remaining, passes = rows.value.tolist(), 0
        while True:
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
            if inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        expected.append(
            (
                *key,
                len(remaining),
                len(rows) - len(remaining),
                np.int32(passes),
                mean,
                stddev,
            )
        )
    actual = QUERIES["sigma_clipped_stats"](spark, odd_dir)
    assert max(row[5] for row in expected) > 1
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_sigma_clipping_keeps_value_at_exactly_three_sigma(spark):
    rows = [
        (run_id, 1, "x", 0.1 * run_id + (i == 0) / 7)
        for run_id in range(50)
        for i in range(10)
    ]
    stats_df = sigma_clipped_stats(spark.createDataFrame(rows, [*CHANNEL_KEY, "value"]))
    assert stats_df.where("removed > 0").isEmpty()


def distance_to_segment(point, start, end) -> float:
    direction = end - start
    fraction = (
        np.clip((point - start) @ direction / (direction @ direction), 0, 1)
        if direction.any()
        else 0
    )
    return math.dist(point, start + fraction * direction)


def simplify_path(points: np.ndarray, first: int, last: int) -> set[int]:
    distances = [
        distance_to_segment(p, points[first], points[last])
        for p in points[first + 1 : last]
    ]
    if max(distances, default=0) <= 2:
        return {first, last}
    split = first + 1 + distances.index(max(distances))
    return simplify_path(points, first, split) | simplify_path(points, split, last)


def test_path_simplification(spark, both_scales, odd_dir):
    expected = pd.concat(
        rows.iloc[sorted(simplify_path(rows[list(AXES)].to_numpy(), 0, len(rows) - 1))]
        for _, rows in load_reference_series(odd_dir, "position_samples", ROBOT_KEY)
    )
    assert_same_rows(QUERIES["simplify_tool_paths"](spark, odd_dir), expected)


def test_closed_path_keeps_earliest_farthest_point(spark, both_scales):
    xs = [*range(100), 100, 100, 100, *range(99, -1, -1)]
    rows = [(1, 1, ts, float(x), 0.0, 0.0) for ts, x in enumerate(xs)]
    simplified_df = simplify_paths(
        spark.createDataFrame(rows, [*ROBOT_KEY, "ts", *AXES])
    )
    assert sorted(row.ts for row in simplified_df.collect()) == [0, 100, len(xs) - 1]


@pytest.mark.parametrize("growth", [0, 0.01, -0.01])
def test_simplifies_multi_lap_path_in_few_passes(spark, monkeypatch, growth):
    lap = [(1, 0, 0), (0.5, 0.5, 0), (0, 1, 0), (-1, 0, 0), (0, -1, 0)]
    points = np.array(lap * 200) * (30.0 + growth * np.arange(1000))[:, None]
    passes, original_cut_once = [], simplify._cut_once
    monkeypatch.setattr(
        simplify,
        "_cut_once",
        lambda *args: passes.append(1) or original_cut_once(*args),
    )
    rows = [(1, 1, 100 * i, *point) for i, point in enumerate(points.tolist())]
    with configured(spark, {settings.TASK_ROWS: "300", settings.CHUNK_MILLIS: "1700"}):
        actual = simplify_paths(
            spark.createDataFrame(rows, [*ROBOT_KEY, "ts", *AXES])
        ).collect()
    expected = simplify_paths(
        spark.createDataFrame(rows, [*ROBOT_KEY, "ts", *AXES])
    ).collect()
    assert sorted(actual) == sorted(expected)
    assert 0 < len(passes) <= 6


def segment_cost(rows: pd.DataFrame) -> float:
    return statistics.pvariance(rows.f) * len(rows)


def split_into_segments(
    rows: pd.DataFrame, gain_threshold: float
) -> list[pd.DataFrame]:
    total_cost = segment_cost(rows)
    gains = {
        split: total_cost - segment_cost(rows[:split]) - segment_cost(rows[split:])
        for split in range(5, len(rows) - 4)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= gain_threshold:
        return [rows]
    return split_into_segments(rows[:best_split], gain_threshold) + split_into_segments(
        rows[best_split:], gain_threshold
    )


def test_change_points(spark, both_scales, odd_dir):
    curves = load_reference_series(odd_dir, "force_samples", ROBOT_KEY)
    expected = [
        (*key, segment.ts.min(), segment.ts.max(), len(segment), segment.f.mean())
        for key, rows in curves
        for segment in split_into_segments(rows, segment_cost(rows) / 10)
    ]
    actual = QUERIES["force_change_points"](spark, odd_dir)
    assert len(expected) > len(curves)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_kalman_filter(spark, both_scales, odd_dir):
    expected = []
    for key, rows in load_reference_series(odd_dir, "observations", CHANNEL_KEY):
        prev_ts = -math.inf
        for ts, value in zip(rows.ts, rows.value) if key[2] in AXES else ():
            dt, prev_ts = (ts - prev_ts) / 1000, ts
            if dt > 5:
                state = np.array([value, 0])
                cov = np.diag([0.01, 10_000])
            else:
                transition = np.array([[1, dt], [0, 1]])
                process_noise = 100 * np.array(
                    [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
                )
                state = transition @ state
                cov = transition @ cov @ transition.T + process_noise
                gain = cov[:, 0] / (cov[0, 0] + 0.01)
                state = state + gain * (value - state[0])
                cov = cov - np.outer(gain, cov[0])
            expected.append((*key, ts, *state))
    actual = QUERIES["kalman_position_filter"](spark, odd_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def dtw_distance(curve, reference_curve) -> float:
    costs = {(-1, -1): 0.0}
    for (i, a), (j, b) in product(enumerate(curve), enumerate(reference_curve)):
        predecessors = [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
        costs[i, j] = abs(a - b) + min(
            costs.get(cell, math.inf) for cell in predecessors
        )
    return costs[len(curve) - 1, len(reference_curve) - 1]


def test_dtw_uses_earliest_non_scrapped_run_as_reference(spark, odd_dir):
    curves = {
        run_id: rows.groupby(rows.ts // 1000).f.mean()
        for (run_id, robot), rows in load_reference_series(
            odd_dir, "force_samples", ROBOT_KEY
        )
        if robot == 1
    }
    run_metadata = pd.read_parquet(f"{odd_dir}/forming_runs.parquet")
    expected = []
    for design_id, runs in run_metadata[run_metadata.run_uuid.isin(curves)].groupby(
        "design_id"
    ):
        non_scrapped_ids = runs.run_uuid[runs.scrapped.eq(False)]
        reference_id = min(
            non_scrapped_ids,
            key=lambda run_id: (curves[run_id].index[0], run_id),
            default=None,
        )
        for run_id in runs.run_uuid if reference_id is not None else ():
            distance = dtw_distance(curves[run_id], curves[reference_id])
            expected.append(
                (run_id, int(design_id), reference_id, len(curves[run_id]), distance)
            )
    actual = QUERIES["warped_run_distance"](spark, odd_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_dtw_with_both_curves_spanning_multiple_tiles(spark, as_if_huge):
    rng = np.random.default_rng(1)
    curves = {
        run_id: rng.uniform(0, 99, size).tolist()
        for run_id, size in enumerate([130, 150, 61, 1])
    }
    forces = [
        (run_id, 1000 * i, f)
        for run_id, curve in curves.items()
        for i, f in enumerate(curve)
    ]
    run_metadata = [(run_id, 1, False) for run_id in curves]
    distances_df = compute_dtw_distances(
        spark.createDataFrame(forces, ["run_uuid", "ts", "f"]),
        spark.createDataFrame(run_metadata, ["run_uuid", "design_id", "scrapped"]),
    )
    assert {
        row.run_uuid: row.distance for row in distances_df.collect()
    } == pytest.approx(
        {run_id: dtw_distance(curve, curves[0]) for run_id, curve in curves.items()}
    )


def test_dtw_preserves_precision_after_large_spike(spark):
    curves = [[1, 1e18, 1, 2, 3], [1, 1e18, 4, 6, 9]]
    forces = [
        (run_id, 1000 * i, float(f))
        for run_id in (0, 1)
        for i, f in enumerate(curves[run_id])
    ]
    distances_df = compute_dtw_distances(
        spark.createDataFrame(forces, ["run_uuid", "ts", "f"]),
        spark.range(2).selectExpr(
            "id AS run_uuid", "1L AS design_id", "false AS scrapped"
        ),
    )
    assert {row.run_uuid: row.distance for row in distances_df.collect()} == {
        0: 0,
        1: 13,
    }


def extract_rainflow_cycles(values: list[float]) -> list[tuple[float, bool]]:
    """Return (range, is_full) for each cycle. Unlike the job, this extracts cycles from the end."""
    points = [value for value, _ in groupby(values)]
    reversals = [
        b for a, b, c in zip(points, points[1:], points[2:]) if (b > a) != (c > b)
    ]
    points, full_cycles = [*points[:1], *reversals, *points[1:][-1:]], []
    while enclosed := [
        i
        for i, (a, b, c, d) in enumerate(
            zip(points, points[1:], points[2:], points[3:])
        )
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d)
    ]:
        full_cycles.append(
            (abs(points.pop(enclosed[-1] + 1) - points.pop(enclosed[-1] + 1)), True)
        )
    return full_cycles + [(abs(a - b), False) for a, b in pairwise(points)]


def test_rainflow_counting(spark, both_scales, odd_dir):
    assert extract_rainflow_cycles([0, 500, 200, 900, 0]) == [
        (300, True),
        (900, False),
        (900, False),
    ]
    cycles_by_bin = defaultdict(list)
    for key, rows in load_reference_series(odd_dir, "observations", CHANNEL_KEY):
        for cycle_range, is_full in (
            extract_rainflow_cycles(rows.value.tolist()) if key[2] in FORCES else ()
        ):
            cycles_by_bin[*key, math.floor(cycle_range / 100)].append(
                (cycle_range, is_full)
            )
    expected = [
        (*key, full_count, len(cycles) - full_count, max(cycles)[0])
        for key, cycles in cycles_by_bin.items()
        for full_count in [sum(is_full for _, is_full in cycles)]
    ]
    actual = QUERIES["force_load_cycles"](spark, odd_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_compliance_minimizes_absolute_error(spark, odd_dir):
    samples = (
        run_reference_query(odd_dir, "layered_samples")
        .to_pandas()
        .fillna({"cell_id": -1})
    )
    for cell in (
        QUERIES["tool_compliance"](spark, odd_dir).fillna({"cell_id": -1}).collect()
    ):
        rows = samples[samples.cell_id == cell.cell_id]
        expected = min(
            rows.lift / rows.f, key=lambda c: (rows.lift - c * rows.f).abs().sum()
        )
        assert cell.compliance == pytest.approx(expected)


def test_finds_neighbours_for_run_with_infinite_force(spark):
    forces_df = spark.range(30).selectExpr(
        "id % 3 AS run_uuid",
        "1L AS robot_id",
        "id AS ts",
        "IF(id = 0, double('inf'), 1D) AS f",
    )
    nearest_df = neighbours.find_nearest_runs(
        neighbours.build_force_profiles(forces_df)
    ).where("place = 1")
    assert sorted(nearest_df.collect()) == [
        (0, 1, 1, math.inf),
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]


def test_anomaly_scores(spark, as_if_huge, odd_dir):
    run_metadata = pd.read_parquet(f"{odd_dir}/forming_runs.parquet")
    samples = (
        run_reference_query(odd_dir, "force_samples")
        .to_pandas()
        .merge(run_metadata, "left", "run_uuid")
    )
    for _, rows in samples.groupby(["design_id", "robot_id"], dropna=False):
        centred = (rows[list(FORCES)] - rows[list(FORCES)].mean()).to_numpy()
        if len(rows) >= 4 and np.linalg.matrix_rank(centred, tol=1e-9) == 3:
            scores = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
            samples.loc[rows.index, "score"] = scores
    samples["is_anomaly"] = (
        (samples.score > 16.27).astype("boolean").mask(samples.score.isna())
    )
    assert samples.score.isna().any() and samples.is_anomaly.any()
    actual = QUERIES["force_anomaly_scores"](spark, odd_dir)
    assert_same_rows(actual, samples[actual.columns])


def test_principal_components(spark, odd_dir):
    corr_matrix = (
        run_reference_query(odd_dir, "aligned_channels")
        .to_pandas()[list(CHANNELS)]
        .dropna()
        .corr()
    )
    rows = QUERIES["channel_principal_components"](spark, odd_dir).toPandas()
    eigenvectors = rows.pivot(index="channel", columns="component", values="loading")
    eigenvalues = rows.groupby("component").eigenvalue.first()
    assert eigenvalues.is_monotonic_decreasing
    np.testing.assert_allclose(rows.explained_share, rows.eigenvalue / 12)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(12), atol=1e-9)
    np.testing.assert_allclose(
        corr_matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-9
    )


def test_nearest_runs_are_exact_with_many_cells_and_duplicates(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(neighbours, "_LARGEST_CELL", 20)
    monkeypatch.setattr(neighbours, "_LEVELS_PER_PASS", 2)
    rng = np.random.default_rng(2)
    points = rng.normal(0, 30, (600, 10)) + rng.uniform(0, 1000, (600, 1))
    points[::3] = points[0]
    expected = []
    for run_id, point in enumerate(points):
        candidates = sorted(
            (math.dist(point, p), i) for i, p in enumerate(points) if i != run_id
        )
        for rank, (distance, neighbour_id) in enumerate(candidates[:5], 1):
            expected.append((run_id, np.int32(rank), neighbour_id, distance))
    profiles_df = spark.createDataFrame(
        list(enumerate(points.tolist())), ["run_uuid", "profile"]
    )
    actual = neighbours.find_nearest_runs(profiles_df)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_hotspot_regions_span_multiple_tiles(spark):
    ring = [
        (x, y) for x in range(-9, 10) for y in range(-9, 10) if abs(x) + abs(y) == 9
    ]
    grid_cells = [
        (1, x, y, 1, 9.0, float(x)) for x, y in [*ring, (0, 0), (1, 1), (3, 3)]
    ]
    grid_cells += [(1, 2, 2, 1000, 1.0, 99.0), (2, 0, 1, 1, 9.0, 9.0)]
    columns = ["design_id", "grid_x", "grid_y", "samples", "mean_force", "peak_force"]
    regions = find_hotspot_regions(
        spark.createDataFrame(grid_cells, columns), tile_bits=1
    ).collect()
    assert {row[1:3]: row[3:] for row in regions} == {
        **dict.fromkeys(ring, (-9, 0, len(ring), 9.0)),
        **dict.fromkeys([(0, 0), (1, 1)], (0, 0, 2, 1.0)),
        (3, 3): (3, 3, 1, 3.0),
    }
