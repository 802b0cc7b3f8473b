"""Evaluate models on held-out runs and approximations against exact results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from formtrace.catalog import QUERIES
from formtrace.learning import scrap
from formtrace.learning.splits import sample_runs
from formtrace.operators.readings import read_valid_readings
from formtrace.schema import FORCES
from formtrace.sources.inputs import read_input
from tests.compare import assert_same_rows, run_reference_query
from tests.odd_data import make_reading, write_folder


def median_absolute_error(actual: pd.Series, predicted) -> float:
    return (actual - predicted).abs().median()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def test_force_from_motion_model_beats_median_baseline(spark, hundred_runs):
    predictions = QUERIES["learn_force_from_motion"](spark, hundred_runs).toPandas()
    runs = run_reference_query(hundred_runs, "run_summary").to_pandas()
    runs = runs.sort_values(["run_starttime", "run_uuid"])
    assert predictions.is_test.equals(
        predictions.run_uuid.isin(runs.run_uuid[len(runs) * 4 // 5 :])
    )
    assert np.isfinite(predictions.predicted_f).all()
    train = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    assert median_absolute_error(
        test.f, test.predicted_f
    ) < 0.4 * median_absolute_error(test.f, train.f.median())


def test_load_cell_imputation_beats_median_baseline(spark, hundred_runs):
    predictions = QUERIES["learn_missing_load_cell"](spark, hundred_runs).toPandas()
    assert predictions.actual.isna().any() and np.isfinite(predictions.predicted).all()
    for _, group in predictions.groupby("field"):
        train = group[~group.is_test]
        test = group[group.is_test]
        baseline_error = median_absolute_error(test.actual, train.actual.median())
        assert median_absolute_error(test.actual, test.predicted) < 0.4 * baseline_error


def test_forecast_beats_persistence_baseline(spark, hundred_runs):
    test = QUERIES["forecast_force"](spark, hundred_runs).where("is_test").toPandas()
    baseline_error = median_absolute_error(test.coming_peak, test.f)
    assert (
        median_absolute_error(test.coming_peak, test.predicted_peak)
        < 0.8 * baseline_error
    )


def test_forecast_target_excludes_current_row_and_includes_horizon(spark, odd_dir):
    forecasts = QUERIES["forecast_force"](spark, odd_dir).toPandas()
    assert np.isfinite(forecasts.predicted_peak).all()
    for _, curve in forecasts.groupby(["run_uuid", "robot_id"]):
        expected_peaks = [
            curve.f[curve.ts.between(ts + 1, ts + 5000)].max() for ts in curve.ts
        ]
        np.testing.assert_array_equal(curve.coming_peak, expected_peaks)


def test_predictions_are_null_without_training_runs(spark, tmp_path):
    rows = [make_reading(1, 1, field, ms, 1.0) for field in FORCES for ms in (0, 1000)]
    forecasts_df = QUERIES["forecast_force"](
        spark, write_folder(tmp_path, sensor_readings=rows)
    )
    assert (
        forecasts_df.select("is_test", "predicted_peak").collect() == [(True, None)] * 2
    )


def test_scrap_classifier_exceeds_auc_threshold(spark, thousand_runs):
    predictions = QUERIES["classify_scrapped_runs"](spark, thousand_runs).toPandas()
    assert (
        predictions.run_uuid.is_unique and predictions.scrap_score.between(0, 1).all()
    )
    labelled = predictions.dropna()
    assert area_under_roc(labelled.scrap_score, labelled.scrapped) > 0.8


def test_run_label_does_not_leak_into_its_own_score(spark, odd_dir, root):
    readings_df = read_valid_readings(spark, odd_dir)
    runs_df = read_input(spark, odd_dir, "forming_runs")
    flipped_df = runs_df.withColumn(
        "scrapped", runs_df.scrapped != (runs_df.run_uuid == 20)
    )
    before, after = (
        scrap.classify_runs(readings_df, labels_df, root / name)
        .toPandas()
        .set_index("run_uuid")
        .scrap_score
        for name, labels_df in [("before", runs_df), ("after", flipped_df)]
    )
    assert after[20] == pytest.approx(before[20])
    assert (after - before).abs().max() > 0.01
    assert scrap.score_new_runs(readings_df, runs_df, root / "before").count() == len(
        before
    )


def test_streaming_warnings_detect_scrap_in_held_out_runs(spark, thousand_runs):
    predictions = QUERIES["stream_scrap_warning"](spark, thousand_runs).toPandas()
    runs = (
        run_reference_query(thousand_runs, "run_summary")
        .to_pandas()
        .merge(predictions, "left", "run_uuid")
    )
    assert runs.status.notna().all() and not (runs.warned_at > runs.run_endtime).any()
    test = predictions[predictions.is_test & predictions.scrapped.notna()].astype(
        {"scrapped": bool}
    )
    assert test.scrapped[test.warned].mean() > 0.7
    assert test.warned[test.scrapped].mean() > 0.4
    assert (test.scored_until - test.warned_at).median() >= 5000


def test_operating_state_clusters_are_compact(spark, hundred_runs):
    clustered = QUERIES["cluster_operating_states"](spark, hundred_runs).toPandas()
    points = np.log1p(clustered[["mean_speed", "mean_force"]])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered.state).mean().loc[range(4)]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == clustered.state).mean() > 0.995
    assert squared_distances.min(axis=1).sum() < 0.4 * (points**2).sum().sum()


def test_detects_injected_force_patterns(spark, as_if_huge, tmp_path):
    rng, rows = random.Random(3), []
    bump = [0, 100, 300, 300, 100, 0]
    zigzag = [300, -300] * 3
    for run in range(12):
        start = rng.randrange(10, 30)
        shape = zigzag if run == 5 else bump
        for ms in range(0, 50_000, 500):
            fz = (
                1000
                + rng.gauss(0, 1)
                + dict(enumerate(shape, start)).get(ms // 1000, 0)
            )
            rows += [
                make_reading(run, 1, f, ms, value)
                for f, value in zip(FORCES, (0.0, 0.0, fz))
            ]
    patterns_df = QUERIES["discover_force_patterns"](
        spark, write_folder(tmp_path, sensor_readings=rows)
    )
    patterns = {
        row.word: row for row in patterns_df.where("duration_ms = 6000").collect()
    }
    recurring = patterns["abddba"]
    rare = patterns["dadada"]
    assert (recurring.kind, recurring.runs, recurring.occurrences) == (
        "recurring",
        11,
        11,
    )
    assert np.corrcoef(recurring.shape, bump)[0, 1] > 0.999
    assert (rare.kind, rare.runs, rare.example_run, rare.place) == ("rare", 1, 5, 1)


def make_force_curves(num_runs: int, duration_s: int, force_fn) -> list[tuple]:
    return [
        make_reading(run, 1, field, ms, value)
        for run in range(num_runs)
        for ms in range(0, duration_s * 1000, 500)
        for field, value in zip(FORCES, (0.0, 0.0, force_fn(run, ms / 1000)))
    ]


def test_detects_minute_long_pattern(spark, tmp_path):
    rng = random.Random(4)

    def single_sine_cycle(run: int, second: float) -> float:
        phase = (second - 40 - 7 * run) / 60
        return (
            1000
            + rng.gauss(0, 5)
            + 300 * math.sin(2 * math.pi * phase) * (0 < phase < 1)
        )

    data_dir = write_folder(
        tmp_path, sensor_readings=make_force_curves(12, 240, single_sine_cycle)
    )
    patterns = (
        QUERIES["discover_force_patterns"](spark, data_dir)
        .where("duration_ms = 72000")
        .collect()
    )
    expected_shape = [0.15, 0.89, 0.55, -0.55, -0.89, -0.15]
    matches = [
        row for row in patterns if np.corrcoef(row.shape, expected_shape)[0, 1] > 0.85
    ]
    assert sum(row.runs for row in matches if row.kind == "recurring") >= 10


def test_white_noise_has_no_rare_or_recurring_patterns(spark, tmp_path):
    rng = random.Random(5)
    noise = make_force_curves(30, 100, lambda run, second: rng.gauss(1000, 100))
    patterns_df = QUERIES["discover_force_patterns"](
        spark, write_folder(tmp_path, sensor_readings=noise)
    )
    assert patterns_df.where("kind != 'occasional'").isEmpty()


def test_spikes_do_not_mask_pattern_in_same_run(spark, tmp_path):
    rng = random.Random(6)
    bump = dict(enumerate([0, 100, 300, 300, 100, 0], 10))

    def bump_with_spikes(run: int, second: float) -> float:
        return (
            1000
            + rng.gauss(0, 1)
            + bump.get(int(second), 0)
            + 5000 * (second in (25, 31, 38))
        )

    data_dir = write_folder(
        tmp_path, sensor_readings=make_force_curves(4, 45, bump_with_spikes)
    )
    patterns = (
        QUERIES["discover_force_patterns"](spark, data_dir)
        .where("duration_ms = 6000")
        .collect()
    )
    matches = [
        row for row in patterns if np.corrcoef(row.shape, [*bump.values()])[0, 1] > 0.99
    ]
    assert [(row.kind, row.runs) for row in matches] == [("recurring", 4)]


@pytest.mark.parametrize(
    "wave, duration_ms",
    [
        pytest.param(lambda second: (-1) ** int(second), 6000, id="zigzag"),
        pytest.param(
            lambda second: math.sin(2 * math.pi * second / 2.3), 3000, id="off_the_grid"
        ),
    ],
)
def test_detects_oscillation_spanning_entire_run(spark, tmp_path, wave, duration_ms):
    rng = random.Random(7)
    rows = make_force_curves(
        4, 45, lambda run, second: 1000 + rng.gauss(0, 5) + 300 * wave(second)
    )
    patterns_df = QUERIES["discover_force_patterns"](
        spark, write_folder(tmp_path, sensor_readings=rows)
    )
    shared_patterns = patterns_df.where(
        f"duration_ms = {duration_ms} AND runs = 4"
    ).collect()
    assert shared_patterns and all(
        row.kind == "recurring" and row.mean_swing > 180 for row in shared_patterns
    )
    assert sum(row.occurrences for row in shared_patterns) >= 4 * 40


def test_detects_slow_wave_at_low_signal_to_noise_ratio(spark, tmp_path):
    rng = random.Random(8)

    def noisy_wave(run: int, second: float) -> float:
        return rng.gauss(1000, 100) + 140 * math.sin(2 * math.pi * second / 72)

    data_dir = write_folder(
        tmp_path, sensor_readings=make_force_curves(6, 160, noisy_wave)
    )
    patterns = (
        QUERIES["discover_force_patterns"](spark, data_dir)
        .where("duration_ms = 72000")
        .collect()
    )
    matches = [
        row
        for row in patterns
        if np.corrcoef(row.shape, [1, 2, 1, -1, -2, -1])[0, 1] > 0.85
    ]
    assert ("recurring", 6) in [(row.kind, row.runs) for row in matches]


def test_interpolated_low_rate_noise_has_no_rare_or_recurring_patterns(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        make_reading(run, 1, field, ms, value)
        for run in range(20)
        for ms in range(0, 200_000, 1200)
        for field, value in zip(FORCES, (0.0, 0.0, rng.gauss(1000, 100)))
    ]
    patterns_df = QUERIES["discover_force_patterns"](
        spark, write_folder(tmp_path, sensor_readings=rows)
    )
    assert patterns_df.where("kind != 'occasional'").isEmpty()


def test_samples_whole_runs_stratified_by_design(spark, hundred_runs):
    runs_df = read_input(spark, hundred_runs, "forming_runs")
    wide_df = spark.createDataFrame(
        run_reference_query(hundred_runs, "aligned_channels")
    )
    sample = QUERIES["sample_whole_runs"](spark, hundred_runs).toPandas()
    population = (
        wide_df.join(runs_df, "run_uuid", "left").select(*sample.columns).toPandas()
    )
    assert_same_rows(sample, population[population.run_uuid.isin(sample.run_uuid)])
    sample_counts, population_counts = (
        pdf.groupby("design_id", dropna=False).run_uuid.nunique()
        for pdf in (sample, population)
    )
    assert sample_counts.tolist() == [math.ceil(n / 10) for n in population_counts]

    shuffled_df = read_input(spark, hundred_runs, "sensor_readings").repartition(5)
    for seed, should_match in [(1, True), (2, False)]:
        resampled = (
            sample_runs(shuffled_df, runs_df, seed=seed).select("run_uuid").toPandas()
        )
        assert (set(resampled.run_uuid) == set(sample.run_uuid)) == should_match


def load_readings_by_period(data_dir: str) -> pd.DataFrame:
    readings = run_reference_query(data_dir, "valid_readings").to_pandas()
    days = pd.to_datetime(readings.ts, unit="ms").dt.strftime("%Y-%m-%d")
    return pd.concat([readings.assign(period=days), readings.assign(period="all")])


def test_approximate_quantiles_are_within_rank_tolerance(spark, hundred_runs):
    readings = load_readings_by_period(hundred_runs)
    groups = (
        readings[np.isfinite(readings.value)]
        .groupby(["robot_id", "field", "period"])
        .value
    )
    estimates = QUERIES["approx_channel_quantiles"](spark, hundred_runs).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups.get_group(row[:3]).to_numpy()
        assert row.readings == len(values)
        for probability, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], row[4:]):
            rank = probability * len(values)
            tolerance = 0.002 * len(values) + 1
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert min_rank - tolerance <= rank <= max_rank + tolerance


def test_approximate_distinct_counts_are_within_three_percent(spark, hundred_runs):
    periods = load_readings_by_period(hundred_runs).groupby("period")
    estimates = QUERIES["approx_daily_distinct"](spark, hundred_runs).collect()
    assert len(estimates) == len(periods)
    for row in estimates:
        readings = periods.get_group(row.period)
        assert row.readings == len(readings)
        assert row.approx_runs == readings.run_uuid.nunique()
        timestamp_count = readings.groupby(["run_uuid", "ts"]).ngroups
        assert row.approx_instants == pytest.approx(timestamp_count, rel=0.03)
