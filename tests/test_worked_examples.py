"""Check documented job boundary conditions against hand-computed results on synthetic inputs."""

import math
import random

import pytest
from pytest import approx

from formtrace.catalog import QUERIES
from formtrace.functions import DAY_MS
from formtrace.quality import queries as quality_queries
from formtrace.schema import AXES, FORCES
from formtrace.sources.tables import Table
from tests.odd_data import MIDNIGHT_MS, NAN, ms_to_datetime, make_reading, write_folder


@pytest.fixture
def job(spark, tmp_path):
    def run_query(name: str, readings: list[tuple], **tables: list[tuple]):
        return QUERIES[name](
            spark, write_folder(tmp_path, sensor_readings=readings, **tables)
        )

    return run_query


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*columns or ["*"]).collect()))


def make_force_readings(fz_by_ms: dict[int, float], robot: int = 1) -> list[tuple]:
    return [
        make_reading(1, robot, field, ms, float(value))
        for ms, fz in fz_by_ms.items()
        for field, value in zip(FORCES, (0, 0, fz))
    ]


def make_position_readings(path: dict[int, tuple]) -> list[tuple]:
    return [
        make_reading(1, 1, axis, ms, float(value))
        for ms, position in path.items()
        for axis, value in zip(AXES, position)
    ]


def make_register_row(
    run_uuid: int, cell: int | None = 1, design: int | None = 1
) -> tuple:
    return run_uuid, design, cell, "steel", 1.0, False


def test_cleaning_keeps_minimum_value_and_forward_fills_per_robot(job):
    values = [(1, -1, None), (1, 10, 7.0), (1, 10, 5.0), (1, 17, NAN), (2, 17, None)]
    clean_df = job(
        "clean_readings",
        [make_reading(1, robot, "x", ms, x) for robot, ms, x in values],
    )
    assert rows(clean_df, "robot_id", "ts", "date", "value") == [
        (1, -1, "1969-12-31", None),
        (1, 10, "1970-01-01", 5),
        (1, 17, "1970-01-01", 5),
        (2, 17, "1970-01-01", None),
    ]


def test_quarantine_splits_input_into_accepted_and_rejected_rows(
    job, root, monkeypatch
):
    monkeypatch.setattr(quality_queries, "scratch_folder", lambda spark: root)
    valid_row = make_reading(1, 1, "x", 0, None)
    invalid_row = make_reading(1, 3, "x", 0, 1.0)
    assert (
        rows(job("quarantine_readings", [valid_row, invalid_row] * 2))
        == [(*invalid_row, "bad_robot")] * 2
    )
    assert rows(Table(root, "load_cell_accepted").read()) == [valid_row] * 2


def test_pivot_is_sorted_by_run_and_time(job, as_if_huge):
    keys = [(run, ms) for run in (-5, 3, 2**62) for ms in (7, 10, 17, 4000, 90_000)]
    readings = [make_reading(run, 1, "x", ms, 1.0) for run, ms in reversed(keys)]
    assert [row[:2] for row in job("pivot_with_gaps", readings).collect()] == keys


def test_csv_export_preserves_precision_and_nulls(job):
    exported_df = job(
        "export_features_csv", [make_reading(2**63 - 1, 1, "x", 10, 0.1 + 0.2)]
    )
    assert rows(exported_df, "run_uuid", "time", "x_1", "x_2") == [
        (2**63 - 1, "1970-01-01T00:00:00.010Z", 0.30000000000000004, None)
    ]


def test_nearest_fill_has_one_second_tolerance_and_prefers_earlier_on_tie(job):
    x_readings = [make_reading(1, 1, "x", ms, x) for ms, x in [(0, 1.0), (2000, 2.0)]]
    y_readings = [
        make_reading(1, 1, "y", ms, 0.0)
        for ms in (-1001, -1000, 1000, 1001, 3000, 3001)
    ]
    filled_rows = rows(job("fill_nearest", x_readings + y_readings), "ts", "x_1")
    assert [x for _, x in filled_rows] == [None, 1, 1, 1, 2, 2, 2, None]


def test_dropout_requires_gap_longer_than_five_seconds(job):
    readings = [make_reading(1, 1, "x", ms, None) for ms in (0, 5000, 10_001, 20_000)]
    gaps_df = job(
        "sensor_dropouts", readings + make_force_readings({10_001: 1, 10_002: 1})
    )
    assert rows(gaps_df, "gap_start", "gap_ms", "others_active") == [
        (5000, 5001, False),
        (10_001, 9999, True),
    ]


def test_overload_starts_above_1500_and_ends_below_1300(job):
    fz_by_ms = dict(enumerate([1500, 1501, 1300, 1299, 1400, 1600]))
    episodes_df = job("overload_episodes", make_force_readings(fz_by_ms))
    assert rows(episodes_df) == [
        (1, 1, 1, 2, 2, 1501, True),
        (1, 1, 5, 5, 1, 1600, False),
    ]


def test_rolling_window_includes_sample_at_five_second_boundary(job):
    stats_df = job(
        "rolling_force_stats",
        make_force_readings({0: 30, 5000: 10, 5001: 14, 10_002: 1}),
    )
    assert rows(
        stats_df, "ts", "samples", "mean_force", "max_force", "stddev_force"
    ) == [
        (0, 1, 30, 30, None),
        (5000, 2, 20, 30, approx(math.sqrt(200))),
        (5001, 2, 12, 14, approx(math.sqrt(8))),
        (10_002, 1, 1, 1, None),
    ]


def test_sine_power_is_quarter_of_squared_amplitude_at_its_frequency(job):
    sine_wave = {
        ms: 100 + 10 * math.sin(math.pi * ms / 1000) for ms in range(0, 20_000, 250)
    }
    spectrum_df = job("force_spectrum", make_force_readings(sine_wave)).filter(
        "mean_power > 1e-9"
    )
    assert rows(spectrum_df) == [(1, "fz_1", 8, 0.5, 1, approx(25))]


def test_clock_lag_detects_half_second_delay_between_robots(job):
    rng = random.Random(0)
    signal = {ms: rng.random() for ms in range(0, 10_000, 250)}
    delayed_signal = {ms + 500: -2 * fz for ms, fz in signal.items()}
    lags_df = job(
        "robot_clock_lag",
        make_force_readings(signal) + make_force_readings(delayed_signal, robot=2),
    )
    assert rows(lags_df.filter("is_best")) == [(1, 500, 40, approx(-1), True)]


def test_path_deviation_of_one_millimetre_is_within_tolerance(job):
    deviations_df = job(
        "path_deviation",
        make_position_readings({0: (5, 0, 0), 1: (5, 1, 0), 2: (13, 0, 4)}),
        forming_runs=[make_register_row(1)],
        planned_paths=[(1, 1, 1, 0.0, 0.0, 0.0), (2, 1, 1, 10.0, 0.0, 0.0)],
    )
    assert rows(deviations_df) == [(1, 1, 3, 2, approx(math.sqrt(26 / 3)), 5, 1)]


def test_compliance_fit_selects_minimum_on_tie(job):
    compliance_df = job(
        "tool_compliance",
        make_force_readings({0: 100, 5000: 100, 9000: 0})
        + make_position_readings({0: (0, 0, -3), 5000: (0, 0, 1)}),
        forming_runs=[make_register_row(1, cell=None)],
        planned_paths=[(1, 1, 1, 0.0, 0.0, -2.0)],
    )
    assert rows(compliance_df) == [(None, 2, 1, -0.01, 2, 2)]


def test_history_adds_version_for_reverted_value_but_not_for_resend(job):
    arrivals = [(1, 10, 1.0), (2, 20, 9.0), (3, 20, 2.0), (4, 30, 2.0), (5, 40, 1.0)]
    late_rows = [
        (arrival_id, ms_to_datetime(arrival_ms), *make_reading(1, 1, "x", 0, x))
        for arrival_id, arrival_ms, x in arrivals
    ]
    history_df = job(
        "reading_history", [make_reading(1, 1, "x", 0, 1.0)], late_readings=late_rows
    )
    validity_exprs = "unix_millis(valid_from)", "unix_millis(valid_to)"
    assert rows(history_df, "version", "value", "arrival_id", *validity_exprs) == [
        (1, 1, None, None, 20),
        (2, 2, 3, 20, 40),
        (3, 1, 5, 40, None),
    ]


def test_cell_utilisation_excludes_idle_gaps_and_outlier_timestamps_from_busy_time(job):
    seconds_by_run = {1: [-5, 10, 100, 104], 2: [7, 12]}
    readings = [
        make_reading(run, 1, "x", MIDNIGHT_MS + 1000 * s, 0.0)
        for run in (1, 2)
        for s in seconds_by_run[run]
    ]
    outlier = make_reading(1, 1, "x", 0, 0.0)
    utilisation_df = job(
        "cell_utilisation",
        [*readings, outlier],
        forming_runs=[make_register_row(1), make_register_row(2)],
    )
    assert rows(utilisation_df, "date", "runs", "busy_s", "overlap_s") == [
        ("1970-01-01", 1, 0, 0),
        ("2025-03-03", 1, 5, 0),
        ("2025-03-04", 2, 16, 3),
    ]


def test_reports_each_register_mismatch_type(job):
    mismatches_df = job(
        "register_mismatches",
        [make_reading(run, 1, "x", 0, 0.0) for run in (1, 2, 2, 4)],
        forming_runs=[
            make_register_row(1),
            make_register_row(3, design=9),
            make_register_row(4, None, None),
        ],
        planned_paths=[(1, 1, 1, 0.0, 0.0, 0.0)],
    )
    assert rows(mismatches_df) == [
        (2, "unregistered", 2),
        (3, "no_planned_path", 0),
        (3, "no_readings", 0),
        (4, "no_cell", 1),
        (4, "no_design", 1),
    ]


def test_late_readings_are_classified_by_effect_and_delay(job):
    arrivals = [(60_000, "x", 1.0), (60_001, "x", 2.0), (8 * DAY_MS, "y", 1.0)]
    late_rows = [
        (arrival_ms, ms_to_datetime(arrival_ms), *make_reading(1, 1, field, 0, x))
        for arrival_ms, field, x in arrivals
    ]
    profile_df = job(
        "late_arrival_profile",
        [make_reading(1, 1, "x", 0, 1.0)],
        late_readings=late_rows * 2,
    )
    assert rows(profile_df) == [
        ("addition", "longer", 1, 1, 8 * DAY_MS),
        ("correction", "hour", 1, 1, 60_001),
        ("resend", "minute", 1, 1, 60_000),
    ]


def test_fill_coverage_counts_only_measured_values(job):
    x_readings = [
        make_reading(1, 1, "x", ms, x)
        for ms, x in [(0, None), (30, 1.0), (40, NAN), (100, None)]
    ]
    coverage_df = job("fill_coverage", x_readings).filter("channel LIKE 'x%'")
    assert rows(coverage_df) == [
        (1, "x_1", 4, 1, 0.25, 30, 70),
        (1, "x_2", 4, 0, 0, None, None),
    ]
