"""Sensor health checks: sampling intervals, dropouts, stuck values and zero drift."""

from itertools import product

from pyspark.sql import DataFrame

from formtrace.functions import DAY_MS, aggregate, derive, finite, one_of, stack
from formtrace.operators.readings import SENSOR_OF_FIELD, get_observations
from formtrace.operators.series import with_running_aggregates, with_neighbours
from formtrace.operators.stretches import Sessionizer
from formtrace.schema import (
    CHANNEL_KEY,
    FORCES,
    ROBOTS,
    RUN_KEY,
    SENSOR_KEY,
    SENSOR_TYPES,
)
from formtrace.sources.lanes import repartition_by_lane


def sampling_intervals(readings: DataFrame) -> DataFrame:
    """Compute the sampling rate and jitter per run and sensor."""
    timestamps = (
        derive(readings, sensor_type=SENSOR_OF_FIELD)
        .select(*SENSOR_KEY, "ts")
        .distinct()
    )
    intervals = derive(
        with_neighbours(timestamps, SENSOR_KEY, ["ts"], before=1), ms="ts - previous_ts"
    )
    # percentile stores a count per distinct value; k distinct intervals need a run of >= k^2/2 ms.
    interval_stats = aggregate(
        intervals,
        SENSOR_KEY,
        ticks="count(*)",
        min_ms="min(ms)",
        max_ms="max(ms)",
        usual="percentile(ms, array(0.5D, 0.95D))",
    )
    result_df = derive(
        interval_stats,
        median_ms="usual[0]",
        p95_ms="usual[1]",
        rate_hz="1000 / usual[0]",
    )
    return result_df.drop("usual")


def find_dropouts(readings: DataFrame, min_gap_ms: int = 5000) -> DataFrame:
    """Find sensor gaps longer than ``min_gap_ms`` and flag whether another sensor was active.

    On the run's merged timeline, another sensor reported during a gap if and only if the timestamp
    preceding the gap's end is later than its start. This avoids a range join of gaps to readings.
    """
    sensors = {
        f"{sensor_type}_{robot}": (robot, sensor_type)
        for robot, sensor_type in product(ROBOTS, SENSOR_TYPES)
    }
    timeline = aggregate(
        derive(readings, sensor_type=SENSOR_OF_FIELD),
        ["run_uuid", "ts"],
        **{
            name: f"bool_or(robot_id = {robot} AND sensor_type = '{sensor_type}')"
            for name, (robot, sensor_type) in sensors.items()
        },
    )
    last_ts_exprs = {f"last_{name}": f"IF({name}, ts, NULL)" for name in sensors}
    timeline = with_running_aggregates(
        timeline, RUN_KEY, latest=last_ts_exprs, include_own=False
    )
    gap_exprs = (
        {
            "robot_id": f"{robot}L",
            "sensor_type": f"'{sensor_type}'",
            "gap_start": f"IF({name}, last_{name}, NULL)",
        }
        for name, (robot, sensor_type) in sensors.items()
    )
    candidates = timeline.filter(
        f"ts - least({', '.join(last_ts_exprs)}) > {min_gap_ms}"
    )
    passthrough_cols = [
        "run_uuid",
        "ts",
        f"greatest({', '.join(last_ts_exprs)}) AS previous_instant",
    ]
    return (
        stack(candidates, passthrough_cols, gap_exprs)
        .selectExpr(
            *SENSOR_KEY,
            "gap_start",
            "ts AS gap_end",
            "ts - gap_start AS gap_ms",
            "previous_instant > gap_start AS others_active",
        )
        .filter(f"gap_ms > {min_gap_ms}")
    )


def stuck_load_cells(readings: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find streaks of at least ``min_samples`` identical observations in a force channel."""
    sessionizer = Sessionizer(CHANNEL_KEY, {"samples": "sum"}, state=["value"])
    force_samples = derive(
        get_observations(repartition_by_lane(readings), FORCES), samples="1"
    )
    streaks = sessionizer(force_samples, keep=f"samples >= {min_samples}")
    return streaks.select(*CHANNEL_KEY, "start_ts", "end_ts", "samples", "value")


def compute_zero_drift(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the mean and daily drift of each load cell's first (unloaded) value per run."""
    forces = readings.filter(f"{one_of('field', FORCES)} AND {finite('value')}")
    zero_offsets = aggregate(forces, CHANNEL_KEY, zero="min(struct(ts, value))")
    run_cells = register.select("run_uuid", "cell_id").filter("cell_id IS NOT NULL")
    return aggregate(
        zero_offsets.join(run_cells, "run_uuid"),
        ["cell_id", "robot_id", "field"],
        runs="count(*)",
        mean_zero="avg(zero.value)",
        drift_per_day=f"regr_slope(zero.value, zero.ts) * {DAY_MS}",
    )
