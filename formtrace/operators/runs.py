"""Run-level statistics and metadata from the run register."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import (
    DAY_MS,
    add_known,
    aggregate,
    derive,
    floor_to,
    stack,
    utc_date,
)
from formtrace.operators.fill import GapFiller
from formtrace.operators.joins import lookup_join
from formtrace.operators.motion import ROBOT_PATHS
from formtrace.operators.pivot import pivot_channels
from formtrace.operators.series import with_running_aggregates
from formtrace.operators.stretches import Sessionizer
from formtrace.schema import (
    FIELDS,
    POSITION_CHANNELS,
    ROBOT_KEY,
    ROBOTS,
    RUN_KEY,
    robot_columns,
)
from formtrace.sources.scratch import materialize

RUNTIME_S = "(run_endtime - run_starttime) / 1000"
# Session timeout: a longer gap between readings ends the session.
MAX_PAUSE_MS = 15_000


def runtime_stats(readings: DataFrame) -> DataFrame:
    """Compute the start time, end time and runtime in seconds per run and robot."""
    time_ranges = aggregate(
        readings, ROBOT_KEY, run_starttime="min(ts)", run_endtime="max(ts)"
    )
    return derive(time_ranges, total_runtime_s=RUNTIME_S)


def get_run_time_ranges(runtimes: DataFrame) -> DataFrame:
    """Return ``run_uuid, first_ts, last_ts`` across both robots."""
    return aggregate(
        runtimes, RUN_KEY, first_ts="min(run_starttime)", last_ts="max(run_endtime)"
    )


def run_summary(readings: DataFrame) -> DataFrame:
    """Compute each run's start, end, runtime and distance across both robots in one pass.

    Each robot's presence flag is passed through gap filling as an extra channel.
    """
    any_value = {
        f"seen_{r}": f"coalesce({', '.join(robot_columns(FIELDS, r))})" for r in ROBOTS
    }
    presence_flags = {
        name: f"nvl2({expr}, 1D, NULL)" for name, expr in any_value.items()
    }
    wide = derive(pivot_channels(readings), **presence_flags)
    fill_specs = {name: ("midpoint", name) for name in POSITION_CHANNELS}
    fill_specs |= {name: ("carry_forward", name) for name in presence_flags}
    extremes = {
        "run_starttime": ("min", "ts"),
        "run_endtime": ("max", "ts"),
        "robots": ("max", " + ".join(f"bigint(seen_{r} IS NOT NULL)" for r in ROBOTS)),
    }
    distance_columns = [f"distance_{r}" for r in ROBOTS]
    return replace(ROBOT_PATHS, extremes=extremes)(
        GapFiller(fill_specs)(wide)
    ).selectExpr(
        "run_uuid",
        "run_starttime",
        "run_endtime",
        f"{RUNTIME_S} AS total_runtime_s",
        "robots",
        *distance_columns,
        f"{reduce(add_known, distance_columns)} AS total_distance",
    )


def compute_usage_rollup(summary: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Aggregate run count, runtime and distance by start date and work cell, with all subtotals.

    ``grain`` distinguishes a subtotal from the group of runs with a null ``cell_id``.
    """
    runs = summary.join(run_metadata.select("run_uuid", "cell_id"), "run_uuid", "left")
    return (
        derive(runs, date=f"string({utc_date('run_starttime')})")
        .cube("date", "cell_id")
        .agg(
            F.expr(
                "array('date_cell', 'date', 'cell', 'all')[int(grouping_id())] AS grain"
            ),
            F.count("*").alias("runs"),
            F.sum("total_runtime_s").alias("runtime_s"),
            F.sum("total_distance").alias("distance"),
        )
        .select("grain", "date", "cell_id", "runs", "runtime_s", "distance")
    )


def cell_utilisation(readings: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Compute busy seconds and seconds with concurrent runs, per work cell and UTC day.

    A run is only active during its sessions, so downtime and outlier timestamps add no busy time.
    Sessions are split at midnight and overlaps count once. Busy time is the sum of a cell's
    busy-to-idle timestamps minus its idle-to-busy timestamps, which avoids a self-join of runs.
    """
    timestamps = readings.select(*RUN_KEY, "ts").distinct()
    sessions = Sessionizer(RUN_KEY, {}, max_pause_ms=MAX_PAUSE_MS)(timestamps)
    daily_sessions = derive(
        sessions.join(run_metadata.select("run_uuid", "cell_id").dropna(), "run_uuid"),
        day=f"explode(sequence({floor_to('start_ts', DAY_MS)}, end_ts, {DAY_MS}L))",
    )
    keys = ["cell_id", "day"]
    daily_sessions = materialize(
        daily_sessions.select(*keys, "run_uuid", "start_ts", "end_ts")
    )
    start = {"ts": "greatest(start_ts - day, 0)", "change": "1"}
    end = {"ts": f"least(end_ts - day, {DAY_MS})", "change": "-1"}
    deltas = aggregate(
        stack(daily_sessions, keys, [start, end]), [*keys, "ts"], change="sum(change)"
    )

    def duration_expr(min_runs: int) -> str:
        return f"sum(ts * (int(active - change >= {min_runs}) - int(active >= {min_runs}))) / 1000"

    active_counts = with_running_aggregates(deltas, keys, sums={"active": "change"})
    durations = aggregate(
        active_counts, keys, busy_s=duration_expr(1), overlap_s=duration_expr(2)
    )
    return durations.join(
        aggregate(daily_sessions, keys, runs="count(DISTINCT run_uuid)"), keys
    ).selectExpr(
        "cell_id",
        f"string({utc_date('day')}) AS date",
        "runs",
        "busy_s",
        "overlap_s",
        f"busy_s / {DAY_MS // 1000} AS utilisation",
    )


def with_design_id(
    df: DataFrame, run_metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the run's ``design_id``. Runs without one are dropped, unless ``how`` is ``left``."""
    designs = run_metadata.select("run_uuid", "design_id").filter(
        "design_id IS NOT NULL"
    )
    return lookup_join(df, designs, RUN_KEY, how)


def sheets(run_metadata: DataFrame, *extra_columns: str) -> DataFrame:
    """Return normalised ``run_uuid, design_id, material, thickness_mm``, null where unknown."""
    return run_metadata.selectExpr(
        "run_uuid",
        "design_id",
        "lower(trim(material)) AS material",
        "nanvl(thickness_mm, NULL) AS thickness_mm",
        *extra_columns,
    )
