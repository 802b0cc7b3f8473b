"""Tool kinematics at each encoder's native sample rate, avoiding spikes caused by gap filling."""

from pyspark.sql import DataFrame

from formtrace.functions import distance, double, norm
from formtrace.operators.motion import step_seconds, velocity, velocity_change
from formtrace.operators.series import (
    previous_column_names,
    with_running_aggregates,
    with_neighbours,
)
from formtrace.operators.stretches import Sessionizer
from formtrace.schema import AXES, ROBOT_KEY

_STEP_LENGTH = distance(AXES, previous_column_names(AXES))


def steps(positions: DataFrame) -> DataFrame:
    """Return the ``length`` and ``speed`` of each step between consecutive position samples."""
    lagged = with_neighbours(positions, ROBOT_KEY, ["ts", *AXES], before=1)
    return lagged.filter("previous_ts IS NOT NULL").selectExpr(
        *ROBOT_KEY,
        "previous_ts",
        "ts",
        f"{_STEP_LENGTH} AS length",
        f"{_STEP_LENGTH} / {step_seconds()} AS speed",
    )


def own_clock_kinematics(positions: DataFrame) -> DataFrame:
    """Compute velocity, acceleration and cumulative distance at every position sample."""
    kinematics = with_neighbours(
        positions, ROBOT_KEY, ["ts", *AXES], before=2
    ).selectExpr(
        *ROBOT_KEY,
        "ts",
        *(f"{velocity(axis)} AS v{axis}" for axis in AXES),
        f"{norm(map(velocity, AXES))} AS speed",
        f"{norm(map(velocity_change, AXES))} / {step_seconds()} AS acceleration",
        f"coalesce({_STEP_LENGTH}, 0D) AS step",
    )
    return with_running_aggregates(
        kinematics, ROBOT_KEY, sums={"distance_so_far": "step"}
    ).drop("step")


def detect_motion_segments(
    positions: DataFrame, max_gap_ms: int = 5000, dwell_speed: float = 1.0
) -> DataFrame:
    """Sessionize each robot's steps into ``moving``, ``dwell`` and ``gap`` (no data) segments."""
    labelled = steps(positions).selectExpr(
        *ROBOT_KEY,
        "ts",
        "previous_ts",
        "1 AS step_count",
        "length AS distance",
        f"""CASE WHEN ts - previous_ts > {max_gap_ms} THEN 'gap'
                 WHEN speed < {double(dwell_speed)} THEN 'dwell' ELSE 'moving' END AS state""",
    )
    measures = {"previous_ts": "min", "step_count": "sum", "distance": "sum"}
    return Sessionizer(ROBOT_KEY, measures, state=["state"])(labelled).selectExpr(
        *ROBOT_KEY,
        "previous_ts AS start_ts",
        "end_ts",
        "state",
        "step_count",
        "distance",
    )
