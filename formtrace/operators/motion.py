"""Velocity, acceleration, jerk, vector magnitudes and path length from the aligned wide table."""

from pyspark.sql import DataFrame

from formtrace.functions import derive, distance, named, norm, stack
from formtrace.operators.series import (
    StepSums,
    previous_column_names,
    shifted_column_name,
    with_neighbours,
)
from formtrace.schema import (
    AXES,
    POSITION_CHANNELS,
    ROBOT_KEY,
    ROBOTS,
    RUN_KEY,
    robot_columns,
)
from formtrace.sources.lanes import get_lane_keys

# Column prefix of each vector quantity: vx_1 is a component of robot 1's velocity.
QUANTITIES = {"velocity": "v", "acceleration": "a", "force": "f"}

# Path length over position samples, without gap filling.
SAMPLED_PATH = StepSums(
    ROBOT_KEY, AXES, {"distance": distance(AXES, previous_column_names(AXES))}
)
# Both robots' path lengths over the gap-filled wide table.
ROBOT_PATHS = StepSums(
    RUN_KEY,
    POSITION_CHANNELS,
    {
        f"distance_{r}": distance(
            robot_columns(AXES, r), previous_column_names(robot_columns(AXES, r))
        )
        for r in ROBOTS
    },
)


def step_seconds(offset: int = 0) -> str:
    """Return SQL for the duration in seconds of the step ending ``offset`` rows from this row."""
    return f"(({shifted_column_name('ts', offset)} - {shifted_column_name('ts', offset - 1)}) / 1000)"


def velocity(column: str, offset: int = 0) -> str:
    """Return SQL for the column's change per second over the step ending at ``offset``.

    Requires the shifted ``column`` and ``ts`` values from ``with_neighbours``.
    """
    delta = f"{shifted_column_name(column, offset)} - {shifted_column_name(column, offset - 1)}"
    return f"(({delta}) / {step_seconds(offset)})"


def velocity_change(column: str) -> str:
    """Return SQL for the change in velocity from the previous step."""
    return f"({velocity(column)} - {velocity(column, -1)})"


def motion_features(wide: DataFrame) -> DataFrame:
    """Add velocity ``v<c>`` and acceleration ``a<c>`` for each position channel ``c``."""
    derivatives = {}
    for channel in POSITION_CHANNELS:
        derivatives[f"v{channel}"] = velocity(channel)
        derivatives[f"a{channel}"] = f"{velocity_change(channel)} / {step_seconds()}"
    lagged = with_neighbours(wide, RUN_KEY, ["ts", *POSITION_CHANNELS], before=2)
    return lagged.selectExpr(*wide.columns, *named(derivatives))


def magnitude(quantity: str, robot: int) -> str:
    """Return SQL for the magnitude of a robot's velocity, acceleration or force vector."""
    return norm(robot_columns(AXES, robot, QUANTITIES[quantity]))


def totals(features: DataFrame, quantity: str) -> DataFrame:
    """Return a quantity's magnitude per robot at every timestamp, e.g. ``v1_total, v2_total``."""
    columns = (
        f"{magnitude(quantity, r)} AS {QUANTITIES[quantity]}{r}_total" for r in ROBOTS
    )
    return features.selectExpr("run_uuid", "ts", *columns)


MAGNITUDES = {
    f"{p}{r}": magnitude(name, r) for name, p in QUANTITIES.items() for r in ROBOTS
}


def with_magnitudes(features: DataFrame) -> DataFrame:
    """Add the magnitude columns ``v1, v2, a1, a2, f1, f2``."""
    return derive(features, **MAGNITUDES)


def unpivot_magnitudes(features: DataFrame) -> DataFrame:
    """Unpivot all magnitudes into ``robot_id, quantity, value`` rows, including null values."""
    row_exprs = (
        {
            "robot_id": f"{robot}L",
            "quantity": f"'{name}'",
            "value": magnitude(name, robot),
        }
        for name in QUANTITIES
        for robot in ROBOTS
    )
    return stack(features, ["run_uuid", "ts"], row_exprs)


def total_jerk(features: DataFrame) -> DataFrame:
    """Return each robot's jerk magnitude in mm/s^3 as ``run_uuid, ts, j1, j2``."""
    vectors = {robot: robot_columns(AXES, robot, "a") for robot in ROBOTS}
    columns = ["ts", *(name for vector in vectors.values() for name in vector)]
    keys = [*get_lane_keys(features), *RUN_KEY]
    lagged = with_neighbours(
        features.select(*keys, *columns), RUN_KEY, columns, before=1
    )
    jerk_exprs = (
        f"{distance(vector, previous_column_names(vector))} / {step_seconds()} AS j{robot}"
        for robot, vector in vectors.items()
    )
    return lagged.selectExpr(*keys, "ts", *jerk_exprs)


def unpivot_by_robot(runs: DataFrame, *measures: str) -> DataFrame:
    """Unpivot columns ``<measure>_1, <measure>_2`` into one row per run and robot."""
    row_exprs = (
        {"robot_id": f"{r}L", **{name: f"{name}_{r}" for name in measures}}
        for r in ROBOTS
    )
    return stack(runs, RUN_KEY, row_exprs)


def total_distance(wide: DataFrame) -> DataFrame:
    """Compute path length in mm per run and robot.

    The result is null if there are no steps or a position channel is missing.
    """
    return unpivot_by_robot(ROBOT_PATHS(wide), "distance")
