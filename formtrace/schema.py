"""Domain constants and the declared schemas of the input tables.

Forming one sheet is a *run*. Two robots take part, each with an encoder (x, y, z in mm) and a
load cell (fx, fy, fz in N). A *channel* is one field of one robot, such as ``fx_1``.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROBOTS = (1, 2)
FORMING_ROBOT = 1

AXES = ("x", "y", "z")
FORCES = ("fx", "fy", "fz")
FIELDS = FORCES + AXES
SENSOR_TYPES = ("encoder", "load_cell")

CHANNEL_PARTS = {
    f"{field}_{robot}": (field, robot) for field in FIELDS for robot in ROBOTS
}
CHANNELS = tuple(CHANNEL_PARTS)
FORCE_CHANNELS = tuple(
    name for name, (field, _) in CHANNEL_PARTS.items() if field in FORCES
)
POSITION_CHANNELS = tuple(
    name for name, (field, _) in CHANNEL_PARTS.items() if field in AXES
)

# Key columns that identify a time series, from the coarsest grain to the finest.
RUN_KEY = ("run_uuid",)
ROBOT_KEY = ("run_uuid", "robot_id")
SENSOR_KEY = ("run_uuid", "robot_id", "sensor_type")
CHANNEL_KEY = ("run_uuid", "robot_id", "field")
READING_KEY = (*CHANNEL_KEY, "ts")


def robot_columns(fields: Iterable[str], robot: int, prefix: str = "") -> list[str]:
    """Return wide-table column names: ``robot_columns(AXES, 2, "v")`` is ``vx_2, vy_2, vz_2``."""
    return [f"{prefix}{field}_{robot}" for field in fields]


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SENSOR_READINGS = _build_schema(
    time=StringType,
    value=DoubleType,
    field=StringType,
    robot_id=LongType,
    run_uuid=LongType,
    sensor_type=StringType,
)
LATE_READINGS = StructType(
    _build_schema(arrival_id=LongType, received_at=TimestampType).fields
    + SENSOR_READINGS.fields
)
LOGGER_FILES = _build_schema(
    file_id=LongType, received_at=TimestampType, content=StringType
)
FORMING_RUNS = _build_schema(
    run_uuid=LongType,
    design_id=LongType,
    cell_id=LongType,
    material=StringType,
    thickness_mm=DoubleType,
    scrapped=BooleanType,
)
LOOKUP_REQUESTS = _build_schema(
    request_id=LongType,
    run_uuid=LongType,
    from_time=TimestampType,
    to_time=TimestampType,
)
PLANNED_PATHS = _build_schema(
    point_id=LongType,
    design_id=LongType,
    layer=IntegerType,
    x=DoubleType,
    y=DoubleType,
    z=DoubleType,
)
SENSOR_CHANNELS = _build_schema(
    channel=StringType, unit=StringType, min_value=DoubleType, max_value=DoubleType
)

INPUT_SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "late_readings": LATE_READINGS,
    "logger_files": LOGGER_FILES,
    "forming_runs": FORMING_RUNS,
    "lookup_requests": LOOKUP_REQUESTS,
    "planned_paths": PLANNED_PATHS,
    "sensor_channels": SENSOR_CHANNELS,
}
