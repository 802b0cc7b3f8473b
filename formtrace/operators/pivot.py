"""Pivot readings from long to wide format: one row per run and timestamp, a column per channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, finite
from formtrace.operators.fill import fill_gaps
from formtrace.operators.readings import VALUE_OR_NAN, parse_readings
from formtrace.schema import CHANNEL_PARTS, CHANNELS
from formtrace.sources.lanes import LANE_COLUMN, repartition_by_lane, get_lane_keys
from formtrace.sources.scratch import materialize

CHANNEL_NAME = "concat(field, '_', robot_id)"
# Index of a valid reading's channel in CHANNELS.
CHANNEL_NUMBER = "CASE {} END".format(
    " ".join(
        f"WHEN robot_id = {robot} AND field = '{field}' THEN {index}"
        for index, (field, robot) in enumerate(CHANNEL_PARTS.values())
    )
)


def pivot_channels(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Pivot to one row per run and timestamp, with a column per channel even if it has no data.

    A cell holds the observation, NaN if no reading has a finite value, or null without a reading.
    Duplicates and conflicts are resolved before the shuffle, or within the existing lanes.
    """
    return aggregate(
        derive(readings, number=CHANNEL_NUMBER, cell=VALUE_OR_NAN),
        [*get_lane_keys(readings), "run_uuid", "ts"],
        **{
            name: f"min(cell) FILTER (WHERE number = {CHANNELS.index(name)})"
            for name in channels
        },
    )


def align_channels(
    readings: DataFrame, policy: str = "midpoint", channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Pivot and fill gaps using ``policy``. Valid and clean readings give the same result."""
    return fill_gaps(pivot_channels(readings, channels), policy, channels)


def pivot_discovered(raw: DataFrame) -> DataFrame:
    """Pivot on every well-formed channel found in the data, including unexpected ones.

    Spark raises an error if there are more channels than ``spark.sql.pivotMaxValues``.
    """
    well_formed = parse_readings(raw).filter(
        f"run_uuid IS NOT NULL AND ts IS NOT NULL AND {finite('value')} "
        r"AND robot_id >= 1 AND field RLIKE r'^[a-z]+\z'"
    )
    cells = materialize(
        well_formed.selectExpr("run_uuid", "ts", f"{CHANNEL_NAME} AS name", "value")
    )
    # Discover the channel names before repartitioning, so that shuffle only runs for the pivot.
    _, *channel_names = cells.groupBy("run_uuid").pivot("name").count().columns
    grouped = repartition_by_lane(cells).groupBy("run_uuid", "ts", LANE_COLUMN)
    return grouped.pivot("name", channel_names).agg(F.min("value")).drop(LANE_COLUMN)


def channels_to_arrays(wide: DataFrame) -> DataFrame:
    """Collect each row's non-null channels into name and value arrays, giving a fixed schema."""
    names = sorted(set(wide.columns) - {"run_uuid", "ts"})
    name_exprs = ", ".join(f"IF({name} IS NULL, NULL, '{name}')" for name in names)
    return wide.selectExpr(
        "run_uuid",
        "ts",
        f"array_compact(CAST(array({name_exprs}) AS ARRAY<STRING>)) AS channels",
        f"array_compact(CAST(array({', '.join(names)}) AS ARRAY<DOUBLE>)) AS channel_values",
    )
