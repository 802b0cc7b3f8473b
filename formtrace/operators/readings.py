"""Parse and validate raw rows into readings, observations and three-dimensional samples.

A *reading* is a raw row with valid keys and a valid time. An *observation* is the minimum finite
value among the readings of one channel and millisecond. A force or position *sample* is a timestamp
at which a robot has observations of all three components.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formtrace.functions import (
    aggregate,
    derive,
    derive_once,
    epoch_ms,
    finite,
    norm,
    one_of,
    stack,
    tidy,
    utc_date,
)
from formtrace.operators.series import with_running_aggregates
from formtrace.operators.shorthand import ENCODED_RAW_COLUMNS, restore_raw, encode_raw
from formtrace.schema import (
    AXES,
    FIELDS,
    FORCES,
    FORMING_ROBOT,
    READING_KEY,
    ROBOT_KEY,
    ROBOTS,
    SENSOR_READINGS,
    SENSOR_TYPES,
)
from formtrace.sources.inputs import read_input
from formtrace.sources.lanes import LANE_COLUMN, repartition_by_lane, get_lane_keys

SENSOR_OF_FIELD = f"IF({one_of('field', AXES)}, 'encoder', 'load_cell')"
# Identifies a sensor like SENSOR_KEY, with a flag that is cheaper to shuffle than the name.
TICK_KEY = (*ROBOT_KEY, "is_force")
# NaN sorts above all numbers, so min() of this expression is the observation if there is one.
VALUE_OR_NAN = f"IF({finite('value')}, value, double('NaN'))"

# Rules a parsed row must satisfy. A rejected row is labelled with the first rule it fails.
_VALIDATION_RULES = {
    "missing_run": "run_uuid IS NOT NULL",
    "bad_robot": one_of("robot_id", ROBOTS),
    "bad_time": "ts IS NOT NULL",
    "bad_field": one_of("field", FIELDS),
    "bad_sensor_type": one_of("sensor_type", SENSOR_TYPES),
    "sensor_mismatch": f"sensor_type = {SENSOR_OF_FIELD}",
}
IS_VALID = " AND ".join(_VALIDATION_RULES.values())
HAS_ROBOT_KEY = "(robot_id IS NOT NULL AND run_uuid IS NOT NULL)"


def normalise_names(raw: DataFrame) -> DataFrame:
    """Normalise ``field`` and ``sensor_type``, keeping the original values in ``raw_<name>``."""
    renamed = raw.withColumnsRenamed(
        {"field": "raw_field", "sensor_type": "raw_sensor_type"}
    )
    return derive_once(
        renamed,
        field=tidy("raw_field", FIELDS),
        sensor_type=tidy("raw_sensor_type", SENSOR_TYPES),
    )


def parse_readings(raw: DataFrame) -> DataFrame:
    """Normalise names and add ``ts``, the time in epoch milliseconds or null if unparseable."""
    return derive_once(normalise_names(raw), ts=epoch_ms("time"))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Return valid rows as ``run_uuid, robot_id, field, ts, value`` plus any extra columns."""
    return (
        parse_readings(raw)
        .filter(IS_VALID)
        .drop("time", "sensor_type", "raw_field", "raw_sensor_type")
    )


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sensor readings from ``data_dir``."""
    return valid_readings(read_input(spark, data_dir, "sensor_readings"))


def filter_forming_robot(df: DataFrame) -> DataFrame:
    """Filter to the robot that holds the forming tool; the other one supports the sheet."""
    return df.filter(f"robot_id = {FORMING_ROBOT}")


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows, leaving the raw columns unchanged."""
    return _apply_validation_rules(raw).selectExpr(*raw.columns, "reason")


def _apply_validation_rules(raw: DataFrame) -> DataFrame:
    when_clauses = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in _VALIDATION_RULES.items()
    )
    validated = derive(parse_readings(raw), reason=f"CASE {' '.join(when_clauses)} END")
    return derive(validated, field="raw_field", sensor_type="raw_sensor_type")


def refused_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows with their rejection ``reason``."""
    return with_rejection_reason(raw).filter("reason IS NOT NULL")


def drop_null_keys(landed: DataFrame) -> DataFrame:
    """Drop rows with a null robot or run key. The raw table stores the rest, deduplicated."""
    return landed.select(*SENSOR_READINGS.names).dropna(subset=list(ROBOT_KEY))


def get_missing_key_rows(landed: DataFrame) -> DataFrame:
    """Return rows excluded from the raw table for a null robot or run key, with ``reason``."""
    return with_rejection_reason(landed.filter(f"NOT {HAS_ROBOT_KEY}"))


def sort_out(landed: DataFrame) -> DataFrame:
    """Validate and deduplicate landed rows, flagging rejected ones with ``is_refused``.

    Each distinct row with a robot and run key is emitted unflagged, and again flagged if invalid.
    Rows with a null key are only emitted flagged, and are not deduplicated.

    ``time`` is parsed once, for both validation and ``ts``. A single shuffle of the encoded rows
    co-locates duplicates and leaves each task with few partitions of the raw table.
    """
    copy_id_expr = f"IF({HAS_ROBOT_KEY}, NULL, monotonically_increasing_id()) AS copy"
    validated = _apply_validation_rules(landed.select(*SENSOR_READINGS.names))
    df = validated.selectExpr(
        copy_id_expr, "reason IS NULL AS is_valid", "ts", *SENSOR_READINGS.names
    )
    partitioned = repartition_by_lane(
        encode_raw(df), "copy", "IF(is_valid, NULL, struct(time, value))"
    )
    deduplicated = restore_raw(
        partitioned.select(
            LANE_COLUMN, "copy", "is_valid", *ENCODED_RAW_COLUMNS
        ).distinct()
    )
    flags_expr = f"IF(is_valid, array(false), IF({HAS_ROBOT_KEY}, array(false, true), array(true)))"
    flagged = derive(deduplicated, is_refused=f"explode({flags_expr})")
    return flagged.select(*SENSOR_READINGS.names, "ts", "is_refused")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one reading per channel and timestamp, with the minimum finite value or null."""
    return aggregate(
        readings, READING_KEY, value=f"min(IF({finite('value')}, value, NULL))"
    )


def get_observations(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the observations of ``fields``, shuffling only one row per robot and timestamp."""
    cells = ({"field": f"'{field}'", "value": field} for field in fields)
    unpivoted = stack(
        pivot_samples(readings, fields),
        [*get_lane_keys(readings), *ROBOT_KEY, "ts"],
        cells,
    )
    return unpivoted.filter("value IS NOT NULL").select(
        *get_lane_keys(readings), *READING_KEY, "value"
    )


def union_corrections(readings: DataFrame, corrections: DataFrame | None) -> DataFrame:
    """Union the readings with any corrections, which are flagged with ``corrects``."""
    if corrections is None:
        return readings
    flagged = corrections.selectExpr(*READING_KEY, "value", "true AS corrects")
    return readings.drop(LANE_COLUMN).unionByName(flagged, allowMissingColumns=True)


def pivot_sensor_axes(readings: DataFrame) -> DataFrame:
    """Pivot to one row per sensor and timestamp, using ``x, y, z`` for positions and forces alike.

    An axis holds the observation, NaN if no reading has a finite value, or null without a reading.
    A correction from ``union_corrections`` overrides all readings of its channel and timestamp.
    """

    def min_expr(axis: str, condition: str = "true") -> str:
        return f"min(cell) FILTER (WHERE endswith(field, '{axis}') AND {condition})"

    axis_exprs = {axis: min_expr(axis) for axis in AXES}
    if "corrects" in readings.columns:
        axis_exprs = {
            axis: f"coalesce({min_expr(axis, 'corrects')}, {min_expr(axis)})"
            for axis in AXES
        }
    df = derive(readings, is_force=one_of("field", FORCES), cell=VALUE_OR_NAN)
    return aggregate(df, [*get_lane_keys(df), *TICK_KEY, "ts"], **axis_exprs)


def clean_readings(
    readings: DataFrame, corrections: DataFrame | None = None, first_id: int = 0
) -> DataFrame:
    """Build the clean long table: one row per channel and timestamp, with values forward-filled."""
    fill_exprs = {f"held_{axis}": f"nanvl({axis}, NULL)" for axis in AXES}
    filled = with_running_aggregates(
        pivot_sensor_axes(union_corrections(readings, corrections)),
        TICK_KEY,
        latest=fill_exprs,
    )
    unpivoted = stack(
        derive(filled, date=f"string({utc_date('ts')})"),
        [*get_lane_keys(filled), *TICK_KEY, "ts", "date"],
        (
            {"field": f"IF(is_force, 'f{a}', '{a}')", "cell": a, "value": f"held_{a}"}
            for a in AXES
        ),
    )
    # Each task processes its rows in key order, so a retried task generates the same IDs.
    return unpivoted.filter("cell IS NOT NULL").selectExpr(
        *get_lane_keys(unpivoted),
        f"{first_id}L + monotonically_increasing_id() AS id",
        "run_uuid",
        "ts",
        "date",
        "robot_id",
        "field",
        "IF(is_force, 'load_cell', 'encoder') AS sensor_type",
        "value",
    )


def pivot_samples(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Pivot observations to one row per robot and timestamp, with a column per field."""
    return aggregate(
        readings.filter(f"{one_of('field', fields)} AND {finite('value')}"),
        [*get_lane_keys(readings), *ROBOT_KEY, "ts"],
        **{field: f"min(IF(field = '{field}', value, NULL))" for field in fields},
    )


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all ``columns`` are non-null."""
    return f"({' AND '.join(f'{name} IS NOT NULL' for name in columns)})"


def position_samples(readings: DataFrame) -> DataFrame:
    """Return ``run_uuid, robot_id, ts, x, y, z`` where all three coordinates were observed."""
    return pivot_samples(readings, AXES).filter(all_not_null(AXES))


def force_samples(readings: DataFrame) -> DataFrame:
    """Return ``run_uuid, robot_id, ts, fx, fy, fz`` and the norm ``f`` for complete samples."""
    return derive(
        pivot_samples(readings, FORCES).filter(all_not_null(FORCES)), f=norm(FORCES)
    )
