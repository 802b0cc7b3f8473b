"""Compact encoding of readings for shuffles and in-memory comparison.

A reading's timestamp, robot and field are bit-packed into one integer, ``_stamp``. Values that
cannot be decoded from it exactly are kept in fallback columns, so the encoding is lossless.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from formtrace import settings
from formtrace.functions import derive, derive_once, epoch_ms, floor_to, iso_time
from formtrace.schema import AXES, FIELDS, ROBOTS
from formtrace.sources.lanes import LANE_COLUMN, RowCodec, repartition_by_lane

# Two raw rows are equal if and only if these columns of ``encode_raw`` are equal.
ENCODED_RAW_COLUMNS = ("run_uuid", "value", "_stamp", "_time", "_names")
_IDENTIFIER_COLUMNS = ("robot_id", "field", "sensor_type")
# The length of yyyy-MM-ddTHH:mm:ss.
_ISO_SECONDS_LENGTH = 19


def repartition_readings_by_lane(readings: DataFrame) -> DataFrame:
    """Apply ``repartition_by_lane`` to valid readings, shuffled as run, value and ``_stamp``."""
    stamp_expr = _encode_stamp_expr(
        "0",
        _array_position_expr("robot_id", ROBOTS),
        _array_position_expr("field", FIELDS),
    )
    partitioned = repartition_by_lane(_with_stamp(readings, stamp_expr)).drop(
        "ts", *_IDENTIFIER_COLUMNS
    )
    decode_exprs = {
        name: sql
        for name, sql in _decode_stamp_exprs().items()
        if name in readings.columns
    }
    return derive_once(partitioned, **decode_exprs).select(
        *readings.drop(LANE_COLUMN).columns, LANE_COLUMN
    )


def encode_raw(raw: DataFrame) -> DataFrame:
    """Add the remaining ``ENCODED_RAW_COLUMNS``. Requires ``ts``, the parsed time or null."""
    suffix_length = f"octet_length(time) - {_ISO_SECONDS_LENGTH}"
    is_canonical_time = f"{suffix_length} BETWEEN 1 AND 5 AND time = {_format_time_expr('ts', suffix_length)}"
    indexed = derive_once(
        raw,
        _tail=f"IF({is_canonical_time}, {suffix_length}, 0)",
        _robot=f"coalesce({_array_position_expr('robot_id', ROBOTS)}, 0)",
        _field=f"coalesce({_array_position_expr('field', FIELDS)}, 0)",
    )
    decode_exprs = _decode_stamp_exprs()
    has_canonical_ids = " AND ".join(
        f"{name} = {decode_exprs[name]}" for name in _IDENTIFIER_COLUMNS
    )
    return derive(
        _with_stamp(indexed, _encode_stamp_expr("_tail", "_robot", "_field")),
        _time="IF(_tail = 0, time, NULL)",
        _names=f"IF({has_canonical_ids}, NULL, struct({', '.join(_IDENTIFIER_COLUMNS)}))",
    ).drop("_tail", "_robot", "_field")


def restore_raw(short: DataFrame) -> DataFrame:
    """Add the raw columns and ``ts`` by decoding ``ENCODED_RAW_COLUMNS``."""
    decode_exprs = _decode_stamp_exprs()
    return derive(
        short,
        ts=decode_exprs["ts"],
        time=f"coalesce(_time, {_format_time_expr(decode_exprs['ts'], 'int(shiftright(_stamp, 5) & 7)')})",
        **{
            name: f"IF(_names IS NULL, {decode_exprs[name]}, _names.{name})"
            for name in _IDENTIFIER_COLUMNS
        },
    )


def get_raw_codec(spark: SparkSession) -> RowCodec:
    """Return the raw row codec. Each run chunk is co-located, so it compresses at any scale."""
    chunk_expr = floor_to("ts", settings.chunk_ms(spark))
    return RowCodec(
        columns=ENCODED_RAW_COLUMNS,
        unit=("run_uuid", chunk_expr, "IF(ts IS NULL, struct(time, value), NULL)"),
        shorten=lambda raw: encode_raw(derive_once(raw, ts=epoch_ms("time"))),
        restore=restore_raw,
    )


def _encode_stamp_expr(suffix_length: str, robot_index: str, field_index: str) -> str:
    """Pack ``ts`` with one extra byte: time suffix length (after the seconds), robot and field."""
    return f"ts * 256 + {suffix_length} * 32 + {robot_index} * 8 + {field_index}"


def _decode_stamp_exprs() -> dict[str, str]:
    sensor_types = ("encoder" if field in AXES else "load_cell" for field in FIELDS)
    return {
        "ts": "shiftright(_stamp, 8)",
        "robot_id": f"bigint(get({_array_literal(ROBOTS)}, int(shiftright(_stamp, 3) & 3) - 1))",
        "field": f"get({_array_literal(FIELDS)}, int(_stamp & 7) - 1)",
        "sensor_type": f"get({_array_literal(sensor_types)}, int(_stamp & 7) - 1)",
    }


def _with_stamp(df: DataFrame, stamp_expr: str) -> DataFrame:
    # Rows compress best when the two columns that vary from row to row are adjacent.
    return df.selectExpr("* EXCEPT (value)", "value", f"{stamp_expr} AS _stamp")


def _format_time_expr(ts: str, suffix_length: str) -> str:
    return f"concat(substring({iso_time(ts)}, 1, {_ISO_SECONDS_LENGTH - 1} + {suffix_length}), 'Z')"


def _array_position_expr(value: str, elements: Iterable[str | int]) -> str:
    return f"array_position({_array_literal(elements)}, {value})"


def _array_literal(elements: Iterable[str | int]) -> str:
    return f"array({', '.join(map(repr, elements))})"
