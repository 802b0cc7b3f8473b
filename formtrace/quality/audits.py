"""Raw data audits for unexpected names, duplicates, missing values and id precision loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, finite, one_of, over, stack
from formtrace.operators.pivot import CHANNEL_NAME, CHANNEL_NUMBER
from formtrace.operators.readings import (
    IS_VALID,
    SENSOR_OF_FIELD,
    parse_readings,
    normalise_names,
)
from formtrace.schema import (
    CHANNEL_PARTS,
    CHANNELS,
    FIELDS,
    READING_KEY,
    ROBOTS,
    RUN_KEY,
)
from formtrace.sources.lanes import LANE_COLUMN, repartition_by_lane

_MAX_RUN_ID = 2**63 - 1


def with_channel_limits(readings: DataFrame, sensor_channels: DataFrame) -> DataFrame:
    """Add ``channel``, its ``unit`` and its limits. A null limit means unbounded."""
    # One row per expected channel, so at most twelve rows are broadcast.
    limits = sensor_channels.filter(one_of("channel", CHANNELS)).selectExpr(
        "channel",
        "unit",
        "nanvl(min_value, NULL) AS min_value",
        "nanvl(max_value, NULL) AS max_value",
    )
    return derive(readings, channel=CHANNEL_NAME).join(
        F.broadcast(limits), "channel", "left"
    )


def repeated_readings(raw: DataFrame) -> DataFrame:
    """Find duplicate readings and classify them as exact, equivalent or conflicting."""
    keys = [*READING_KEY, LANE_COLUMN]
    variant_counts = aggregate(
        repartition_by_lane(parse_readings(raw).filter(IS_VALID)),
        [*keys, "value", "time", "raw_field", "raw_sensor_type"],
        copies="count(*)",
    )
    value_counts = aggregate(
        derive(variant_counts, arrivals=f"sum(copies) {over(keys)}").filter(
            "arrivals > 1"
        ),
        [*keys, f"IF({finite('value')}, value, NULL) AS usable"],
        copies="sum(copies)",
        variants="count(*)",
    )
    duplicates = aggregate(
        value_counts,
        keys,
        row_count="sum(copies)",
        raw_variants="sum(variants)",
        finite_values="count(usable)",
        min_value="min(usable)",
        max_value="max(usable)",
    )
    return derive(
        duplicates.drop(LANE_COLUMN),
        kind="""CASE WHEN raw_variants = 1 THEN 'exact'
                     WHEN finite_values > 1 THEN 'conflict' ELSE 'equivalent' END""",
    )


def compute_run_quality(raw: DataFrame, sensor_channels: DataFrame) -> DataFrame:
    """Count the invalid, null, non-finite, out-of-range and duplicate raw rows per run."""
    df = with_channel_limits(
        parse_readings(raw.filter("run_uuid IS NOT NULL")), sensor_channels
    )
    # A bitmask counts distinct channels without a shuffle by channel; 0 marks an invalid row.
    df = derive(df, bit=f"IF({IS_VALID}, shiftleft(1, {CHANNEL_NUMBER}), 0)")
    checks = {
        "null_values": "value IS NULL",
        "nan_values": "isnan(value)",
        "infinite_values": "abs(value) = double('Infinity')",
        "out_of_range": f"{finite('value')} AND (value < min_value OR value > max_value)",
    }
    timestamp_stats = aggregate(
        df,
        ["run_uuid", "ts"],
        row_count="count(*)",
        valid_rows="count_if(bit > 0)",
        reported="bit_or(bit)",
        observed=f"bit_or(IF({finite('value')}, bit, 0))",
        **{
            name: f"count_if(bit > 0 AND {condition})"
            for name, condition in checks.items()
        },
    )
    return aggregate(
        timestamp_stats,
        RUN_KEY,
        row_count="sum(row_count)",
        invalid_rows="sum(row_count - valid_rows)",
        **{name: f"sum({name})" for name in checks},
        surplus_rows="sum(valid_rows - bit_count(reported))",
        channels_observed="bigint(bit_count(bit_or(observed)))",
    )


def build_channel_inventory(raw: DataFrame) -> DataFrame:
    """List each distinct robot, field and sensor type combination and whether it is expected."""
    inventory = aggregate(
        normalise_names(raw),
        ["robot_id", "field", "sensor_type"],
        channel=CHANNEL_NAME,
        row_count="count(*)",
        run_count="count(DISTINCT run_uuid)",
    )
    is_known = f"{one_of('robot_id', ROBOTS)} AND {one_of('field', FIELDS)}"
    return derive(
        inventory, expected=f"({is_known} AND sensor_type = {SENSOR_OF_FIELD}) IS TRUE"
    )


def find_silent_channels(readings: DataFrame) -> DataFrame:
    """Find channels with no rows (``absent``) or no finite values (``blank``) in a run."""
    # Nulling the timestamp of finite readings deduplicates them to one row per run and channel.
    deduplicated_df = readings.selectExpr(
        "run_uuid",
        f"{CHANNEL_NUMBER} AS number",
        f"IF({finite('value')}, NULL, ts) AS blank_at",
    ).distinct()
    run_stats = aggregate(
        deduplicated_df,
        RUN_KEY,
        observed="bit_or(IF(blank_at IS NULL, shiftleft(1, number), 0))",
        **{name: f"count_if(number = {index})" for index, name in enumerate(CHANNELS)},
    )
    channel_exprs = (
        {
            "robot_id": f"{robot}L",
            "field": f"'{field}'",
            "blank_rows": f"IF(getbit(observed, {index}) = 0, {name}, NULL)",
        }
        for index, (name, (field, robot)) in enumerate(CHANNEL_PARTS.items())
    )
    silent_channels = stack(run_stats, RUN_KEY, channel_exprs).filter(
        "blank_rows IS NOT NULL"
    )
    return derive(silent_channels, status="IF(blank_rows = 0, 'absent', 'blank')")


def audit_run_id_precision(raw: DataFrame) -> DataFrame:
    """Report each run id's value after a cast to double and how many ids collide on that value."""
    run_ids = aggregate(
        raw.filter("run_uuid IS NOT NULL"), RUN_KEY, row_count="count(*)"
    )
    run_ids = derive(
        run_ids,
        rounded_id=f"coalesce(try_cast(double(run_uuid) AS BIGINT), {_MAX_RUN_ID})",
    )
    # At most 1025 integers round to the same double, which bounds the window partition size.
    return run_ids.selectExpr(
        "run_uuid",
        "rounded_id",
        "rounded_id != run_uuid AS changed",
        f"count(*) {over(['rounded_id'])} AS runs_merged",
        "row_count",
    )
