"""Overwrite the raw table and both rejected-row tables in one pass over the landing data.

A Spark job writes to a single directory, so rejected rows are written to the raw table's
null-period partition and moved out before the table is marked complete.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from formtrace.functions import derive
from formtrace.operators.readings import (
    HAS_ROBOT_KEY,
    refused_rows,
    get_missing_key_rows,
)
from formtrace.plans.stages import QUARANTINE, UNKEYED
from formtrace.schema import SENSOR_READINGS
from formtrace.session import run_concurrently
from formtrace.sources.files import Location, ManagedFolder
from formtrace.sources.tables import Table

# Spark's directory name for a null partition value.
_NULL_PERIOD_PARTITION = "period_id=__HIVE_DEFAULT_PARTITION__"


def reload_raw(raw_table: Table, flagged_df: DataFrame, origin: str) -> None:
    """Write the output of ``readings.sort_out``. The old raw data stays readable on failure."""
    change = raw_table.replacing(flagged_df.select(*SENSOR_READINGS.names), origin)
    layout = replace(change.note.layout, time="ts")
    partition_exprs = {
        name: f"IF(is_refused, NULL, {sql})" for name, sql in layout.columns.items()
    }
    output_df = derive(flagged_df, **partition_exprs).select(
        *SENSOR_READINGS.names, *partition_exprs
    )
    move_rejected = partial(
        _move_rejected_rows, raw_table.root, f"{raw_table.name} {change.note.version}"
    )
    raw_table.replace_by(replace(change, rows=output_df, finish=move_rejected))


def _move_rejected_rows(root: Location, origin: str, written: Location) -> None:
    staging_dir = ManagedFolder(root / "_staging", "refused")
    try:
        if (written / _NULL_PERIOD_PARTITION).exists():
            (written / _NULL_PERIOD_PARTITION).rename(staging_dir / "rows")
        reader = root.spark.read.schema(SENSOR_READINGS).option(
            "recursiveFileLookup", True
        )
        rejected_df = reader.parquet(staging_dir.uri)
        tables = {
            UNKEYED: get_missing_key_rows(rejected_df),
            QUARANTINE: refused_rows(rejected_df.filter(HAS_ROBOT_KEY)),
        }
        run_concurrently(
            root.spark,
            [
                partial(Table(root, name).overwrite, df, origin)
                for name, df in tables.items()
            ],
        )
    finally:
        staging_dir.remove()
