"""Tests for schema validation, timestamp parsing and scratch directories."""

import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formtrace.functions import epoch_ms
from formtrace.schema import SENSOR_READINGS
from formtrace.sources.inputs import (
    SchemaError,
    enforce_schema,
    fingerprint,
    read_with_schema_check,
    read_landing_files,
    schema_errors,
)
from formtrace.sources.scratch import CHECKPOINT_DIR, scratch_folder, scratch_scope
from tests.odd_data import EPOCH, make_reading, write_table

ROW = make_reading(8910095844186657261, 1, "x", 0, 1.5)


def test_enforce_schema_lowercases_names_and_drops_extra_columns(spark):
    df = spark.createDataFrame(
        [(0, *ROW)], ["Extra", *map(str.upper, SENSOR_READINGS.names)]
    )
    conformed_df = enforce_schema(df, SENSOR_READINGS)
    assert conformed_df.columns == SENSOR_READINGS.names
    assert conformed_df.collect() == [ROW]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["* EXCEPT (value)"], "column value is missing"),
        (
            ["* EXCEPT (run_uuid)", "double(run_uuid) AS run_uuid"],
            "run_uuid is double, not bigint",
        ),
        (["*", "field AS FIELD"], "several columns are named field"),
    ],
)
def test_enforce_schema_rejects_incompatible_schema(spark, columns, message):
    df = spark.createDataFrame([ROW], SENSOR_READINGS).selectExpr(*columns)
    with pytest.raises(SchemaError, match=message):
        enforce_schema(df, SENSOR_READINGS)


def count_landing_rows(spark, landing_dir) -> int:
    with schema_errors():
        return read_landing_files(spark, str(landing_dir), SENSOR_READINGS).count()


def test_detects_type_mismatch_in_single_file(spark, tmp_path):
    write_table(tmp_path / "a.parquet", "sensor_readings", [ROW])
    int32_table = pq.read_table(tmp_path / "a.parquet").set_column(
        3, "robot_id", pa.array([1], "int32")
    )
    pq.write_table(int32_table, tmp_path / "b.parquet")
    with pytest.raises(SchemaError, match="incompatible data types"):
        count_landing_rows(spark, tmp_path)


def test_detects_missing_column_in_single_file(spark, tmp_path):
    write_table(tmp_path / "a.parquet", "sensor_readings", [ROW])
    write_table(
        tmp_path / "b +1.parquet", "sensor_readings", [make_reading(1, 1, "x", 0, None)]
    )
    count_landing_rows(spark, tmp_path)

    pq.write_table(
        pq.read_table(tmp_path / "a.parquet").drop("value"), tmp_path / "c.parquet"
    )
    assert read_with_schema_check(spark, str(tmp_path), SENSOR_READINGS).count() == 3
    with pytest.raises(SchemaError, match=r"c\.parquet: column value is missing"):
        count_landing_rows(spark, tmp_path)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    write_table(tmp_path / "a.parquet", "sensor_readings", [ROW])
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    write_table(tmp_path / "a.parquet", "sensor_readings", [ROW, ROW])
    assert fingerprint(spark, str(tmp_path)) != before


def test_parses_timestamp_formats(spark, as_if_huge):
    expected = {
        "1970-01-01T00:00:07Z": 7000,
        "1970-01-01T00:00:00.01Z": 10,
        "1970-01-01T00:00:00.017Z": 17,
        "1970-01-01T00:00:00.0179999999Z": 17,
        "1969-12-31T23:59:59.9995Z": -1,
        "1970-01-01T05:30:00+05:30": 0,
        "1969-12-31T16:00:00.5-08:00": 500,
        "1970-02-29T00:00:00Z": None,
        "1970-01-01T00:00:00": None,
        "1970-01-01T00:00:00Z\n": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], ["time"])
    assert dict(df.selectExpr("time", epoch_ms("time")).collect()) == expected


def strictly_parsed(text: str) -> int | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)
    except ValueError:
        return None


def test_mutated_timestamps_match_strict_parser(spark):
    def generate_mutations(text: str) -> set[str]:
        """Corrupt the text with every single-character insertion, substitution and deletion."""
        return {
            text[:pos] + replacement + text[pos + num_deleted :]
            for pos in range(len(text) + 1)
            for replacement in ["", *"09 \t+-:.TZNé"]
            for num_deleted in (0, 1)
        }

    texts = [
        *{
            second
            for first in generate_mutations("2024-02-28T10:11:12.5Z")
            for second in generate_mutations(first)
        }
    ]
    parsed_df = spark.createDataFrame(pa.table({"time": texts})).selectExpr(
        epoch_ms("time")
    )
    assert parsed_df.toArrow()[0].to_pylist() == list(map(strictly_parsed, texts))


def test_scratch_folders_are_deleted_on_scope_exit(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope(spark):
        scoped_dir = scratch_folder(spark)
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.uri.startswith(spark.conf.get(CHECKPOINT_DIR, ""))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
