"""Readings are losslessly encoded before shuffles and partitioned into lanes that fit in memory."""

from collections import Counter
from itertools import product

import pytest

from formtrace import settings
from formtrace.catalog import QUERIES
from formtrace.functions import derive, epoch_ms
from formtrace.operators import shorthand
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import clean_readings, read_valid_readings
from formtrace.plans import stages
from formtrace.plans.feature_store import FEATURE_TABLE
from formtrace.plans.refresh import Refresh
from formtrace.schema import FIELDS, SENSOR_READINGS
from formtrace.sources import tables
from formtrace.sources.layouts import by_run
from tests.conftest import configured
from tests.odd_data import make_reading, write_folder
from tests.test_plans import get_final_plan

DECODED_COLUMNS = {"time", "ts", "robot_id", "field", "sensor_type"}
# Synthetic test data: typical, edge-case and deliberately malformed timestamps and names.
TIMES = [
    *(
        f"2025-03-04T10:00:07{suffix}"
        for suffix in ("Z", ".Z", ".0Z", ".25Z", ".250Z", ".2501Z")
    ),
    *(
        f"2025-03-04T10:00:07{suffix}"
        for suffix in ("", ".25z", ".25Z ", "+00:00", ".25-01:00")
    ),
    *("0000-01-01T00:00:00Z", "1582-10-10T00:00:00.5Z", "1969-12-31T23:59:59.999Z"),
    *(
        "9999-12-31T23:59:59.999Z",
        "9999-12-31T23:59:59-18:00",
        "2025-02-30T00:00:00Z",
        "",
        None,
    ),
]
EDGE_CASE_ROWS = [
    (time, value, field, robot, 2**63 - 1, sensor)
    for time, value, field, robot, sensor in product(
        TIMES,
        (None, float("nan")),
        ("fz", "z", " Z", None),
        (2, 3),
        ("encoder", "load_cell", None),
    )
]


def count_row_occurrences(rows) -> Counter:
    return Counter(str(tuple(row)) for row in rows)


def shuffled_with_values(plan) -> set[str]:
    """Return the columns of all repartition nodes in the plan that include the `value` column."""
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    names = (
        set(plan.schema().names())
        if plan.nodeName() == "RepartitionByExpression"
        else set()
    )
    return (names if "value" in names else set()).union(
        *map(shuffled_with_values, children)
    )


def is_encoded(columns: set[str]) -> bool:
    return "value" in columns and not columns & DECODED_COLUMNS


@pytest.fixture(scope="module")
def one_run(tmp_path_factory) -> str:
    rows = [make_reading(1, 1, field, ms, 1.0) for field in FIELDS for ms in (10, 20)]
    return write_folder(tmp_path_factory.mktemp("one_run"), sensor_readings=rows)


@pytest.fixture
def shuffled(monkeypatch) -> dict[str, set[str]]:
    """Record the columns shuffled alongside `value` for each table written during the test."""
    columns_by_table = {}
    original_write = tables._write

    def spy_write(df, folder, metadata, mode):
        shuffled_columns = shuffled_with_values(
            df._jdf.queryExecution().optimizedPlan()
        )
        columns_by_table.setdefault(folder.name, set()).update(shuffled_columns)
        original_write(df, folder, metadata, mode)

    monkeypatch.setattr(tables, "_write", spy_write)
    return columns_by_table


def test_lane_size_scales_with_task_memory_unless_configured(spark, monkeypatch):
    assert 2**29 < settings.heap_per_core(spark) <= 2**30
    for heap_mb, row_count in [
        (30, 100_000),
        (900, 300_000),
        (1800, 600_000),
        (9000, 1_000_000),
    ]:
        monkeypatch.setattr(settings, "heap_per_core", lambda _, mb=heap_mb: mb * 10**6)
        assert settings.lane_rows(spark) == row_count
    with configured(spark, {settings.LANE_ROWS: "7"}):
        assert settings.lane_rows(spark) == 7


def test_raw_encoding_round_trip_is_lossless(spark, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        make_reading(None, None, "x", 0, -0.0),
        make_reading(1, 1, "fx", 0, 1.5),
    ]
    raw_df = derive(spark.createDataFrame(rows, SENSOR_READINGS), ts=epoch_ms("time"))
    restored_df = shorthand.restore_raw(
        shorthand.encode_raw(raw_df).select(*shorthand.ENCODED_RAW_COLUMNS)
    )
    assert count_row_occurrences(
        restored_df.select(*raw_df.columns).collect()
    ) == count_row_occurrences(raw_df.collect())


def test_raw_refresh_shuffles_encoded_rows(spark, one_run, shuffled):
    assert QUERIES["refresh_raw_readings"](spark, one_run).count() == 12
    assert is_encoded(shuffled[stages.RAW])


def test_repartition_by_lane_preserves_schema_and_rows(spark):
    timestamps = (-62_167_219_200_000, -1, 0, 253_402_300_799_999)
    rows = list(
        product(
            [-(2**63)], (1, 2), FIELDS, timestamps, (None, float("nan"), -0.0), [True]
        )
    )
    schema = "run_uuid LONG, robot_id LONG, field STRING, ts LONG, value DOUBLE, corrects BOOLEAN"
    readings_df = spark.createDataFrame(rows, schema)
    repartitioned_df = shorthand.repartition_readings_by_lane(readings_df).select(
        *readings_df.columns
    )
    assert repartitioned_df.dtypes == readings_df.dtypes
    assert count_row_occurrences(repartitioned_df.collect()) == count_row_occurrences(
        rows
    )


@pytest.mark.parametrize("build", [clean_readings, align_channels])
def test_all_branches_reuse_encoded_readings_shuffle(spark, as_if_huge, one_run, build):
    plan = get_final_plan(
        build(
            shorthand.repartition_readings_by_lane(read_valid_readings(spark, one_run))
        )
    )
    assert plan.count("FileScan") == 1


def test_cleaning_shuffles_encoded_rows(spark, one_run, shuffled):
    assert QUERIES["clean_readings"](spark, one_run).count() == 12
    assert is_encoded(shuffled[stages.CLEAN])


def test_wide_table_build_shuffles_encoded_rows(spark, one_run):
    wide_df = stages.get_stage(stages.WIDE).build(read_valid_readings(spark, one_run))
    assert is_encoded(
        shuffled_with_values(wide_df._jdf.queryExecution().optimizedPlan())
    )
    assert sorted(wide_df.select("ts", "fz_1", "x_2").collect()) == [
        (10, 1, None),
        (20, 1, None),
    ]


def test_resumed_stage_shuffles_encoded_rows(spark, one_run, root, shuffled):
    tables.Table(root, stages.CLEAN).overwrite(
        clean_readings(read_valid_readings(spark, one_run))
    )
    Refresh(spark, None, root.uri, resume=True).run_stages(
        stages.get_stage(stages.WIDE)
    )
    assert is_encoded(shuffled[stages.WIDE])


def test_feature_table_build_shuffles_encoded_rows(spark, one_run, shuffled):
    assert QUERIES["feature_table_by_run"](spark, one_run).count() == 2
    assert is_encoded(shuffled[FEATURE_TABLE])


def test_encoded_deduplication_drops_only_exact_raw_duplicates(spark, root):
    table = tables.Table(root, "seen", by_run(spark))
    for rows in (EDGE_CASE_ROWS[::3] * 2, EDGE_CASE_ROWS * 2):
        table.extend_unseen(
            spark.createDataFrame(rows, SENSOR_READINGS), shorthand.get_raw_codec(spark)
        )
    assert count_row_occurrences(table.read().collect()) == count_row_occurrences(
        EDGE_CASE_ROWS
    )
