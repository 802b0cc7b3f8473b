"""Jobs shuffle their rows once, keep task sizes bounded and minimise disk usage."""

import re
import time
from pathlib import Path

import pytest

from formtrace import settings
from formtrace.catalog import QUERIES
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import clean_readings, read_valid_readings, sort_out
from formtrace.plans import stages
from formtrace.plans.feature_store import FEATURE_TABLE
from formtrace.plans.history import HISTORY_TABLE, ReadingHistory
from formtrace.plans.refresh import Refresh
from formtrace.schema import FIELDS, LATE_READINGS
from formtrace.sources import tables
from formtrace.sources.inputs import input_path, read_input
from formtrace.sources.lanes import (
    LANE_COLUMN,
    LanePartitioner,
    repartition_by_lane,
    get_lane_count,
)
from formtrace.sources.layouts import Layout, by_run
from formtrace.sources.parquet import writing
from formtrace.sources.scratch import CHECKPOINT_DIR
from formtrace.sources.tables import Table
from formtrace.streaming.features import MotionFeatures
from tests.conftest import configured
from tests.odd_data import ms_to_datetime, make_reading, write_folder
from tests.test_plans import get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_extra_shuffles(plan: str) -> list[str]:
    """Return the reading- or timestamp-level shuffles, excluding the repartition by lane."""
    return re.findall(
        r"Exchange hashpartitioning\(.*(?:\bts#|\btime#|run_bucket#).*", plan
    )


@pytest.fixture(scope="module")
def two_runs(tmp_path_factory) -> str:
    rows = [
        make_reading(run, 1, f, run * ms, 1.0)
        for run in (1, 2)
        for f in FIELDS
        for ms in (10, 20)
    ]
    return write_folder(tmp_path_factory.mktemp("two_runs"), sensor_readings=rows)


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the physical plan of every write, keyed by table name."""
    plans, original_write = {}, tables._write

    def recording_write(df, folder, note, mode):
        plans[folder.name] = plans.get(folder.name, "") + get_executed_plan(df)
        original_write(df, folder, note, mode)

    monkeypatch.setattr(tables, "_write", recording_write)
    with configured(spark, NO_BROADCAST):
        yield plans


def test_each_refresh_stage_shuffles_once(spark, two_runs, root, written):
    Refresh(spark, input_path(two_runs, "sensor_readings"), root.uri).run()
    for name in (stages.RAW, stages.CLEAN, stages.WIDE, stages.FEATURES):
        assert not find_extra_shuffles(written[name])


@pytest.mark.parametrize("build", [clean_readings, align_channels])
def test_lane_partitioned_steps_share_one_scan_and_one_shuffle(
    spark, as_if_huge, two_runs, build
):
    plan = get_final_plan(
        build(repartition_by_lane(read_valid_readings(spark, two_runs)))
    )
    assert plan.count("FileScan") == 1
    assert not find_extra_shuffles(plan)


def test_lanes_scale_with_input_size_and_split_long_runs(spark):
    with configured(spark, {settings.LANE_ROWS: "500", settings.CHUNK_MILLIS: "10"}):
        short_df, long_df = (
            repartition_by_lane(spark.range(n).selectExpr("1L AS run_uuid", "id AS ts"))
            for n in (8000, 24000)
        )
    assert get_lane_count(long_df) == 3 * get_lane_count(short_df)
    sizes = (
        long_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert sizes.sum() == 24000 and sizes.max() < 3000


def test_sorted_timestamps_compress_to_under_one_byte_each(spark, root):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "1741000000000 + id * 37 + id % 5 AS ts"
    )
    files = Path(Table(root, "times").overwrite(df).folder.uri).glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 50_000


def test_write_cleans_up_shuffle_files(spark, root):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 60
    Table(root, "runs", by_run(spark)).overwrite(spark.range(100).toDF("run_uuid"))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_write_context_respects_and_restores_session_config(spark):
    user_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    with configured(spark, {user_key: "3m"}):
        original_conf = spark.conf.getAll
        with writing(spark):
            with writing(spark):
                assert spark.conf.get(user_key) == "3m"
            assert spark.conf.get(unset_key, None)
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("heap_mb", "split"), [(10, "1m"), (400, "8m"), (4000, "16m")])
def test_split_size_is_capped_by_heap_during_write(spark, monkeypatch, heap_mb, split):
    monkeypatch.setattr(settings, "heap_per_core", lambda _: heap_mb << 20)
    key = "spark.sql.files.maxPartitionBytes"
    with configured(spark, {key: "1g"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError, match="disk full"), writing(spark):
            assert spark.conf.get(key) == split
            raise OSError("disk full")
        assert spark.conf.getAll == original_conf


def test_copy_limits_sort_size_per_task(spark, root, monkeypatch):
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "1L AS run_uuid", "id AS ts", "rand(1) AS x"
    )
    source = Table(root, "source", by_run(spark, "ts"))
    target = Table(root, "copy")
    source.rebuild(df, arranged=by_run(spark, "ts"))
    monkeypatch.setattr(settings, "heap_per_core", lambda _: 50 << 20)
    single_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    with configured(spark, single_split_conf):
        tables.commit([target.copying(source)])
    # All rows are in one table partition, so each file is the sorted output of one task.
    assert (
        max(file.stat().st_size for file in Path(target.folder.uri).rglob("*.parquet"))
        < 1 << 20
    )
    assert (
        target.read().count() == 400_000
        and target.read().exceptAll(source.read()).isEmpty()
    )


def make_late_reading(spark, value: float, arrival: int = 1):
    row = (arrival, ms_to_datetime(arrival), *make_reading(1, 1, "x", 10, value))
    return spark.createDataFrame([row], LATE_READINGS)


def test_append_deduplicates_without_extra_shuffle(spark, root, written):
    def make_df(rows):
        return spark.createDataFrame(rows, "run_uuid BIGINT, value DOUBLE")

    existing_rows = [(1, None), (1, float("nan")), (None, 0.0)]
    new_rows = [(1, 2.0), (None, None)]
    table = Table(root, "seen", by_run(spark)).overwrite(make_df(existing_rows))
    version = table.version()
    written.clear()
    with configured(spark, {settings.LANE_ROWS: "2"}):
        assert not table.extend_unseen(make_df([])) and table.version() == version
        table.extend_unseen(
            make_df([*existing_rows, (None, -0.0), *new_rows, *new_rows])
        )
    actual = map(tuple, table.read().collect())
    assert sorted(map(str, actual)) == sorted(map(str, existing_rows + new_rows))
    assert not find_extra_shuffles(written["seen"])


def test_resumed_stage_shuffles_stored_source_once(spark, two_runs, root, written):
    Table(root, stages.CLEAN).overwrite(read_valid_readings(spark, two_runs))
    job = Refresh(spark, None, root.uri, resume=True)
    wide_stage = stages.get_stage(stages.WIDE)
    assert [job.run_stages(wide_stage)[stages.WIDE] for _ in range(2)] == [False, True]
    assert not find_extra_shuffles(written[stages.WIDE])


def test_only_large_partitions_are_split_across_lanes(spark):
    layout = Layout(1, time="ts", period_ms=10)
    df = spark.range(2000).selectExpr("id AS run_uuid", "IF(id < 1000, 0, id) AS ts")
    partitioned_df = layout.place(df)
    with configured(spark, {settings.LANE_ROWS: "200"}):
        assignments = (
            LanePartitioner(partitioned_df, layout)
            .deal(partitioned_df, ["run_uuid"])
            .toPandas()
        )
    lane_counts = assignments.groupby("period_id")[LANE_COLUMN].nunique()
    assert (
        len(assignments) == 2000
        and assignments[LANE_COLUMN].value_counts().max() <= 300
    )
    assert lane_counts[0] == 5 and set(lane_counts.drop(0)) == {1}


def test_clean_table_write_reuses_lane_partitioning(spark, two_runs, written):
    QUERIES["clean_readings"](spark, two_runs)
    assert not find_extra_shuffles(written[stages.CLEAN])


def test_history_write_does_not_shuffle_by_run_bucket(spark, two_runs, root, written):
    raw_df = read_input(spark, two_runs, "sensor_readings")
    assert (
        ReadingHistory(root)
        .write(raw_df, make_late_reading(spark, 5.0))
        .table.read()
        .count()
        == 25
    )
    assert "hashpartitioning(run_bucket" not in written[HISTORY_TABLE]


def test_adding_and_joining_feature_has_no_extra_shuffle(spark, two_runs, written):
    extended_df = QUERIES["add_feature_to_published"](spark, two_runs)
    assert not find_extra_shuffles(
        written[f"{FEATURE_TABLE}_jerk"] + get_executed_plan(extended_df)
    )


def test_gap_filling_and_differentiation_shuffle_once_each(spark, two_runs, written):
    QUERIES["motion_features"](spark, two_runs)
    assert not find_extra_shuffles(written[stages.WIDE])
    assert not find_extra_shuffles(written[stages.FEATURES])


def test_streaming_feature_write_reuses_lane_partitioning(spark, two_runs, written):
    assert QUERIES["stream_motion_features"](spark, two_runs).count() == 4
    assert "hashpartitioning(period_id" not in written[MotionFeatures.name]


def test_feature_table_is_built_from_readings_in_one_shuffle(spark, two_runs, written):
    QUERIES["feature_table_by_run"](spark, two_runs)
    assert not find_extra_shuffles(written[FEATURE_TABLE])


def test_duplicate_detection_has_no_extra_shuffle(spark, two_runs):
    assert not find_extra_shuffles(
        get_executed_plan(QUERIES["repeated_readings"](spark, two_runs))
    )


def test_landing_rows_are_not_aggregated_before_shuffle(spark, two_runs):
    plan = get_executed_plan(sort_out(read_input(spark, two_runs, "sensor_readings")))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]


def test_csv_export_leaves_no_intermediate_parquet_files(spark, two_runs):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    assert QUERIES["export_features_csv"](spark, two_runs).count() == 4
    assert not set(checkpoint_dir.rglob("*.parquet")) - files_before


def test_fill_policy_comparison_has_no_extra_shuffle(spark, as_if_huge, two_runs):
    assert not find_extra_shuffles(
        get_executed_plan(QUERIES["distance_by_fill_policy"](spark, two_runs))
    )


def test_stuck_load_cell_detection_has_no_extra_shuffle(spark, two_runs):
    assert not find_extra_shuffles(
        get_executed_plan(QUERIES["stuck_load_cells"](spark, two_runs))
    )


def test_cleaning_and_alignment_shuffle_once_each(spark, two_runs, written):
    QUERIES["aligned_channels"](spark, two_runs)
    assert not find_extra_shuffles(written[stages.CLEAN])
    assert not find_extra_shuffles(written[stages.WIDE])


def test_pivot_of_discovered_channels_has_no_extra_shuffle(spark, two_runs, written):
    QUERIES["pivot_discovered_channels"](spark, two_runs)
    assert not find_extra_shuffles(written["load_cell_pivot_discovered"])
