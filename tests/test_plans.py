"""Tests for physical plan scalability: scans, shuffles, predicate pushdown and skew."""

import re

import pytest
from pyspark.sql import DataFrame

from formtrace.catalog import QUERIES
from formtrace.operators.joins import lookup_join
from formtrace.operators.motion import total_distance
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import clean_readings, read_valid_readings
from formtrace.operators.runs import run_summary
from formtrace.plans.access import serve_lookup_requests
from formtrace.plans.refresh import Refresh
from formtrace.plans.stages import LANDING, RAW, all_stages
from formtrace.schema import RUN_KEY
from formtrace.sources import tables
from formtrace.sources.inputs import input_path
from formtrace.sources.layouts import by_run
from formtrace.sources.parquet import parquet_writer
from formtrace.sources.tables import Table
from tests.conftest import configured


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "build",
    [clean_readings, align_channels, lambda df: total_distance(align_channels(df))],
)
def test_chunked_steps_share_one_scan_and_one_shuffle(
    spark, as_if_huge, odd_dir, build
):
    plan = get_final_plan(build(read_valid_readings(spark, odd_dir)))
    assert plan.count("FileScan") == 1
    row_shuffles = re.findall(r"- Exchange hashpartitioning\(run_uuid.*pmod", plan)
    chunk_summary_shuffles = re.findall(
        r"- Exchange hashpartitioning\(run_uuid.*chunk", plan
    )
    assert len(row_shuffles) == len(chunk_summary_shuffles) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "despike_rolling_median",
        "mechanical_work",
        "motion_and_dwell_segments",
        "overload_episodes",
        "own_clock_kinematics",
        "sampling_intervals",
        "sensor_dropouts",
        "unpivot_totals",
    ],
)
def test_query_scans_readings_once(spark, odd_dir, name):
    assert get_final_plan(QUERIES[name](spark, odd_dir)).count("FileScan") == 1


def test_run_summary_scans_readings_once(spark, odd_dir):
    assert (
        get_final_plan(run_summary(read_valid_readings(spark, odd_dir))).count(
            "FileScan"
        )
        == 1
    )


def test_refresh_scans_landing_files_and_raw_table_once(
    spark, odd_dir, root, monkeypatch
):
    written_dfs = []

    def recording_writer(df: DataFrame):
        written_dfs.append(df)
        return parquet_writer(df)

    monkeypatch.setattr(tables, "parquet_writer", recording_writer)
    job = Refresh(spark, input_path(odd_dir, "sensor_readings"), root.uri)
    for source in (LANDING, RAW):
        job.run_stages(*(stage for stage in all_stages() if stage.source == source))
    for source_path in ("/sensor_readings.parquet", f"/{RAW}/"):
        (downstream_df,) = (
            df for df in written_dfs if source_path in " ".join(df.inputFiles())
        )
        plan = get_final_plan(downstream_df)
        assert plan.count("FileScan") == plan.count("try_cast(time") == 1


def test_run_filter_is_pushed_down_to_scan(spark, odd_dir):
    filtered_df = align_channels(read_valid_readings(spark, odd_dir)).where(
        "run_uuid = 20"
    )
    scans = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves()
    for i in range(scans.size()):
        assert "EqualTo(run_uuid,20)" in scans.apply(i).metadata().apply(
            "PushedFilters"
        )


def test_single_long_run_is_distributed_across_tasks(spark, as_if_huge):
    run_df = spark.range(9000).selectExpr(
        "1L AS run_uuid",
        "1L AS robot_id",
        "'x' AS field",
        "id * 50 AS ts",
        "1D AS value",
    )
    assert largest_task_share(align_channels(run_df, channels=["x_1"])) < 0.45


def test_non_broadcast_lookup_join_distributes_skewed_key(spark, as_if_huge):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id < 8000, NULL, id) AS run_uuid"
    )
    lookup_df = spark.range(8500).selectExpr("nullif(id, 0) AS run_uuid", "id AS fact")
    joined_df = lookup_join(skewed_df, lookup_df, RUN_KEY)
    assert largest_task_share(joined_df) < 0.45
    assert sorted((row.id, row.fact) for row in joined_df.collect()) == [
        (i, i if i >= 8000 else 0) for i in range(8500)
    ]


def test_lookup_join_distributes_duplicate_rows(spark, as_if_huge):
    duplicates_df = spark.range(0, 9000, 1, 30).selectExpr("1L AS run_uuid")
    joined_df = lookup_join(duplicates_df, spark.range(5).toDF("run_uuid"), RUN_KEY)
    assert largest_task_share(joined_df) < 0.6


def test_hot_key_lookup_requests_are_distributed_across_tasks(spark, as_if_huge, root):
    df = spark.range(6000).selectExpr("id DIV 20 AS run_uuid", "id % 20 AS ts")
    requests_df = spark.range(6000).selectExpr(
        "id AS request_id",
        "IF(id % 3 = 0, 7, id DIV 20) AS run_uuid",
        *(f"timestamp(NULL) AS {bound}" for bound in ("from_time", "to_time")),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = serve_lookup_requests(
            Table(root, "wide", by_run(spark)).overwrite(df), requests_df
        )
        sizes = (
            result_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
    assert sizes.sum() == 6000 * 20
    assert sizes.max() <= 3 * sizes.median()


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_final_plan(QUERIES["top_force_peaks"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
