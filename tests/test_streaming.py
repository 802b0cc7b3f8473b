"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formtrace import settings
from formtrace.definitions import list_definitions
from formtrace.learning import scrap
from formtrace.operators.readings import read_valid_readings
from formtrace.schema import AXES, FORCES
from formtrace.sources.inputs import input_path, read_input
from formtrace.streaming import features, monitors
from tests import odd_data
from tests.compare import assert_same_rows, run_reference_query
from tests.conftest import configured
from tests.odd_data import make_reading, write_folder, write_table

STREAMS = [name for name in list_definitions() if name.startswith("stream_")]


def run_stream_with_crash(job, landing_dir: Path, table_name: str):
    """Stream most rows in random order, crash just before the late rows commit, then restart."""
    rows = getattr(odd_data, table_name)()
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    late_row_count = len(rows) // 12
    write_table(landing_dir / "most.parquet", table_name, rows[late_row_count:])
    job.catch_up(str(landing_dir))
    write_table(
        landing_dir / "stragglers.parquet", table_name, rows[: late_row_count + 20]
    )
    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(str(landing_dir))
    job.apply = original_apply
    return job.catch_up(str(landing_dir))


def test_late_reading_merges_two_sessions(root, tmp_path):
    job = monitors.ActivitySessions(root)
    landing_dir = tmp_path / "landing"
    for batch_id, (timestamps, expected) in enumerate(
        [([0, 30_000], [1, 1]), ([15_000], [3])]
    ):
        rows = [make_reading(1, 1, "x", ms, None) for ms in timestamps]
        write_table(landing_dir / f"{batch_id}.parquet", "sensor_readings", rows)
        assert [
            row.ticks for row in job.catch_up(str(landing_dir)).collect()
        ] == expected


def test_motion_features_rewrite_only_affected_partitions(spark, root, tmp_path):
    def make_positions(seconds, axes) -> list[tuple]:
        return [
            make_reading(1, 1, axis, 1000 * s, float(s * s))
            for s in seconds
            for axis in axes
        ]

    landing_dir = tmp_path / "landing"
    ingested_rows = []
    files_by_batch = []
    with configured(
        spark, {settings.CHUNK_MILLIS: "1000", settings.STREAM_PERIOD_MILLIS: "10000"}
    ):
        job = features.MotionFeatures(root)
        # The first z readings fill z for the whole run. The last batch affects only nearby rows.
        for seconds, axes in [(range(0, 50, 2), "xy"), ([18, 24], "z"), ([21], AXES)]:
            rows = make_positions(seconds, axes)
            write_table(
                landing_dir / f"{len(files_by_batch)}.parquet", "sensor_readings", rows
            )
            ingested_rows += rows
            snapshot_dir = write_folder(
                tmp_path / f"after_{len(files_by_batch)}", sensor_readings=ingested_rows
            )
            result_df = job.catch_up(str(landing_dir))
            assert_same_rows(
                result_df, run_reference_query(snapshot_dir, "stream_motion_features")
            )
            files_by_batch.append(set(result_df.inputFiles()))
    rewritten_partitions = {
        Path(file).parents[1].name for file in files_by_batch[2] - files_by_batch[1]
    }
    assert rewritten_partitions <= {"period_id=1", "period_id=2"}


def test_stream_rejects_changed_chunk_length(spark, root, odd_dir):
    batch_df = read_input(spark, odd_dir, "sensor_readings")
    monitors.ForceWindows(root).apply(batch_df, 0)
    changed_conf = {settings.CHUNK_MILLIS: "5"}
    with configured(spark, changed_conf), pytest.raises(ValueError, match="began with"):
        monitors.ForceWindows(root).apply(batch_df, 1)


def test_scrap_warnings_are_independent_of_batching(spark, odd_dir, root, tmp_path):
    register_df = read_input(spark, odd_dir, "forming_runs")
    model_dir = root / "model"
    scrap.train_early_warning(
        read_valid_readings(spark, odd_dir), register_df, model_dir
    )
    single_batch_job = monitors.ScrapWarnings(root / "at_once", register_df, model_dir)
    expected_df = single_batch_job.catch_up(input_path(odd_dir, "sensor_readings"))
    statuses = dict(expected_df.select("run_uuid", "status").collect())
    assert statuses.keys() == set(
        run_reference_query(odd_dir, "run_summary")["run_uuid"].to_pylist()
    )
    assert {statuses[odd_data.CONSTANT], statuses[odd_data.BLANK]} == {"no_load"}
    with configured(spark, {settings.CHUNK_MILLIS: "1700"}):
        multi_batch_job = monitors.ScrapWarnings(
            root / "in_batches", register_df, model_dir
        )
        actual_df = run_stream_with_crash(
            multi_batch_job, tmp_path / "landing", "sensor_readings"
        )
    assert_same_rows(
        actual_df.drop("warned", "warned_at"), expected_df.drop("warned", "warned_at")
    )
    assert actual_df.filter("NOT warned_at <=> least(warned_at, first_above)").isEmpty()


def test_warning_uses_latest_reading_timestamp_and_is_never_retracted(
    spark, odd_dir, root, tmp_path
):
    register_df = read_input(spark, odd_dir, "forming_runs")
    landing_dir = tmp_path / "landing"
    scrap.train_early_warning(
        read_valid_readings(spark, odd_dir), register_df, root / "model"
    )
    job = monitors.ScrapWarnings(root, register_df, root / "model", threshold=0)
    # Conflicting values resolve to the minimum, so the second batch changes the status to no_load.
    for force, status in [(900.0, "at_risk"), (1.0, "no_load")]:
        rows = [
            make_reading(20, 1, field, ms, force)
            for field in FORCES
            for ms in (100, 1234)
        ]
        write_table(landing_dir / f"{force}.parquet", "sensor_readings", rows)
        (run,) = job.catch_up(str(landing_dir)).collect()
        assert (run.status, run.warned, run.warned_at) == (status, True, 1234)
