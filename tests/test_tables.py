"""Tests for table overwrites, merges, appends and crash recovery."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from formtrace.functions import DAY_MS
from formtrace.sources import tables
from formtrace.sources.layouts import Layout, by_run, batch_layout
from formtrace.sources.tables import IncompleteTableError, Table, commit

KEY = ["run_uuid", "ts"]
BY_DAY = Layout(1, time="ts", period_ms=DAY_MS)
THREE_DAY_ROWS = [(1, 0, "a"), (2, 1, "b"), (1, DAY_MS, "c"), (1, -1, "d")]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "run_uuid BIGINT, ts BIGINT, text STRING"
    )


@pytest.fixture
def daily(root, frame) -> Table:
    return Table(root, "daily", BY_DAY).overwrite(frame(THREE_DAY_ROWS))


def read_sorted_text(table: Table) -> str:
    return "".join(sorted(row.text for row in table.read().collect()))


def test_overwrite_replaces_all_existing_rows(daily, frame):
    assert read_sorted_text(daily.overwrite(frame([(3, 0, "z")]))) == "z"
    assert daily.overwrite(frame([])).read().dtypes == frame([]).dtypes
    assert read_sorted_text(daily) == ""


def test_failed_overwrite_preserves_rows_and_failed_rebuild_is_unreadable(daily, frame):
    failing_df = frame(THREE_DAY_ROWS).filter(
        "assert_true(ts = 0, 'made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        daily.overwrite(failing_df)
    assert read_sorted_text(daily) == "abcd"
    with pytest.raises(Exception, match="made-up failure"):
        daily.rebuild(failing_df)
    with pytest.raises(IncompleteTableError):
        daily.read()


def test_copy_replaces_all_rows_and_drops_stale_partitions(root, daily, frame):
    source = Table(root, "source", BY_DAY)
    commit(
        [
            daily.copying(
                source.overwrite(frame([(*row[:2], "z") for row in THREE_DAY_ROWS[1:]]))
            )
        ]
    )
    assert read_sorted_text(daily) == "zzz" and daily.is_built_from(source.version())
    commit([daily.copying(source.overwrite(frame(THREE_DAY_ROWS[:1])))])
    assert read_sorted_text(daily) == "a"


def test_copy_inherits_source_layout_without_shuffle(root, daily, frame):
    change = daily.copying(
        Table(root, "source", Layout(5)).overwrite(frame(THREE_DAY_ROWS[:2]))
    )
    assert "Exchange" not in change.rows._jdf.queryExecution().executedPlan().toString()
    commit([change])
    assert (read_sorted_text(daily), daily.note().layout.run_buckets) == ("ab", 5)
    assert not list(Path(daily.folder.uri).glob("period_id=*"))


def test_copy_one_merge_behind_rewrites_only_changed_partitions(root, daily, frame):
    replica = Table(root, "copy")
    commit([replica.copying(daily)])
    files_before = set(replica.read().inputFiles())
    daily.upsert(frame([(1, 0, "e")]), KEY)
    commit([replica.copying(daily)])
    assert read_sorted_text(replica) == "bcde"
    assert len(files_before - set(replica.read().inputFiles())) == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, root, daily, frame):
    source = Table(root, "source").overwrite(frame([(1, 0, "z")]))
    other = Table(root, "other")
    daily_change = daily.copying(source)
    other_change = other.overwrite(frame(THREE_DAY_ROWS)).copying(source)
    failing_df = other_change.rows.selectExpr(
        *KEY, "string(raise_error('made-up failure')) AS text"
    )
    with pytest.raises(Exception, match="made-up failure"):
        commit([daily_change, replace(other_change, rows=failing_df)])
    assert read_sorted_text(daily) == read_sorted_text(other) == "abcd"
    assert sorted(
        row.text for row in spark.read.parquet(daily.folder.uri).collect()
    ) == [*"abcd"]
    assert not daily.is_built_from(source.version())


def test_non_table_directory_is_never_overwritten(root, frame):
    unrelated_file = Path(root.uri, "notes", "precious.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with pytest.raises(FileExistsError):
        Table(root, "notes").overwrite(frame([]))
    with pytest.raises(ValueError, match="Not a table name"):
        Table(root, "..")
    assert unrelated_file.exists()


def test_read_run_scans_single_partition(spark, root, frame):
    rows = [(2**63 - 1 - i, 0, "x") for i in range(40)]
    Table(root, "runs", by_run(spark, "ts")).overwrite(frame(rows))
    run_df = Table(root, "runs").read_run(rows[1][0])
    assert run_df.collect() == [rows[1]]
    assert len({Path(file).parent for file in run_df.inputFiles()}) == 1


def test_upsert_rewrites_only_affected_partitions(daily, frame):
    files_before = set(daily.read().inputFiles())
    daily.upsert(frame([(1, 0, "e"), (1, 5 * DAY_MS, "f")]), KEY)
    assert read_sorted_text(daily) == "bcdef"
    replaced_files = files_before - set(daily.read().inputFiles())
    assert {Path(file).parents[1].name for file in replaced_files} == {"period_id=0"}


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    daily, frame, monkeypatch
):
    original_write = tables._write

    def crash_on_dynamic_overwrite(df, folder, metadata, overwrite_mode):
        if overwrite_mode == "dynamic":
            for file in Path(folder.uri, "period_id=0").rglob("*.parquet"):
                file.write_bytes(b"deliberately corrupted for the test")
            raise InterruptedError
        original_write(df, folder, metadata, overwrite_mode)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_write", crash_on_dynamic_overwrite)
        daily.upsert(frame([(1, 0, "e")]), KEY)
    assert read_sorted_text(daily) == "bcde"
    daily.upsert(frame([(1, DAY_MS, "f")]), KEY)
    assert read_sorted_text(daily) == "bdef"
    assert daily.note().staged is None


def test_append_is_idempotent_per_batch_id(spark, root, frame):
    table = Table(root, "log", batch_layout(spark))
    for batch_id, rows in [
        (0, []),
        (1, THREE_DAY_ROWS),
        (2, [(3, 0, "e")]),
        (2, [(3, 0, "e")]),
    ]:
        table.append(frame(rows), batch_id)
    assert read_sorted_text(table) == "abcde"


def test_merge_can_delete_all_rows_in_partition(daily, frame):
    daily.merge(
        frame(THREE_DAY_ROWS[:3]),
        lambda existing_df, _: existing_df.filter("text = 'b'"),
    )
    assert read_sorted_text(daily) == "bd"
