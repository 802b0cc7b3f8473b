"""Tests for the daily refresh, resuming after failure, corrections and access to the results."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from formtrace import settings
from formtrace.cli import main
from formtrace.operators.motion import total_jerk
from formtrace.plans import refresh, stages
from formtrace.plans.access import fetch_run
from formtrace.plans.feature_store import FeatureStore
from formtrace.plans.refresh import Refresh, refresh_and_publish
from formtrace.schema import READING_KEY
from formtrace.sources.csv_export import export_csv, read_csv
from formtrace.sources.files import Location
from formtrace.sources.inputs import input_path
from formtrace.sources.layouts import by_run
from formtrace.sources.tables import IncompleteTableError, Table
from tests import odd_data
from tests.compare import assert_same_rows, run_reference_query
from tests.conftest import configured
from tests.odd_data import (
    MIDNIGHT_MS,
    SHARED_CLOCK,
    ms_to_datetime,
    make_reading,
    write_folder,
    write_table,
)

REFERENCE_QUERIES = {
    stages.CLEAN: "clean_rows",
    stages.WIDE: "aligned_channels",
    stages.RUNTIME: "runtime_stats",
    stages.FEATURES: "motion_features",
    stages.DISTANCE: "total_distance",
    stages.FORCE: "total_force",
    stages.VELOCITY: "total_velocity",
    stages.ACCELERATION: "total_acceleration",
}


def assert_processed_tables(root: Location, data_dir: str) -> None:
    for table_name, query_name in REFERENCE_QUERIES.items():
        assert_same_rows(
            Table(root, table_name).read().drop("id"),
            run_reference_query(data_dir, query_name),
        )
    ids = Table(root, stages.CLEAN).read().toPandas()["id"]
    assert ids.is_unique and ids.notna().all()


@pytest.fixture(scope="module")
def corrected_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case readings with the effective late correction for each key upserted."""

    def load_readings(query_name: str) -> list[tuple]:
        rows = (
            run_reference_query(odd_dir, query_name)
            .select([*READING_KEY, "value"])
            .to_pylist()
        )
        return [tuple(row.values()) for row in rows]

    corrections = load_readings("late_winners")
    corrected_keys = {row[:4] for row in corrections}
    rows = corrections + [
        row for row in load_readings("valid_readings") if row[:4] not in corrected_keys
    ]
    data_dir = tmp_path_factory.mktemp("corrected")
    return write_folder(data_dir, sensor_readings=[make_reading(*row) for row in rows])


@pytest.fixture
def wide(spark, odd_dir):
    return spark.createDataFrame(run_reference_query(odd_dir, "aligned_channels"))


def test_failed_refresh_publishes_nothing_and_can_resume(
    spark, odd_dir, root, tmp_path, monkeypatch
):
    def fail_mid_write(df):
        return df.where("assert_true(ts % 2 = 0, 'made-up failure') IS NULL")

    failing_names = (stages.RUNTIME, stages.FEATURES, stages.DISTANCE, stages.FORCE)
    patched_stages = [
        replace(stage, build=fail_mid_write) if stage.name in failing_names else stage
        for stage in stages.all_stages()
    ]
    paths = (
        input_path(odd_dir, "sensor_readings"),
        root.uri,
        str(tmp_path / "published"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(refresh, "all_stages", lambda policy: patched_stages)
        refresh_and_publish(spark, *paths)
    assert not (tmp_path / "published").exists()
    wide_files = set(Table(root, stages.WIDE).read().inputFiles())

    reused = refresh_and_publish(spark, *paths, resume=True)
    assert [name for name in stages.PROCESSED if reused[name]] == [
        stages.CLEAN,
        stages.WIDE,
    ]
    assert set(Table(root, stages.WIDE).read().inputFiles()) == wide_files
    assert_processed_tables(Location(spark, paths[2]), odd_dir)
    rejected = run_reference_query(odd_dir, "quarantine_readings").to_pandas(
        types_mapper=pd.ArrowDtype
    )
    rejected_with_keys = rejected.dropna(subset=["robot_id", "run_uuid"])
    assert Table(root, stages.UNKEYED).read().count() == len(rejected) - len(
        rejected_with_keys
    )
    assert_same_rows(
        Table(root, stages.QUARANTINE).read(), rejected_with_keys.drop_duplicates()
    )

    published_files = set(Path(paths[2]).rglob("*.parquet"))
    assert all(refresh_and_publish(spark, *paths, resume=True).values())
    assert set(Path(paths[2]).rglob("*.parquet")) == published_files


def test_stages_are_rebuilt_when_input_changes(spark, root, tmp_path):
    landing = tmp_path / "landing"
    job = Refresh(spark, str(landing), root.uri, resume=True)

    def run_first_two_stages() -> list[bool]:
        return [
            job.run_stages(stages.get_stage(name))[name]
            for name in (stages.RAW, stages.CLEAN)
        ]

    write_table(
        landing / "a.parquet", "sensor_readings", [make_reading(1, 1, "x", 0, 1.0)]
    )
    assert run_first_two_stages() == [False, False]
    assert run_first_two_stages() == [True, True]
    write_table(
        landing / "a.parquet",
        "sensor_readings",
        [make_reading(2, 1, "x", MIDNIGHT_MS, 2.0)],
    )
    assert run_first_two_stages() == [False, False]
    assert [row.run_uuid for row in Table(root, stages.CLEAN).read().collect()] == [2]


def test_reload_overwrites_raw_and_rejected_rows(spark, root, tmp_path):
    valid = make_reading(1, 1, "x", 0, 1.0)
    bad_robot = make_reading(1, 3, "x", 0, 1.0)
    bad_time = ("soon", *valid[1:])
    missing_run = make_reading(None, 1, "x", 0, 1.0)

    def reload_tables(rows: list[tuple]) -> list[Counter]:
        write_table(tmp_path / "landing" / "a.parquet", "sensor_readings", rows)
        Refresh(spark, str(tmp_path / "landing"), root.uri).run_stages(
            stages.get_stage(stages.RAW)
        )
        assert not (root / "_staging").names()
        table_names = stages.RAW, stages.QUARANTINE, stages.UNKEYED
        return [Counter(Table(root, name).read().collect()) for name in table_names]

    quarantined = Counter([(*bad_robot, "bad_robot"), (*bad_time, "bad_time")])
    assert reload_tables([valid]) == [Counter([valid]), Counter(), Counter()]
    assert reload_tables([valid, bad_robot, bad_time, missing_run] * 2) == [
        Counter([valid, bad_robot, bad_time]),
        quarantined,
        Counter([(*missing_run, "missing_run")] * 2),
    ]
    Refresh(spark, None, root.uri).run_stages(stages.get_stage(stages.QUARANTINE))
    assert Counter(Table(root, stages.QUARANTINE).read().collect()) == quarantined
    assert reload_tables([missing_run]) == [
        Counter(),
        Counter(),
        Counter([(*missing_run, "missing_run")]),
    ]


def test_fetch_run_time_range_has_microsecond_precision(spark, root, wide):
    table = Table(root, "wide", by_run(spark, "ts")).overwrite(wide)
    start_ms = MIDNIGHT_MS - 500_000

    def fetch_offsets(since: float | None, until: float) -> list[int]:
        bounds = (
            None if ms is None else ms_to_datetime(start_ms + ms)
            for ms in (since, until)
        )
        return sorted(
            row.ts - start_ms
            for row in fetch_run(table, SHARED_CLOCK, *bounds).collect()
        )

    assert fetch_offsets(None, 1000) == fetch_offsets(0, 1000) == [0, 500, 1000]
    assert fetch_offsets(0.01, 999.99) == [500]
    assert fetch_offsets(900, 100) == []


def test_csv_export_is_lossless_and_sorted_by_time(root, as_if_huge, wide):
    export_csv(wide, root)
    expected = wide.toPandas().rename(columns={"ts": "time"})
    expected["time"] = [
        f"{ms_to_datetime(ms):%Y-%m-%dT%H:%M:%S}.{ms % 1000:03}Z"
        for ms in expected.time
    ]
    assert_same_rows(read_csv(root), expected, rtol=0, atol=0)

    long_run = expected[expected.run_uuid == odd_data.LONG_RUN]
    assert_same_rows(read_csv(root, odd_data.LONG_RUN), long_run)
    files = sorted(Path(root.uri, "features_csv", "id_ending=7").glob("*.csv"))
    exported = pd.concat(map(pd.read_csv, files))
    assert exported.time[exported.run_uuid == odd_data.LONG_RUN].tolist() == sorted(
        long_run.time
    )


def test_adding_feature_preserves_existing_features(root, wide):
    store = FeatureStore(root).store(wide)
    original_df = store.read()
    for _ in range(2):
        store.extend("jerk", total_jerk)
    assert_same_rows(store.read("jerk").drop("j1", "j2"), original_df)
    assert store.read("jerk", run_uuid=SHARED_CLOCK).where("j1 IS NULL").count() == 3
    with pytest.raises(IncompleteTableError, match="earlier features"):
        store.store(wide).read("jerk")


def test_cli_end_to_end(spark, tmp_path, capsys):
    landing, late, warehouse, published, output = (
        str(tmp_path / name) for name in "abcde"
    )
    rows = [
        make_reading(5, 1, "x", 1000 * i, x)
        for i, x in enumerate([None, 10.0, None, 30.0, None])
    ]
    write_table(Path(landing, "a.parquet"), "sensor_readings", rows)
    options = ["--fill-policy", "first_value_mean", "--database", "default"]
    main(["refresh", landing, warehouse, published, *options])
    assert "load_cell_total_force: built" in capsys.readouterr().out
    main(
        ["fetch", published, "5", "--until", "1970-01-01T00:00:03", "--output", output]
    )
    assert pd.read_parquet(output).sort_values("ts").x_1.tolist() == [10, 10, 10, 20]

    correction = (1, ms_to_datetime(9000), *make_reading(5, 1, "x", 4000, 50.0))
    write_table(Path(late, "a.parquet"), "late_readings", [correction])
    with configured(spark, {settings.RUN_BUCKETS: "7"}):
        main(["correct", late, warehouse, "--published", published])
    corrected = spark.sql(
        f"SELECT x_1 FROM default.{stages.WIDE} ORDER BY ts"
    ).toPandas()
    assert corrected.x_1.tolist() == [10, 10, 10, 20, 30]
    main(["export", published, str(tmp_path)])
    (csv_path,) = tmp_path.glob("features_csv/id_ending=5/*.csv")
    assert pd.read_csv(csv_path).x_1.equals(corrected.x_1)
