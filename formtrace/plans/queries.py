"""Batch job entry points that run against a data directory.

Each function writes to a new scratch directory and returns the result read back from it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from formtrace.functions import aggregate
from formtrace.operators import motion, pivot, readings, runs
from formtrace.operators.readings import read_valid_readings
from formtrace.operators.shorthand import repartition_readings_by_lane
from formtrace.plans import access, stages
from formtrace.plans.feature_store import FeatureStore
from formtrace.plans.history import ReadingHistory
from formtrace.plans.refresh import Refresh, refresh_and_publish
from formtrace.plans.stages import get_stage
from formtrace.schema import ROBOT_KEY
from formtrace.sources import csv_export
from formtrace.sources.inputs import input_path, read_input
from formtrace.sources.lanes import repartition_by_lane
from formtrace.sources.layouts import by_run
from formtrace.sources.scratch import materialize, scratch_folder
from formtrace.sources.tables import Table, create_scratch_table

ARCHIVE_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
SECOND_DELIVERY_TIME = datetime(2025, 3, 16, tzinfo=UTC)


def _create_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    return Refresh(
        spark, input_path(data_dir, "sensor_readings"), scratch_folder(spark).uri
    )


def _build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.clean_readings(
        repartition_by_lane(read_valid_readings(spark, data_dir))
    )


def _build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot.align_channels(
        repartition_readings_by_lane(read_valid_readings(spark, data_dir))
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build motion features, materializing the wide table because the derivatives read it twice."""
    return motion.motion_features(
        repartition_by_lane(materialize(_build_wide_table(spark, data_dir)))
    )


def _run_single_stage(
    spark: SparkSession, data_dir: str, name: str, source: DataFrame
) -> DataFrame:
    """Run one refresh stage in isolation, writing only its source table first."""
    refresh = _create_refresh(spark, data_dir)
    stage = get_stage(name)
    Table(refresh.root, stage.source).overwrite(source)
    refresh.run_stages(stage)
    return stage.table(refresh.root).read()


def refresh_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw table from the landing files, enforcing the schema and deduplicating rows."""
    refresh = _create_refresh(spark, data_dir)
    refresh.run_stages(get_stage(stages.RAW))
    return Table(refresh.root, stages.RAW).read()


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean long table: one valid row per channel and timestamp, forward-filled."""
    refresh = _create_refresh(spark, data_dir)
    refresh.run_stages(get_stage(stages.RAW))
    refresh.run_stages(get_stage(stages.CLEAN), get_stage(stages.QUARANTINE))
    return Table(refresh.root, stages.CLEAN).read()


def aligned_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table, filling each gap with the mean of the previous and next values."""
    return _run_single_stage(
        spark, data_dir, stages.WIDE, _build_clean_table(spark, data_dir)
    )


def runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of start time, end time and runtime per run and robot."""
    return _run_single_stage(
        spark, data_dir, stages.RUNTIME, _build_clean_table(spark, data_dir)
    )


def motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: the wide table with velocity and acceleration components."""
    return _run_single_stage(
        spark, data_dir, stages.FEATURES, _build_wide_table(spark, data_dir)
    )


def total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of distance travelled per run and robot."""
    return _run_single_stage(
        spark, data_dir, stages.DISTANCE, _build_wide_table(spark, data_dir)
    )


def total_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of force magnitude per robot and timestamp."""
    return _run_single_stage(
        spark, data_dir, stages.FORCE, _build_wide_table(spark, data_dir)
    )


def total_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of speed per robot and timestamp."""
    return _run_single_stage(
        spark, data_dir, stages.VELOCITY, _build_features(spark, data_dir)
    )


def total_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of acceleration magnitude per robot and timestamp."""
    return _run_single_stage(
        spark, data_dir, stages.ACCELERATION, _build_features(spark, data_dir)
    )


def unpivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot velocity, acceleration and force magnitudes to long format to compare robots."""
    return motion.unpivot_magnitudes(_build_features(spark, data_dir))


def _build_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summary(read_valid_readings(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stakeholder summary: start, stop, runtime and distance of each run."""
    return (
        create_scratch_table(spark, "load_cell_run_summary")
        .overwrite(_build_run_summary(spark, data_dir))
        .read()
    )


def daily_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up run count, runtime and distance by day and work cell for maintenance planning."""
    return runs.compute_usage_rollup(
        _build_run_summary(spark, data_dir), read_input(spark, data_dir, "forming_runs")
    )


def cell_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work cell's daily utilisation and the time that its runs overlap."""
    register = read_input(spark, data_dir, "forming_runs")
    return runs.cell_utilisation(read_valid_readings(spark, data_dir), register)


def feature_table_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all measured and engineered features in a layout that supports single-run lookups."""
    return (
        FeatureStore(scratch_folder(spark))
        .store(_build_wide_table(spark, data_dir))
        .read()
    )


def add_feature_to_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total jerk to the feature store, deriving it from the stored features only."""
    store = FeatureStore(scratch_folder(spark)).store(
        _build_wide_table(spark, data_dir)
    )
    store.extend("jerk", motion.total_jerk)
    return store.read("jerk").select("run_uuid", "ts", "a1", "a2", "j1", "j2")


def read_requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide table by run and serve every lookup request from it."""
    table = create_scratch_table(spark, stages.WIDE, by_run(spark, "ts")).overwrite(
        _build_wide_table(spark, data_dir)
    )
    return access.serve_lookup_requests(
        table, read_input(spark, data_dir, "lookup_requests")
    )


def values_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every channel's value at each requested timestamp, interpolating where needed."""
    requests = read_input(spark, data_dir, "lookup_requests")
    return access.interpolate_at_request_times(
        read_valid_readings(spark, data_dir), requests
    )


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table to CSV and read it back in a lossless round trip."""
    root = scratch_folder(spark)
    csv_export.export_csv(_build_wide_table(spark, data_dir), root)
    return csv_export.read_csv(root)


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail of each reading's values and their validity intervals."""
    raw, late = (
        read_input(spark, data_dir, name)
        for name in ("sensor_readings", "late_readings")
    )
    return ReadingHistory(scratch_folder(spark)).write(raw, late).table.read()
