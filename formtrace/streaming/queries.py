"""Streaming jobs that each process all available input using a fresh scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.functions import aggregate
from formtrace.learning import scrap, splits
from formtrace.operators.readings import read_valid_readings
from formtrace.plans.refresh import Refresh, refresh_and_publish
from formtrace.plans.stages import RAW, get_stage
from formtrace.schema import ROBOT_KEY
from formtrace.sources.inputs import input_path, read_input
from formtrace.sources.scratch import scratch_folder
from formtrace.sources.tables import Table
from formtrace.streaming import features, monitors


def _landing_path(data_dir: str) -> str:
    return input_path(data_dir, "sensor_readings")


def stream_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the start time, end time, runtime and distance of each run."""
    return monitors.RunReport(scratch_folder(spark)).catch_up(_landing_path(data_dir))


def stream_force_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total force over 10-second sliding windows, updating them as late data arrives."""
    return monitors.ForceWindows(scratch_folder(spark)).catch_up(
        _landing_path(data_dir)
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each robot's activity, splitting on inactivity gaps longer than 15 seconds."""
    return monitors.ActivitySessions(scratch_folder(spark)).catch_up(
        _landing_path(data_dir)
    )


def stream_force_position_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join force and position samples whose timestamps are within a small tolerance."""
    return monitors.ForcePositionPairs(scratch_folder(spark)).catch_up(
        _landing_path(data_dir)
    )


def stream_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally align sensor channels and add total velocity, acceleration and force."""
    return features.MotionFeatures(scratch_folder(spark)).catch_up(
        _landing_path(data_dir)
    )


def stream_scrap_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate scrap warnings using a model trained on the earliest 80% of runs.

    ``is_test`` and the inspection label are joined to the streaming output for evaluation.
    """
    readings = read_valid_readings(spark, data_dir)
    root = scratch_folder(spark)
    runs = read_input(spark, data_dir, "forming_runs")
    split = splits.time_split(readings)
    train_runs = runs.join(split.filter("NOT is_test"), "run_uuid", "left_semi")
    scrap.train_early_warning(readings, train_runs, root / "model")
    warnings = monitors.ScrapWarnings(root, runs, root / "model").catch_up(
        _landing_path(data_dir)
    )
    labels = runs.select("run_uuid", "scrapped")
    return warnings.join(split, "run_uuid", "left").join(labels, "run_uuid", "left")
