"""Data quality check entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.operators.readings import (
    get_observations,
    read_valid_readings,
    with_rejection_reason,
)
from formtrace.plans.stages import QUARANTINE
from formtrace.quality import (
    audits,
    deliveries,
    outliers,
    profiles,
    sensors,
    sigma_clip,
)
from formtrace.session import run_concurrently
from formtrace.sources.inputs import read_input
from formtrace.sources.scratch import scratch_folder
from formtrace.sources.tables import Table, create_scratch_table


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sensor_readings")


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into accepted and quarantine tables, and return the rejected rows."""
    flagged_df = with_rejection_reason(_read_raw(spark, data_dir))
    root = scratch_folder(spark)
    accepted = Table(root, "load_cell_accepted")
    quarantine = Table(root, QUARANTINE)
    run_concurrently(
        spark,
        [
            lambda: accepted.overwrite(
                flagged_df.filter("reason IS NULL").drop("reason")
            ),
            lambda: quarantine.overwrite(flagged_df.filter("reason IS NOT NULL")),
        ],
    )
    return quarantine.read()


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, distinguishing redundant copies from conflicting values."""
    return audits.repeated_readings(_read_raw(spark, data_dir))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each run's raw data is invalid, missing, duplicated or out of range."""
    return audits.compute_run_quality(
        _read_raw(spark, data_dir), read_input(spark, data_dir, "sensor_channels")
    )


def channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the robots, fields and sensor types in the raw data, including unexpected ones."""
    return audits.build_channel_inventory(_read_raw(spark, data_dir))


def silent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels with no usable value in a run, which gap filling cannot repair."""
    return audits.find_silent_channels(read_valid_readings(spark, data_dir))


def run_id_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run ids lose precision or collide when stored as doubles."""
    return audits.audit_run_id_precision(_read_raw(spark, data_dir))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that are unregistered, have incomplete register entries or have no readings."""
    return deliveries.register_mismatches(
        read_valid_readings(spark, data_dir),
        read_input(spark, data_dir, "forming_runs"),
        read_input(spark, data_dir, "planned_paths"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delays of additions, corrections and resends to tell when a day is final."""
    late = read_input(spark, data_dir, "late_readings")
    return deliveries.late_arrival_profile(_read_raw(spark, data_dir), late)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations outside the IQR fences for their run and channel."""
    return outliers.find_iqr_outliers(
        get_observations(read_valid_readings(spark, data_dir))
    )


def outlier_free_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and force per run, excluding outliers that would inflate them."""
    return outliers.compute_outlier_free_stats(
        get_observations(read_valid_readings(spark, data_dir))
    )


def despike_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations, with isolated spikes replaced by the rolling median."""
    return outliers.despike(get_observations(read_valid_readings(spark, data_dir)))


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's centre and spread per run after iterative three-sigma clipping."""
    return sigma_clip.sigma_clipped_stats(
        get_observations(read_valid_readings(spark, data_dir))
    )


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sampling rate and jitter per run and sensor."""
    return sensors.sampling_intervals(read_valid_readings(spark, data_dir))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's readings, distinguishing sensor failures from halted runs."""
    return sensors.find_dropouts(read_valid_readings(spark, data_dir))


def stuck_load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find force channels stuck at a constant value."""
    return sensors.stuck_load_cells(read_valid_readings(spark, data_dir))


def load_cell_zero_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load cell's zero drift across runs for recalibration planning."""
    register = read_input(spark, data_dir, "forming_runs")
    return sensors.compute_zero_drift(read_valid_readings(spark, data_dir), register)


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's daily and overall quantiles, for setting limits."""
    return profiles.compute_channel_quantiles(read_valid_readings(spark, data_dir))


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run and wide-table row counts, per day and overall, from stored daily sketches."""
    summaries = profiles.build_daily_summaries(read_valid_readings(spark, data_dir))
    summary_table = create_scratch_table(spark, "load_cell_daily_summaries").overwrite(
        summaries
    )
    return profiles.estimate_distinct_counts(summary_table.read())
