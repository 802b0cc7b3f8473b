"""Signal processing jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.operators.pivot import (
    align_channels,
    channels_to_arrays,
    pivot_discovered,
)
from formtrace.operators.readings import get_observations, read_valid_readings
from formtrace.schema import AXES
from formtrace.signals import kalman, policies, resample
from formtrace.sources.inputs import read_input
from formtrace.sources.scratch import materialize
from formtrace.sources.tables import create_scratch_table


def pivot_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one column per channel without filling gaps, sorted by run and time."""
    wide = align_channels(read_valid_readings(spark, data_dir), "keep_gaps")
    # Materialize because a global sort reads its input twice, first to sample the range bounds.
    return materialize(wide).orderBy("run_uuid", "ts")


def pivot_discovered_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dynamically pivoted wide table and return each row's channels as arrays."""
    wide = pivot_discovered(read_input(spark, data_dir, "sensor_readings"))
    return channels_to_arrays(
        create_scratch_table(spark, "load_cell_pivot_discovered").overwrite(wide).read()
    )


def fill_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the wide table, using each channel's first value for leading gaps."""
    return align_channels(read_valid_readings(spark, data_dir), "carry_forward")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill gaps in the wide table with each channel's next value."""
    return align_channels(read_valid_readings(spark, data_dir), "backward")


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the wide table by linear interpolation over time."""
    return align_channels(read_valid_readings(spark, data_dir), "linear")


def fill_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the wide table with the nearest value within one second, if there is one."""
    return align_channels(read_valid_readings(spark, data_dir), "nearest")


def fill_first_value_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each channel's forward-filled and first values, to match older publications."""
    return align_channels(read_valid_readings(spark, data_dir), "first_value_mean")


def fill_policy_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately each fill policy reconstructs known observations."""
    return policies.compute_leave_one_out_errors(
        get_observations(read_valid_readings(spark, data_dir))
    )


def fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of measured versus filled values per run and wide-table column."""
    return policies.fill_coverage(read_valid_readings(spark, data_dir))


def distance_by_fill_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported distance across fill policies."""
    return policies.compute_distance_by_policy(read_valid_readings(spark, data_dir))


def resample_fixed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all channels to a common 250 ms grid without interpolating across long gaps."""
    return resample.resample(read_valid_readings(spark, data_dir))


def downsample_for_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each channel to the first, last, min and max points of five-second buckets."""
    return resample.downsample(get_observations(read_valid_readings(spark, data_dir)))


def robot_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between the two load cells by cross-correlating their opposing forces."""
    return resample.estimate_clock_lag(read_valid_readings(spark, data_dir))


def force_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean frequency spectrum per run and force channel, to detect tool chatter."""
    return resample.force_spectrum(read_valid_readings(spark, data_dir))


def kalman_position_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position and velocity from noisy, irregularly sampled encoder readings."""
    return kalman.kalman_filter(
        get_observations(read_valid_readings(spark, data_dir), AXES)
    )
