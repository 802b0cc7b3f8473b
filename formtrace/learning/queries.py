"""Machine learning and search queries over a data directory. Models go to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.learning import (
    anomalies,
    components,
    force_models,
    neighbours,
    patterns,
    scrap,
    splits,
    states,
)
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import (
    force_samples,
    filter_forming_robot,
    read_valid_readings,
)
from formtrace.sources.inputs import read_input
from formtrace.sources.scratch import scratch_folder


def _read_run_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forming_runs")


def sample_whole_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide-format readings for a deterministic 10% sample of runs, stratified by design."""
    raw_readings = read_input(spark, data_dir, "sensor_readings")
    return splits.sample_runs(raw_readings, _read_run_register(spark, data_dir))


def similar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's five nearest neighbours by forming force profile."""
    forces = force_samples(filter_forming_robot(read_valid_readings(spark, data_dir)))
    return neighbours.find_nearest_runs(neighbours.build_force_profiles(forces))


def discover_force_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring, occasional and rare force patterns of any length."""
    return patterns.find_force_patterns(read_valid_readings(spark, data_dir))


def learn_force_from_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the forming force from tool position, design and sheet."""
    readings = read_valid_readings(spark, data_dir)
    examples = force_models.build_motion_examples(
        readings, _read_run_register(spark, data_dir)
    )
    examples = splits.with_time_split(examples, readings)
    return force_models.predict_force_from_motion(
        examples, scratch_folder(spark) / "model"
    )


def learn_missing_load_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict robot 2's forces from robot 1's, to impute missing load cell readings."""
    readings = read_valid_readings(spark, data_dir)
    examples = splits.with_time_split(
        force_models.build_load_cell_examples(readings), readings
    )
    return force_models.predict_load_cell_forces(
        examples, scratch_folder(spark) / "models"
    )


def forecast_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the peak force over the next five seconds from the readings so far."""
    readings = read_valid_readings(spark, data_dir)
    examples = splits.with_time_split(
        force_models.build_forecast_examples(readings), readings
    )
    return force_models.forecast_peak(examples, scratch_folder(spark) / "model")


def classify_scrapped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold scrap probability of each run."""
    model_path = scratch_folder(spark) / "model"
    return scrap.classify_runs(
        read_valid_readings(spark, data_dir),
        _read_run_register(spark, data_dir),
        model_path,
    )


def cluster_operating_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-second buckets into four operating states by speed and force."""
    return states.operating_states(read_valid_readings(spark, data_dir))


def channel_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the twelve channels."""
    return components.compute_principal_components(
        align_channels(read_valid_readings(spark, data_dir))
    )


def force_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each force sample, relative to its design and robot."""
    forces = force_samples(read_valid_readings(spark, data_dir))
    return anomalies.compute_anomaly_scores(forces, _read_run_register(spark, data_dir))
