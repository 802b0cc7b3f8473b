"""Entry points that run the force and tool path analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formtrace.mechanics import (
    change_points,
    compliance,
    cycles,
    designs,
    forces,
    hotspots,
    kinematics,
    simplify,
    warping,
)
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import (
    force_samples,
    filter_forming_robot,
    get_observations,
    position_samples,
    read_valid_readings,
)
from formtrace.schema import FORCES
from formtrace.sources.inputs import read_input


def _read_run_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forming_runs")


def match_force_to_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each force sample to the same robot's nearest position sample in time."""
    return forces.with_nearest_position(read_valid_readings(spark, data_dir))


def rolling_force_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level, spread and peak of total force over a trailing five-second window."""
    return forces.rolling_stats(
        force_samples(read_valid_readings(spark, data_dir)).drop("fx", "fy", "fz")
    )


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overload episodes, with hysteresis so noise around the limit does not split them."""
    return forces.overload_episodes(force_samples(read_valid_readings(spark, data_dir)))


def force_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each force curve at level shifts, such as first contact or a tear."""
    return change_points.detect_level_segments(
        force_samples(read_valid_readings(spark, data_dir))
    )


def tool_gap_and_net_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the two tools and their net force at every timestamp."""
    return forces.compute_tool_balance(
        align_channels(read_valid_readings(spark, data_dir))
    )


def mechanical_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mechanical work and time-weighted load per run and robot."""
    return forces.mechanical_work(align_channels(read_valid_readings(spark, data_dir)))


def own_clock_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity, acceleration and cumulative distance at native encoder timestamps."""
    return kinematics.own_clock_kinematics(
        position_samples(read_valid_readings(spark, data_dir))
    )


def motion_and_dwell_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each robot's run into motion, dwell and data gap segments."""
    return kinematics.detect_motion_segments(
        position_samples(read_valid_readings(spark, data_dir))
    )


def simplify_tool_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to approximate each recorded tool path within 2 mm."""
    return simplify.simplify_paths(
        position_samples(read_valid_readings(spark, data_dir))
    )


def top_force_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten force peaks per design and robot, with run, timestamp and position."""
    positioned_forces = forces.with_nearest_position(
        read_valid_readings(spark, data_dir)
    )
    return designs.find_top_peaks(
        positioned_forces, _read_run_register(spark, data_dir)
    )


def layer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing and forming force statistics per run and layer."""
    return designs.layer_statistics(
        forces.forming_forces_with_position(read_valid_readings(spark, data_dir)),
        _read_run_register(spark, data_dir),
        read_input(spark, data_dir, "planned_paths"),
    )


def force_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each design's forming force on a 20 mm grid over the sheet."""
    positioned_forces = forces.forming_forces_with_position(
        read_valid_readings(spark, data_dir)
    )
    return designs.force_map(positioned_forces, _read_run_register(spark, data_dir))


def force_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of high-force cells, where a design's tool path may need rework."""
    return hotspots.find_hotspot_regions(force_map(spark, data_dir))


def path_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forming tool's deviation from its planned path in each run."""
    return designs.path_deviation(
        position_samples(filter_forming_robot(read_valid_readings(spark, data_dir))),
        _read_run_register(spark, data_dir),
        read_input(spark, data_dir, "planned_paths"),
    )


def design_force_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's force curve with the envelope for its design, material and thickness."""
    forming_forces = force_samples(
        filter_forming_robot(read_valid_readings(spark, data_dir))
    )
    return designs.compute_force_envelope(
        forming_forces, _read_run_register(spark, data_dir)
    )


def warped_run_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DTW distance from each run's force curve to its design's first unscrapped run."""
    forming_forces = force_samples(
        filter_forming_robot(read_valid_readings(spark, data_dir))
    )
    return warping.compute_dtw_distances(
        forming_forces, _read_run_register(spark, data_dir)
    )


def force_load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the load cycles of every force channel in 100 N bins, for fatigue estimation."""
    return cycles.count_load_cycles(
        get_observations(read_valid_readings(spark, data_dir), FORCES)
    )


def tool_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each work cell's forming tool deflection from its planned height per newton."""
    register = _read_run_register(spark, data_dir)
    paths = read_input(spark, data_dir, "planned_paths")
    positioned_forces = forces.forming_forces_with_position(
        read_valid_readings(spark, data_dir)
    )
    return compliance.tool_compliance(
        designs.with_layer(positioned_forces, register, paths), register
    )
