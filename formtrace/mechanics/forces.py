"""Time series analysis of the forces within a run."""

from pyspark.sql import DataFrame

from formtrace.functions import (
    EARLIER,
    SO_FAR,
    aggregate,
    derive,
    distance,
    double,
    floor_to,
    norm,
    over,
)
from formtrace.operators.motion import unpivot_by_robot
from formtrace.operators.readings import (
    all_not_null,
    filter_forming_robot,
    pivot_samples,
)
from formtrace.operators.series import (
    StepSums,
    replicate_to_overlapping_chunks,
    previous_column_names,
    with_running_aggregates,
    with_time_span,
)
from formtrace.operators.stretches import Sessionizer
from formtrace.schema import (
    AXES,
    CHANNELS,
    FORCES,
    ROBOT_KEY,
    ROBOTS,
    RUN_KEY,
    robot_columns,
)

PHASES = 10


def with_nearest_position(readings: DataFrame, tolerance_ms: int = 1000) -> DataFrame:
    """As-of join each force sample to its robot's nearest position within ``tolerance_ms``.

    Ties resolve to the earlier position.
    """
    samples = pivot_samples(readings).selectExpr(
        *ROBOT_KEY,
        "ts",
        f"{norm(FORCES)} AS f",
        f"IF({all_not_null(AXES)}, struct(ts AS position_ts, x, y, z), NULL) AS position",
    )
    partition_cols = [*ROBOT_KEY, "chunk"]
    candidates = derive(
        replicate_to_overlapping_chunks(samples, tolerance_ms, tolerance_ms),
        earlier=f"last(position, true) {over(partition_cols, 'ts', SO_FAR)}",
        later=f"last(position, true) {over(partition_cols, 'ts DESC', SO_FAR)}",
    )
    gap_before = "ts - earlier.position_ts"
    gap_after = "later.position_ts - ts"
    matched = derive(
        candidates.filter("own AND f IS NOT NULL"),
        nearest=f"""CASE WHEN {gap_before} <= least({gap_after}, {tolerance_ms}) THEN earlier
                         WHEN {gap_after} <= {tolerance_ms} THEN later END""",
    )
    return matched.select(*ROBOT_KEY, "ts", "f", "nearest.*")


def forming_forces_with_position(readings: DataFrame) -> DataFrame:
    """Return the forming robot's force samples that have a matching position."""
    return with_nearest_position(filter_forming_robot(readings)).filter(
        "position_ts IS NOT NULL"
    )


def _with_shifted_copies(forces: DataFrame, shift_ms: int) -> DataFrame:
    """Emit each sample twice: with ``at = ts`` (``echo = 0``) and shifted by ``shift_ms`` (``echo = 1``).

    Spark recomputes a sliding window frame for each row, which is 500 times the work at 100 Hz.
    When time is bucketed into blocks of the window length, each frame is a suffix of one block
    plus a prefix of the next. The shifted copies put both parts in the same ``block``, where each
    can be computed as a running aggregate.
    """
    replicated = derive(
        derive(forces, echo="explode(array(0, 1))"), at=f"ts + echo * {shift_ms}"
    )
    return derive(replicated, block=floor_to("at", abs(shift_ms)))


def with_future_peak(forces: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Add ``coming_peak``, the maximum ``f`` in ``(ts, ts + window_ms]``, or null if there is none."""
    partition_cols = [*ROBOT_KEY, "block"]
    current_block_max = (
        f"max(IF(echo = 0, f, NULL)) {over(partition_cols, 'at DESC, echo', EARLIER)}"
    )
    next_block_max = (
        f"max(IF(echo = 1, f, NULL)) {over(partition_cols, 'at, echo DESC', SO_FAR)}"
    )
    replicated = _with_shifted_copies(forces, -window_ms)
    peaks = derive(
        replicated, coming_peak=f"greatest({current_block_max}, {next_block_max})"
    )
    return peaks.filter("echo = 0").selectExpr(*forces.columns, "coming_peak")


def rolling_stats(forces: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Add the count, mean, max and sample standard deviation of ``f`` over ``[ts - window_ms, ts]``."""
    df = _with_shifted_copies(forces, window_ms)
    window_parts = {
        "old": ("echo = 1", "at DESC, echo DESC"),
        "new": ("echo = 0", "at, echo"),
    }
    agg_funcs = {"n": "count", "mean": "avg", "var": "var_pop", "max": "max"}
    partial_aggs = {
        f"{stat}_{part}": f"{agg_func}(IF({condition}, f, NULL)) "
        f"{over([*ROBOT_KEY, 'block'], order_by, SO_FAR)}"
        for part, (condition, order_by) in window_parts.items()
        for stat, agg_func in agg_funcs.items()
    }
    df = derive(derive(df, **partial_aggs).filter("echo = 0"), samples="n_old + n_new")
    mean_delta = "coalesce(mean_old - mean_new, 0)"
    variance_correction = f"{mean_delta} * {mean_delta} * n_new / samples"
    sum_of_squares = (
        f"n_new * var_new + n_old * (coalesce(var_old, 0) + {variance_correction})"
    )
    return df.selectExpr(
        *forces.columns,
        "samples",
        f"mean_new + {mean_delta} * n_old / samples AS mean_force",
        "greatest(max_old, max_new) AS max_force",
        f"sqrt(try_divide({sum_of_squares}, samples - 1)) AS stddev_force",
    )


def overload_episodes(
    forces: DataFrame, high_threshold: float = 1500, low_threshold: float = 1300
) -> DataFrame:
    """Detect overloads with hysteresis: start above ``high_threshold``, end below ``low_threshold``."""
    overload_expr = f"""CASE WHEN f > {double(high_threshold)} THEN true
                        WHEN f < {double(low_threshold)} THEN false END"""
    states = with_running_aggregates(
        forces.select(*ROBOT_KEY, "ts", "f"),
        ROBOT_KEY,
        latest={"overload": overload_expr},
    )
    sessionizer = Sessionizer(
        ROBOT_KEY, {"samples": "sum", "peak_force": "max"}, state=["overload"]
    )
    return sessionizer(
        derive(states, samples="1", peak_force="f"), keep="overload"
    ).selectExpr(
        *ROBOT_KEY,
        "start_ts",
        "end_ts",
        "samples",
        "peak_force",
        "NOT is_last AS recovered",
    )


def compute_phase_means(forces: DataFrame) -> DataFrame:
    """Compute ``mean_force`` for ten equal time phases between a robot's first and last sample."""
    forces_with_span = with_time_span(forces.select(*ROBOT_KEY, "ts", "f"), ROBOT_KEY)
    phase_expr = (
        f"int({PHASES} * (ts - first_ts) DIV (last_ts - first_ts + 1)) AS phase"
    )
    return aggregate(forces_with_span, [*ROBOT_KEY, phase_expr], mean_force="avg(f)")


def compute_tool_balance(wide_df: DataFrame) -> DataFrame:
    """Compute the tool gap, net force on the sheet and support ratio at each timestamp."""
    net_exprs = {f"net_{field}": f"{field}_1 + {field}_2" for field in FORCES}
    return wide_df.selectExpr(
        "run_uuid",
        "ts",
        f"{distance(robot_columns(AXES, 1), robot_columns(AXES, 2))} AS tool_gap",
        *(f"{expr} AS {name}" for name, expr in net_exprs.items()),
        f"{norm(net_exprs.values())} AS net_force",
        f"try_divide({norm(robot_columns(FORCES, 2))}, {norm(robot_columns(FORCES, 1))}) AS support_ratio",
    )


def mechanical_work(wide_df: DataFrame) -> DataFrame:
    """Compute work (J) and time-weighted mean force per run and robot with the trapezoidal rule."""
    step_exprs = {"duration": "ts - previous_ts"}
    for robot in ROBOTS:
        force_cols, position_cols = robot_columns(FORCES, robot), robot_columns(
            AXES, robot
        )
        work = " + ".join(
            f"({f} + previous_{f}) / 2 * ({p} - previous_{p})"
            for f, p in zip(force_cols, position_cols)
        )
        step_exprs[f"net_work_j_{robot}"] = f"({work}) / 1000"
        step_exprs[f"gross_work_j_{robot}"] = f"abs({work}) / 1000"
        mean_force = (
            f"({norm(force_cols)} + {norm(previous_column_names(force_cols))}) / 2"
        )
        step_exprs[f"impulse_{robot}"] = f"{mean_force} * (ts - previous_ts)"
    totals = StepSums(RUN_KEY, ["ts", *CHANNELS], step_exprs)(wide_df)
    run_stats = derive(
        totals, **{f"time_mean_force_{r}": f"impulse_{r} / duration" for r in ROBOTS}
    )
    return unpivot_by_robot(run_stats, "net_work_j", "gross_work_j", "time_mean_force")
