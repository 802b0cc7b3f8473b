"""Metrics for comparing fill policies."""

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, distance, stack
from formtrace.operators.fill import ESTIMATE_EXPRS, GapFiller
from formtrace.operators.motion import unpivot_by_robot
from formtrace.operators.pivot import pivot_channels
from formtrace.operators.series import StepSums, previous_column_names, with_neighbours
from formtrace.schema import (
    AXES,
    CHANNEL_KEY,
    CHANNELS,
    POSITION_CHANNELS,
    ROBOTS,
    RUN_KEY,
    robot_columns,
)
from formtrace.sources.lanes import repartition_by_lane

# These policies fill every gap, so they produce a continuous path.
_FULL_COVERAGE_POLICIES = ("midpoint", "carry_forward", "linear", "first_value_mean")


def compute_leave_one_out_errors(observations: DataFrame) -> DataFrame:
    """Estimate each observation from its two neighbours; return errors per channel and policy."""
    neighbours = with_neighbours(
        observations, CHANNEL_KEY, ["ts", "value"], before=1, after=1
    )
    placeholders = {
        "a": "previous_value",
        "ta": "previous_ts",
        "b": "next_value",
        "tb": "next_ts",
    }
    errors = derive(
        neighbours.filter("previous_ts IS NOT NULL AND next_ts IS NOT NULL"),
        **{
            policy: f"abs({sql.format(**placeholders)} - value)"
            for policy, sql in ESTIMATE_EXPRS.items()
        },
    )
    metrics = {
        "mean_error": "avg({0})",
        "rms_error": "sqrt(avg({0} * {0}))",
        "max_error": "max({0})",
    }
    summary = aggregate(
        errors,
        ["robot_id", "field"],
        n="count(*)",
        **{
            f"{p}_{name}": sql.format(p)
            for p in ESTIMATE_EXPRS
            for name, sql in metrics.items()
        },
    )
    policy_rows = (
        {
            "policy": f"'{p}'",
            "estimates": "n",
            **{name: f"{p}_{name}" for name in metrics},
        }
        for p in ESTIMATE_EXPRS
    )
    return stack(summary, ["robot_id", "field"], policy_rows)


def fill_coverage(readings: DataFrame) -> DataFrame:
    """Count the wide-table cells that were ``measured`` rather than filled, per run and channel.

    For ``lead_in_ms`` after the run's start and ``lead_out_ms`` before its end, a filled column
    can only repeat one value. Both are null for a channel with no observations.
    """
    channel_aggs = {}
    for name in CHANNELS:
        observed_at = f"IF(nanvl({name}, NULL) IS NULL, NULL, ts)"
        channel_aggs |= {
            f"{f}_{name}": f"{f}({observed_at})" for f in ("count", "min", "max")
        }
    run_aggs = {"cells": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
    channel_rows = (
        {
            "channel": f"'{name}'",
            "cells": "cells",
            "measured": f"count_{name}",
            "measured_share": f"count_{name} / cells",
            "lead_in_ms": f"min_{name} - first_ts",
            "lead_out_ms": f"last_ts - max_{name}",
        }
        for name in CHANNELS
    )
    run_stats = aggregate(pivot_channels(readings), RUN_KEY, **run_aggs, **channel_aggs)
    return stack(run_stats, RUN_KEY, channel_rows)


def compute_distance_by_policy(readings: DataFrame) -> DataFrame:
    """Compute each robot's path length under every full-coverage fill policy in a single pass."""
    outputs = {
        f"{p}_{c}": (p, c) for p in _FULL_COVERAGE_POLICIES for c in POSITION_CHANNELS
    }
    filled = GapFiller(outputs)(
        pivot_channels(repartition_by_lane(readings), POSITION_CHANNELS)
    )
    position_columns = {
        f"{p}_{r}": robot_columns(AXES, r, f"{p}_")
        for p in _FULL_COVERAGE_POLICIES
        for r in ROBOTS
    }
    step_distances = {
        name: distance(columns, previous_column_names(columns))
        for name, columns in position_columns.items()
    }
    return unpivot_by_robot(
        StepSums(RUN_KEY, list(outputs), step_distances)(filled),
        *_FULL_COVERAGE_POLICIES,
    )
