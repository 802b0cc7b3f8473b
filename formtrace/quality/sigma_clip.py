"""Robust mean and standard deviation of each channel, using iterative sigma clipping."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double
from formtrace.operators.groups import concat_with_offsets, pack, split_by_size
from formtrace.operators.joins import lookup_join
from formtrace.schema import CHANNEL_KEY
from formtrace.sources.scratch import materialize

# A single outlier among nine equal values is exactly at 3 sigma. Rounding error must not clip it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12
_STATS_SCHEMA = (
    "kept BIGINT, removed BIGINT, rounds INT, mean_value DOUBLE, stddev_value DOUBLE"
)


def sigma_clipped_stats(observations: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return each channel's mean and population stddev after clipping outliers beyond ``sigmas``.

    Clipping repeats until no outliers remain. Channels that fit in one task are clipped in
    memory. Larger ones need one distributed aggregation per iteration.
    """
    threshold = sigmas * _ROUNDING_TOLERANCE_FACTOR

    @F.pandas_udf(_STATS_SCHEMA)
    def clip(channels: pd.Series) -> pd.DataFrame:
        return _clip_in_memory(channels, threshold)

    small_groups, large_groups = split_by_size(
        observations.select(*CHANNEL_KEY, "value"), CHANNEL_KEY
    )
    clipped = pack(small_groups, CHANNEL_KEY, ["value"]).select(
        *CHANNEL_KEY, clip("value").alias("stats")
    )
    results = [clipped.select(*CHANNEL_KEY, "stats.*")]
    if large_groups is not None:
        results += _clip_distributed(large_groups, threshold)
    return reduce(DataFrame.unionByName, results)


def _clip_in_memory(channels: pd.Series, threshold: float) -> pd.DataFrame:
    values, offsets, lengths = concat_with_offsets(channels)
    # Centre on the median so that a constant channel has a standard deviation of exactly zero.
    medians = values[offsets + lengths // 2]
    values = values - np.repeat(medians, lengths)
    is_inlier = np.ones(len(values), dtype=bool)
    iterations = np.zeros(len(offsets), dtype=np.int32)
    while True:
        inlier_counts = np.add.reduceat(is_inlier, offsets, dtype=np.int64)
        means = np.add.reduceat(np.where(is_inlier, values, 0), offsets) / inlier_counts
        deviations = np.where(is_inlier, values - np.repeat(means, lengths), 0)
        stddevs = np.sqrt(np.add.reduceat(deviations**2, offsets) / inlier_counts)
        is_outlier = np.abs(deviations) > np.repeat(threshold * stddevs, lengths)
        if not is_outlier.any():
            break
        iterations += np.logical_or.reduceat(is_outlier, offsets)
        is_inlier &= ~is_outlier
    return pd.DataFrame(
        {
            "kept": inlier_counts,
            "removed": lengths - inlier_counts,
            "rounds": iterations,
            "mean_value": medians + means,
            "stddev_value": stddevs,
        }
    )


def _clip_distributed(df: DataFrame, threshold: float) -> list[DataFrame]:
    """Clip large channels, tracking only two bounds each since inliers always form an interval."""
    bounds = aggregate(
        df, CHANNEL_KEY, low="min(value)", high="max(value)", total="count(*)"
    )
    bounds = materialize(bounds)
    results = []
    while not bounds.isEmpty():
        stats = aggregate(
            lookup_join(df, bounds, CHANNEL_KEY).where("value BETWEEN low AND high"),
            [*CHANNEL_KEY, "total"],
            kept="count(*)",
            lowest="min(value)",
            highest="max(value)",
            mean_value="IF(min(value) = max(value), min(value), avg(value))",
            stddev_value="stddev_pop(value)",
        )
        margin = f"{double(threshold)} * stddev_value"
        stats = derive(
            materialize(stats),
            low=f"greatest(lowest, nanvl(mean_value - {margin}, NULL))",
            high=f"least(highest, nanvl(mean_value + {margin}, NULL))",
        )
        is_converged = "low = lowest AND high = highest"
        results.append(
            stats.where(is_converged).selectExpr(
                *CHANNEL_KEY,
                "kept",
                "total - kept AS removed",
                f"{len(results)} AS rounds",
                "mean_value",
                "stddev_value",
            )
        )
        bounds = stats.where(f"NOT ({is_converged})").select(
            *CHANNEL_KEY, "low", "high", "total"
        )
    return results
