"""Change point detection for force curves using binary segmentation.

A segment is split at the point that most reduces the sum of squared errors (SSE), provided the
gain exceeds a given fraction of the whole curve's SSE. At 0.1, a curve has at most nine splits.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, double, stack
from formtrace.operators.groups import pack, split_by_size, unpack
from formtrace.operators.joins import lookup_join
from formtrace.operators.series import with_running_aggregates
from formtrace.schema import ROBOT_KEY
from formtrace.sources.scratch import materialize


def detect_level_segments(
    forces: DataFrame, min_samples: int = 5, min_gain_ratio: float = 0.1
) -> DataFrame:
    """Return ``start_ts, end_ts, samples, mean_force`` for each segment of each robot's curve.

    Curves that fit in one task are segmented in memory; longer ones use distributed prefix sums.
    """

    @F.pandas_udf("ARRAY<BIGINT>")
    def label_segments(curves: pd.Series) -> pd.Series:
        return curves.map(
            lambda curve: _label_in_memory(curve, min_samples, min_gain_ratio)
        )

    short_series, long_series = split_by_size(
        forces.select(*ROBOT_KEY, "ts", "f"), ROBOT_KEY
    )
    curves = pack(short_series, ROBOT_KEY, ["ts", "f"]).withColumn(
        "segment", label_segments("f")
    )
    labelled = unpack(curves, ROBOT_KEY, ["ts", "f", "segment"])
    if long_series is not None:
        labelled = labelled.unionByName(
            _label_distributed(long_series, min_samples, min_gain_ratio)
        )
    return aggregate(
        labelled,
        [*ROBOT_KEY, "segment"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        samples="count(*)",
        mean_force="avg(f)",
    ).drop("segment")


def _label_in_memory(
    curve: np.ndarray, min_samples: int, min_gain_ratio: float
) -> np.ndarray:
    """Label each sample with the start index of its segment."""
    # Subtract the minimum so that a constant curve has a cost of exactly zero.
    curve = curve - curve.min()
    min_gain = min_gain_ratio * curve.var() * len(curve)
    prefix_sums = np.append(0, np.cumsum(curve))
    labels = np.zeros(len(curve), dtype=np.int64)
    pending = [(0, len(curve))]
    while pending:
        low, high = pending.pop()
        splits = np.arange(low + min_samples, high - min_samples + 1)
        n_left, n_right = splits - low, high - splits
        contrast = (prefix_sums[splits] - prefix_sums[low]) * n_right - (
            prefix_sums[high] - prefix_sums[splits]
        ) * n_left
        gains = contrast * contrast / (n_left * n_right) / (high - low)
        if len(splits) and gains.max() > min_gain:
            best_split = splits[gains.argmax()]
            labels[best_split:high] = best_split
            pending += [(low, best_split), (best_split, high)]
    return labels


def _label_distributed(
    forces: DataFrame, min_samples: int, min_gain_ratio: float
) -> DataFrame:
    """Label samples by iteratively splitting segments, each covering ``low.n < n <= high.n``."""
    min_gain_expr = f"{double(min_gain_ratio)} * var_pop(f) * count(*)"
    curve_stats = materialize(
        aggregate(forces, ROBOT_KEY, least="min(f)", needed=min_gain_expr)
    )
    prefix_sums = with_running_aggregates(
        lookup_join(forces, curve_stats, ROBOT_KEY),
        ROBOT_KEY,
        sums={"n": "1L", "total": "f - least"},
    )
    prefix_sums = materialize(prefix_sums.drop("least"))
    root_exprs = {
        "low": "struct(0L AS n, 0D AS total)",
        "high": "max(struct(n, total))",
        "open": "true",
    }
    segments = materialize(aggregate(prefix_sums, ROBOT_KEY, **root_exprs))
    while not segments.where("open").isEmpty():
        segments = materialize(_cut_once(prefix_sums, segments, min_samples))
    return _join_samples_to_segments(prefix_sums, segments).selectExpr(
        *ROBOT_KEY, "ts", "f", "low.n AS segment"
    )


def _cut_once(
    prefix_sums: DataFrame, segments: DataFrame, min_samples: int
) -> DataFrame:
    """Split each open segment at its best split point, or close it if the gain is too small."""
    n_left = "double(n - low.n)"
    n_right = "double(high.n - n)"
    contrast = f"((total - low.total) * {n_right} - (high.total - total) * {n_left})"
    gain = f"{contrast} * {contrast} / ({n_left} * {n_right}) / (high.n - low.n)"
    best_splits = aggregate(
        _join_samples_to_segments(prefix_sums, segments.where("open")).where(
            f"least({n_left}, {n_right}) >= {min_samples}"
        ),
        [*ROBOT_KEY, "low", "needed"],
        best=f"min(struct(-{gain} AS cost, struct(n, total) AS cut))",
    )
    accepted_splits = best_splits.where("-best.cost > needed").select(
        *ROBOT_KEY, "low", "best.cut"
    )
    child_bounds = [
        {"low": "low", "high": "coalesce(cut, high)"},
        {"low": "cut", "high": "high"},
    ]
    joined = segments.join(accepted_splits, [*ROBOT_KEY, "low"], "left")
    return stack(joined, [*ROBOT_KEY, "cut IS NOT NULL AS open"], child_bounds).where(
        "low IS NOT NULL"
    )


def _join_samples_to_segments(prefix_sums: DataFrame, segments: DataFrame) -> DataFrame:
    return lookup_join(prefix_sums, segments, ROBOT_KEY).where(
        "n > low.n AND n <= high.n"
    )
