"""Detect recurring and rare force patterns across runs, at every scale the run lengths support.

Sliding windows over each force curve are z-normalised, reduced to segment means (PAA) and encoded
as a word with one letter per segment (SAX; Lin et al., "Experiencing SAX", 2007). Similar shapes
map to the same word, so counting words replaces pairwise window comparison. Words with nearly
identical mean shapes are then clustered into one pattern.
"""

from itertools import count, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, double, finite, norm, over, stack
from formtrace.operators.joins import lookup_join
from formtrace.operators.ranks import with_quantiles
from formtrace.operators.series import replicate_to_overlapping_chunks
from formtrace.schema import FORCE_CHANNELS, FORCES, ROBOT_KEY, ROBOTS, robot_columns
from formtrace.signals.resample import resample
from formtrace.sources.scratch import materialize

_GRID_MS = 500
_PAA_SEGMENTS = 6
# The quartiles of the standard normal distribution separate the letters a to d.
_SAX_BREAKPOINTS = (-0.6745, 0.0, 0.6745)
# In strides. For any oscillation, one of these lags is within 1/13 of a whole number of cycles.
_LAGS = range(1, 13)
# The median of |a - 2 b + c|, and twice the mean of |a - b|, for standard normal noise.
_MEDIAN_RESIDUAL = 0.6745 * 6**0.5
_NOISE_AMPLITUDE_FACTOR = 4 / np.pi**0.5
# The minimum of many estimates is biased low, so lags above 1 are penalised by this factor.
_LAG_MARGIN = 1.5
# The alphabet bounds the group size for these keys: there are only 4096 possible words.
_SCALE_KEY = ["robot_id", "duration_ms"]
_WORD_KEY = [*_SCALE_KEY, "word"]
_SUM_EXPRS = {
    name: f"sum({name})"
    for name in ("n", "swing", *(f"z{i}" for i in range(_PAA_SEGMENTS)))
}
_MEAN_SHAPE_EXPR = (
    f"array({', '.join(f'sum(z{i}) / sum(n)' for i in range(_PAA_SEGMENTS))})"
)


def find_force_patterns(
    readings: DataFrame,
    min_swing: float = 0.03,
    min_recurring_share: float = 0.1,
    max_rare_share: float = 0.002,
    max_merge_distance: float = 0.45,
    novelty_threshold: float = 0.8,
) -> DataFrame:
    """Return one row per robot, duration and pattern, with its frequency and an example.

    ``shape`` is the mean z-normalised window and ``mean_swing`` the mean standard deviation in
    newtons. A window is treated as flat and has no pattern if its swing is below ``min_swing``
    times its mean, or can be explained by the curve's noise averaged over a segment. Shapes are
    compared by RMS distance: 0 if identical, 1.4 if uncorrelated. A word is merged into a more
    frequent one within ``max_merge_distance``.

    ``kind`` is ``recurring`` for patterns in at least ``min_recurring_share`` of the runs. It is
    ``rare`` for those in a single run or at most ``max_rare_share`` of the runs, provided that
    ``novelty``, the distance to the nearest pattern above that frequency, exceeds
    ``novelty_threshold``. Otherwise it is ``occasional``. ``place`` ranks patterns within each
    kind, robot and duration: rare ones by swing, and the others by run count.
    """
    curves, curve_stats = _resample_force_curves(readings)
    windows = lookup_join(
        _build_paa_windows(curves, _paa_segment_lengths(curve_stats)),
        curve_stats,
        ROBOT_KEY,
    )
    per_run = aggregate(
        derive(_with_sax_word(windows, min_swing), n="1L"),
        [*_WORD_KEY, "run_uuid"],
        example="max(struct(swing, run_uuid, ts))",
        **_SUM_EXPRS,
    )
    per_run = materialize(per_run)
    run_counts = materialize(
        aggregate(per_run, _SCALE_KEY, searched="count(DISTINCT run_uuid)")
    )
    words = aggregate(
        per_run.where("word IS NOT NULL"),
        _WORD_KEY,
        runs="count(*)",
        shape=_MEAN_SHAPE_EXPR,
    )

    def cluster_words(words_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = words_pdf.sort_values(["runs", "word"], ascending=[False, True])
        leader_indices = _assign_cluster_leaders(
            np.stack(sorted_pdf["shape"].to_list()), max_merge_distance
        )
        return sorted_pdf[_WORD_KEY].assign(
            leader=sorted_pdf.word.to_numpy()[leader_indices]
        )

    leaders = words.groupBy(*_SCALE_KEY).applyInPandas(
        cluster_words, "robot_id BIGINT, duration_ms BIGINT, word STRING, leader STRING"
    )
    patterns = aggregate(
        derive(lookup_join(per_run, materialize(leaders), _WORD_KEY), word="leader"),
        _WORD_KEY,
        runs="count(DISTINCT run_uuid)",
        occurrences="sum(n)",
        mean_swing="sum(swing) / sum(n)",
        shape=_MEAN_SHAPE_EXPR,
        example_run="max(example).run_uuid",
        example_ts="max(example).ts",
    )
    with_share = derive(
        lookup_join(patterns, run_counts, _SCALE_KEY), run_share="runs / searched"
    )
    is_common = f"runs > 1 AND run_share > {double(max_rare_share)}"
    with_common_shapes = derive(
        with_share,
        common=f"collect_list(IF({is_common}, shape, NULL)) {over(_SCALE_KEY)}",
    )
    distance_expr = f"{norm(f'shape[{i}] - other[{i}]' for i in range(_PAA_SEGMENTS))} / sqrt({_PAA_SEGMENTS})"
    with_novelty = derive(
        with_common_shapes,
        novelty=f"array_min(transform(common, other -> {distance_expr}))",
    )
    kind_expr = f"""CASE WHEN novelty > {double(novelty_threshold)} THEN 'rare'
                    WHEN runs > 1 AND run_share >= {double(min_recurring_share)} THEN 'recurring'
                    ELSE 'occasional' END"""
    classified = derive(with_novelty, kind=kind_expr).drop("searched", "common")
    rank_order = "IF(kind = 'rare', mean_swing, runs) DESC, word"
    return derive(
        classified, place=f"row_number() {over([*_SCALE_KEY, 'kind'], rank_order)}"
    )


def _resample_force_curves(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each robot's resampled force magnitude, and ``points, spacing, noise`` per curve.

    ``spacing`` is the number of points per reading, or 1 if the load cell is faster than the grid.
    """
    force_exprs = (
        {"robot_id": f"{r}L", "f": norm(robot_columns(FORCES, r))} for r in ROBOTS
    )
    curves = stack(
        resample(readings, FORCE_CHANNELS, _GRID_MS), ["run_uuid", "ts"], force_exprs
    )
    curves = materialize(curves.where(finite("f")))
    force_readings = readings.where(readings.field.isin(*FORCES)).where(finite("value"))
    sample_counts = aggregate(
        force_readings, ROBOT_KEY, samples=f"count(DISTINCT field, ts) / {len(FORCES)}"
    )
    curve_sizes = aggregate(curves, ROBOT_KEY, points="count(*)").join(
        sample_counts, [*ROBOT_KEY]
    )
    # Points one stride apart are rarely interpolated from the same reading.
    stride_expr = "ceil(1.5 * points / samples)"
    sampling_stats = materialize(
        derive(curve_sizes, spacing="greatest(points / samples, 1)", stride=stride_expr)
    )
    curve_stats = sampling_stats.join(
        _estimate_noise(curves, sampling_stats), [*ROBOT_KEY], "left"
    )
    return curves, materialize(
        curve_stats.select(*ROBOT_KEY, "points", "spacing", "noise")
    )


def _estimate_noise(curves: DataFrame, sampling_stats: DataFrame) -> DataFrame:
    """Estimate the standard deviation of sensor ``noise`` for each curve with enough points.

    Residuals are second differences at a given lag. Short lags cancel slow trends and lags of whole
    cycles cancel oscillations, while noise is the same at every lag. The estimate therefore uses
    the lag with the lowest median residual; the median is robust to spikes and step changes.
    """
    keys = [*ROBOT_KEY, "lag"]
    residuals = with_quantiles(
        _compute_residuals(curves, sampling_stats),
        keys,
        "residual",
        "at",
        {"median": 0.5},
    )
    lag_stats = aggregate(residuals, keys, n="count(*)", median="max(median)").join(
        sampling_stats, [*ROBOT_KEY]
    )
    # Fraction of the readings' variance that remains after interpolation.
    retained_variance = "(2 + pow(spacing, -2)) / 3"
    stddev_expr = f"median / {double(_MEDIAN_RESIDUAL)} / sqrt({retained_variance})"
    # Lags covering less than a third of a curve too often underestimate the noise by chance.
    return aggregate(
        lag_stats.where("lag = 1 OR 3 * n >= points"),
        ROBOT_KEY,
        noise=f"min(IF(lag = 1, 1, {double(_LAG_MARGIN)}) * {stddev_expr})",
    )


def _compute_residuals(curves: DataFrame, sampling_stats: DataFrame) -> DataFrame:
    """Compute the absolute second difference ``residual`` for each timestamp ``at`` and ``lag``."""
    # Split each curve into interleaved subseries, rescaling time so one stride is one grid step.
    subseries = lookup_join(curves, sampling_stats, ROBOT_KEY).selectExpr(
        *ROBOT_KEY,
        "f",
        "ts AS at",
        f"pmod(ts, stride * {_GRID_MS}) AS strand",
        "stride",
    )
    window_spec = over([*ROBOT_KEY, "strand", "chunk"], "ts")
    overlap_ms = _LAGS[-1] * _GRID_MS
    chunks = replicate_to_overlapping_chunks(
        derive(subseries, ts="(at - strand) DIV stride"), overlap_ms, overlap_ms
    )

    def residual_expr(lag: int) -> str:
        is_contiguous = f"lead(ts, {lag}) {window_spec} - lag(ts, {lag}) {window_spec} = {2 * lag * _GRID_MS}"
        second_difference = (
            f"lag(f, {lag}) {window_spec} - 2 * f + lead(f, {lag}) {window_spec}"
        )
        return f"IF({is_contiguous}, abs({second_difference}), NULL)"

    residual_cols = {f"r{lag}": residual_expr(lag) for lag in _LAGS}
    wide = materialize(
        derive(chunks, **residual_cols)
        .where("own")
        .select(*ROBOT_KEY, "at", *residual_cols)
    )
    unpivot_exprs = ({"lag": str(lag), "residual": f"r{lag}"} for lag in _LAGS)
    return stack(wide, [*ROBOT_KEY, "at"], unpivot_exprs).where(finite("residual"))


def _paa_segment_lengths(curve_stats: DataFrame) -> list[int]:
    """Return lengths in grid points (1, 2, 3, 4, 6, 8, 12, ...) whose windows fit at least two runs."""
    run_lengths = aggregate(curve_stats, ["run_uuid"], points="max(points)")
    longest_runs = run_lengths.orderBy("points", ascending=False).limit(2)
    (max_window_points,) = longest_runs.selectExpr("coalesce(min(points), 0)").first()
    candidate_lengths = (base << exponent for exponent in count() for base in (2, 3))
    return [
        1,
        *takewhile(
            lambda length: length * _PAA_SEGMENTS <= max_window_points,
            candidate_lengths,
        ),
    ]


def _build_paa_windows(curves: DataFrame, segment_lengths: list[int]) -> DataFrame:
    """Build all gap-free sliding windows, with the mean force per segment in ``p0, p1, ...``."""
    lengths_sql = ", ".join(f"{length * _GRID_MS}L" for length in segment_lengths)
    exploded = derive(curves, part_ms=f"explode(array({lengths_sql}))")
    bucketed = derive(exploded, start="ts - pmod(ts, part_ms)")
    segments = aggregate(bucketed, [*ROBOT_KEY, "part_ms", "start"], f="avg(f)")
    # Rescale time to one grid step per segment, so all window lengths need the same chunk overlap.
    rescaled = derive(segments, ts=f"start DIV part_ms * {_GRID_MS}")
    window_spec = over([*ROBOT_KEY, "part_ms", "chunk"], "start")
    windows = derive(
        replicate_to_overlapping_chunks(
            rescaled, back_ms=_GRID_MS, ahead_ms=_GRID_MS * (_PAA_SEGMENTS - 1)
        ),
        ts="start",
        duration_ms=f"lead(start, {_PAA_SEGMENTS - 1}) {window_spec} + part_ms - start",
        **{f"p{i}": f"lead(f, {i}) {window_spec}" for i in range(_PAA_SEGMENTS)},
    )
    return windows.where(f"duration_ms = part_ms * {_PAA_SEGMENTS}")


def _with_sax_word(windows: DataFrame, min_swing: float) -> DataFrame:
    """Add the SAX ``word`` (null for flat windows) and drop consecutive duplicate words."""
    segment_cols = [f"p{i}" for i in range(_PAA_SEGMENTS)]
    df = derive(windows, level=f"({' + '.join(segment_cols)}) / {_PAA_SEGMENTS}")
    df = derive(
        df,
        swing=f"{norm(f'{col} - level' for col in segment_cols)} / sqrt({_PAA_SEGMENTS})",
    )
    df = derive(
        df,
        **{f"z{i}": f"try_divide(p{i} - level, swing)" for i in range(_PAA_SEGMENTS)},
    )
    letter_exprs = (
        f"chr(ascii('a') + {' + '.join(f'int(z{i} > {double(cutoff)})' for cutoff in _SAX_BREAKPOINTS)})"
        for i in range(_PAA_SEGMENTS)
    )
    segment_noise = f"noise / sqrt(greatest(part_ms / {_GRID_MS} / spacing, 1))"
    has_signal = f"swing > greatest({double(min_swing)} * level, {double(_NOISE_AMPLITUDE_FACTOR)} * {segment_noise})"
    df = derive(df, word=f"IF({has_signal}, concat({', '.join(letter_exprs)}), NULL)")
    window_spec = over([*ROBOT_KEY, "part_ms", "chunk"], "ts")
    is_duplicate = (
        f"word <=> lag(word) {window_spec} AND ts - part_ms <=> lag(ts) {window_spec}"
    )
    return derive(df, repeats=is_duplicate).where("own AND NOT repeats")


def _assign_cluster_leaders(shapes: np.ndarray, max_distance: float) -> np.ndarray:
    """Return the index of the first cluster leader within ``max_distance`` of each shape."""
    leader_indices = np.full(len(shapes), -1)
    for i, shape in enumerate(shapes):
        if leader_indices[i] < 0:
            is_near = np.sqrt(((shapes - shape) ** 2).mean(axis=1)) <= max_distance
            leader_indices[is_near & (leader_indices < 0)] = i
    return leader_indices
