"""Resampling of channels to a fixed time grid, and the analyses that require it."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import (
    aggregate,
    derive,
    finite,
    floor_to,
    one_of,
    over,
    pearson,
    stack,
)
from formtrace.operators.fill import ESTIMATE_EXPRS
from formtrace.operators.groups import pack
from formtrace.operators.pivot import CHANNEL_NUMBER, pivot_channels
from formtrace.operators.series import replicate_to_overlapping_chunks
from formtrace.schema import CHANNEL_KEY, CHANNELS, FORCE_CHANNELS, RUN_KEY

GRID_MS = 250
MAX_INTERPOLATION_GAP_MS = 5000


def interpolate_to_grid(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    grid_ms: int = GRID_MS,
    max_gap_ms: int = MAX_INTERPOLATION_GAP_MS,
) -> DataFrame:
    """Return ``run_uuid, chunk, number, ts, value`` per channel number at multiples of ``grid_ms``.

    Values are interpolated between observations at most ``max_gap_ms`` apart. Each observation
    generates the grid points up to the next one, so longer gaps add no work. All points of a
    run's chunk are generated in one partition, where they can be pivoted without another shuffle.
    """
    channel_numbers = {name: CHANNELS.index(name) for name in channels}
    valid = readings.where(
        f"{finite('value')} AND {one_of(CHANNEL_NUMBER, channel_numbers.values())}"
    )
    chunks = replicate_to_overlapping_chunks(
        pivot_channels(valid, channels), max_gap_ms, max_gap_ms
    )
    observations = stack(
        chunks.repartition("run_uuid", "chunk"),
        ["run_uuid", "chunk", "ts AS ta"],
        (
            {"number": str(number), "a": name}
            for name, number in channel_numbers.items()
        ),
    ).where("a IS NOT NULL")
    window = over(["run_uuid", "chunk", "number"], "ta")
    chunk_end = f"chunk + {settings.chunk_ms(readings.sparkSession) - 1}"
    intervals = derive(
        derive(observations, tb=f"lead(ta) {window}", b=f"lead(a) {window}"),
        first=floor_to(f"greatest(ta, chunk) + {grid_ms - 1}", grid_ms),
        last=f"least(IF(tb - ta <= {max_gap_ms}, tb - 1, ta), {chunk_end})",
    )
    points = derive(
        intervals.where("first <= last"),
        ts=f"explode(sequence(first, last, {grid_ms}L))",
    )
    interpolation_expr = ESTIMATE_EXPRS["linear"].format(a="a", ta="ta", b="b", tb="tb")
    value_expr = f"IF(ts = ta, a, {interpolation_expr}) AS value"
    return points.selectExpr("run_uuid", "chunk", "number", "ts", value_expr)


def resample(
    readings: DataFrame, channels: Sequence[str] = CHANNELS, grid_ms: int = GRID_MS
) -> DataFrame:
    """Return a wide table with a row for each grid point where at least one channel has a value."""
    return aggregate(
        interpolate_to_grid(readings, channels, grid_ms),
        ["run_uuid", "chunk", "ts"],
        **{
            name: f"min(value) FILTER (WHERE number = {CHANNELS.index(name)})"
            for name in channels
        },
    ).drop("chunk")


def downsample(observations: DataFrame, bucket_ms: int = 5000) -> DataFrame:
    """Return the first, last, min, max and mean per channel and time bucket, for line plots."""
    bucket_key = [*CHANNEL_KEY, "bucket_start"]
    df = derive(observations, bucket_start=floor_to("ts", bucket_ms))
    df = derive(
        df, low=f"min(value) {over(bucket_key)}", high=f"max(value) {over(bucket_key)}"
    )
    return aggregate(
        df,
        bucket_key,
        samples="count(*)",
        start_value="min_by(value, ts)",
        end_value="max_by(value, ts)",
        min_value="min(value)",
        max_value="max(value)",
        min_ts="min(ts) FILTER (WHERE value = low)",
        max_ts="min(ts) FILTER (WHERE value = high)",
        mean_value="avg(value)",
    )


def estimate_clock_lag(
    readings: DataFrame, max_lag_ms: int = 1000, min_pairs: int = 10
) -> DataFrame:
    """Cross-correlate ``fz_1`` and ``fz_2``; a positive best lag means robot 2 lags robot 1."""
    max_shift_ms = max_lag_ms // GRID_MS * GRID_MS
    lags = {
        f"shifted_{i}": lag
        for i, lag in enumerate(range(-max_shift_ms, max_shift_ms + 1, GRID_MS))
    }

    def build_lag_expr(lag: int) -> str:
        bound = f"{abs(lag)} {'PRECEDING' if lag < 0 else 'FOLLOWING'}"
        frame = f"RANGE BETWEEN {bound} AND {bound}"
        return f"max(fz_2) {over(['run_uuid', 'chunk'], 'ts', frame)}"

    grid = replicate_to_overlapping_chunks(
        resample(readings, ["fz_1", "fz_2"]), max_shift_ms, max_shift_ms
    )
    shifted = derive(grid, **{name: build_lag_expr(lag) for name, lag in lags.items()})
    pairs = stack(
        shifted.where("own AND fz_1 IS NOT NULL"),
        ["run_uuid", "fz_1"],
        ({"lag_ms": f"{lag}L", "other": name} for name, lag in lags.items()),
    )
    correlations = aggregate(
        pairs.where("other IS NOT NULL"),
        ["run_uuid", "lag_ms"],
        pairs="count(*)",
        correlation=pearson("fz_1", "other"),
    ).where(f"pairs >= {min_pairs} AND correlation IS NOT NULL")
    # Treat correlations that differ only by floating-point error as ties.
    rank_order = "round(abs(correlation), 13) DESC, abs(lag_ms), lag_ms"
    return derive(correlations, is_best=f"row_number() {over(RUN_KEY, rank_order)} = 1")


def force_spectrum(readings: DataFrame, block_size: int = 64) -> DataFrame:
    """Average each force channel's periodogram over its complete blocks of grid points."""
    block_ms = block_size * GRID_MS

    @F.pandas_udf("ARRAY<DOUBLE>")
    def periodogram(blocks: pd.Series) -> pd.Series:
        coefficients = np.fft.rfft(np.stack(blocks.to_list()))[:, 1:]
        return pd.Series(list(np.abs(coefficients) ** 2 / block_size**2))

    points = derive(
        interpolate_to_grid(readings, FORCE_CHANNELS), block=floor_to("ts", block_ms)
    )
    blocks = pack(points, ["run_uuid", "number", "block"], ["ts", "value"])
    powers = blocks.where(f"size(value) = {block_size}").select(
        "run_uuid", "number", F.posexplode(periodogram("value")).alias("i", "power")
    )
    means = aggregate(
        powers, ["run_uuid", "number", "i"], blocks="count(*)", power="avg(power)"
    )
    return means.selectExpr(
        "run_uuid",
        f"array({', '.join(map(repr, CHANNELS))})[number] AS channel",
        "i + 1 AS k",
        f"(i + 1) * 1000D / {block_ms} AS frequency_hz",
        "blocks",
        "power AS mean_power",
    )
