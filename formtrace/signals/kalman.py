"""A constant-velocity Kalman filter that stays exact when a series is split into time chunks.

A chunk's effect on the filter state can be summarised without knowing that state (Särkkä and
García-Fernández, "Temporal Parallelization of Bayesian Smoothers", 2021). Chaining the summaries
gives each chunk its initial state, and then all chunks are filtered in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import derive, floor_to
from formtrace.operators.groups import concat_with_offsets, pack, unpack
from formtrace.schema import CHANNEL_KEY
from formtrace.sources.scratch import materialize

_CHUNK_KEY = [*CHANNEL_KEY, "chunk"]
_ESTIMATE_COLUMNS = ("filtered_position", "filtered_velocity")


@dataclass(frozen=True)
class MotionModel:
    """Constant-velocity model of position (mm) and velocity (mm/s). Long gaps reset the filter."""

    measurement_variance: float = 0.01
    initial_velocity_variance: float = 10_000.0
    process_noise: float = 100.0
    max_pause_ms: int = 5000

    def _step(
        self,
        mean: np.ndarray,
        cov: np.ndarray,
        gap_ms: np.ndarray,
        observed: np.ndarray,
    ):
        """Run one predict and update step for a batch of filters.

        Each mean is 2 x k and ``observed`` has k entries: k is 1 for scalars and 3 for affine
        functions of an unknown state. Returns the mean, covariance and standardised innovation.
        """
        dt = gap_ms / 1000
        ones = np.ones_like(dt)
        transition = np.array([[ones, dt], [0 * ones, ones]]).transpose(2, 0, 1)
        noise = np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]).transpose(2, 0, 1)
        mean = transition @ mean
        cov = transition @ cov @ transition.mT + self.process_noise * noise

        innovation = observed - mean[:, 0]
        variance = cov[:, 0, :1] + self.measurement_variance
        gain = (cov[:, :, 0] / variance)[:, :, None]
        mean = mean + gain * innovation[:, None]
        cov = cov - gain * cov[:, None, 0]

        reset = ~(gap_ms <= self.max_pause_ms)
        if reset.any():
            mean[reset, 0], mean[reset, 1], innovation[reset] = observed[reset], 0, 0
            cov[reset] = np.diag(
                [self.measurement_variance, self.initial_velocity_variance]
            )
        return mean, cov, innovation / np.sqrt(variance)

    def filter(self, ts: pd.Series, value: pd.Series, state: pd.Series) -> pd.DataFrame:
        """Filter each chunk from its initial state: flattened (time, mean, covariance), or null."""
        times, offsets, lengths = concat_with_offsets(ts)
        values = np.concatenate(value.to_list())
        initial_states = np.stack(
            [np.full(7, np.nan) if row is None else row for row in state]
        )
        mean = initial_states[:, 1:3, None]
        cov = initial_states[:, 3:].reshape(-1, 2, 2)
        gaps_ms = np.diff(times, prepend=0).astype(float)
        gaps_ms[offsets] = times[offsets] - initial_states[:, 0]
        estimates = np.empty((2, len(times)))
        for active, idx in _iter_step_indices(offsets, lengths):
            mean[active], cov[active], _ = self._step(
                mean[active], cov[active], gaps_ms[idx], values[idx, None]
            )
            estimates[:, idx] = mean[active, :, 0].T
        return pd.DataFrame(
            {
                name: np.split(row, offsets[1:])
                for name, row in zip(_ESTIMATE_COLUMNS, estimates)
            }
        )

    def summarise(self, ts: pd.Series, value: pd.Series) -> pd.Series:
        """Return each chunk's final state in terms of the state s at its first observation.

        The mean is an affine function of s. The squared innovations sum to a quadratic form in
        (s, 1), which captures all information about s in the later observations.
        """
        times, offsets, lengths = concat_with_offsets(ts)
        values = np.concatenate(value.to_list())
        num_chunks = len(offsets)
        mean = np.tile(np.eye(2, 3), (num_chunks, 1, 1))
        cov = np.zeros((num_chunks, 2, 2))
        information = np.zeros((num_chunks, 3, 3))
        for active, idx in _iter_step_indices(offsets + 1, lengths - 1):
            gaps_ms = times[idx] - times[idx - 1]
            observed = np.outer(values[idx], [0, 0, 1])
            mean[active], cov[active], innovation = self._step(
                mean[active], cov[active], gaps_ms, observed
            )
            information[active] += innovation[:, :, None] * innovation[:, None]
        endpoints = [times[offsets], values[offsets], times[offsets + lengths - 1]]
        matrices = [
            matrix.reshape(num_chunks, -1) for matrix in (mean, cov, information)
        ]
        return pd.Series(list(np.column_stack(endpoints + matrices)))

    def chain(self, summaries: pd.Series) -> pd.Series:
        """Chain each channel's chunk summaries and return the final state of every chunk."""
        return summaries.map(lambda chunks: list(self._end_states(chunks)))

    def _end_states(self, summaries: np.ndarray) -> Iterator[np.ndarray]:
        time = np.nan
        mean = np.zeros((2, 1))
        cov = np.zeros((2, 2))
        for summary in summaries:
            endpoints, affine_map, added_cov, information = np.split(
                summary, [3, 9, 13]
            )
            affine_map = affine_map.reshape(2, 3)
            information = information.reshape(3, 3)
            (mean,), (cov,), _ = self._step(
                mean[None], cov[None], endpoints[:1] - time, endpoints[None, 1:2]
            )
            transition = affine_map[:, :2] @ np.linalg.inv(
                np.eye(2) + cov @ information[:2, :2]
            )
            mean = transition @ (mean - cov @ information[:2, 2:]) + affine_map[:, 2:]
            cov = transition @ cov @ affine_map[:, :2].T + added_cov.reshape(2, 2)
            time = endpoints[2]
            yield np.concatenate([[time], mean.ravel(), cov.ravel()])


def kalman_filter(
    observations: DataFrame, model: MotionModel = MotionModel()
) -> DataFrame:
    """Estimate ``filtered_position`` and ``filtered_velocity`` per channel and observation."""
    # Chunks span at least ``max_pause_ms``, so state only ever propagates to the adjacent chunk.
    chunk_ms = max(settings.chunk_ms(observations.sparkSession), model.max_pause_ms)
    df = derive(observations, chunk=floor_to("ts", chunk_ms))
    chunks = materialize(pack(df, _CHUNK_KEY, ["ts", "value"]))
    filter_udf = F.pandas_udf(
        model.filter, ", ".join(f"{name} ARRAY<DOUBLE>" for name in _ESTIMATE_COLUMNS)
    )
    chunks_with_state = chunks.join(
        _compute_initial_states(chunks, model, chunk_ms), _CHUNK_KEY, "left"
    )
    filtered = chunks_with_state.withColumn("out", filter_udf("ts", "value", "state"))
    return unpack(
        filtered.select(*CHANNEL_KEY, "ts", "out.*"),
        CHANNEL_KEY,
        ["ts", *_ESTIMATE_COLUMNS],
    )


def _compute_initial_states(
    chunks: DataFrame, model: MotionModel, chunk_ms: int
) -> DataFrame:
    summarise_udf = F.pandas_udf(model.summarise, "ARRAY<DOUBLE>")
    chain_udf = F.pandas_udf(model.chain, "ARRAY<ARRAY<DOUBLE>>")
    propagating_chunks = chunks.where(
        f"array_max(ts) >= chunk + {chunk_ms - model.max_pause_ms}"
    )
    summaries = propagating_chunks.withColumn("summary", summarise_udf("ts", "value"))
    channels = pack(summaries, CHANNEL_KEY, ["chunk", "summary"])
    chained = channels.withColumn("state", chain_udf("summary"))
    return derive(
        unpack(chained, CHANNEL_KEY, ["chunk", "state"]), chunk=f"chunk + {chunk_ms}"
    )


def _iter_step_indices(
    offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each step i, yield which arrays have an i-th element and those elements' flat indices."""
    active = np.arange(len(offsets))
    for i in range(lengths.max()):
        active = active[lengths[active] > i]
        yield active, offsets[active] + i
