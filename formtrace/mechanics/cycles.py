"""Rainflow counting of load cycles, used to estimate the fatigue of tools and load cells.

Under the four-point rule, two turning points within the range of their two neighbours form a full
cycle and are removed. Removal order does not matter, so time chunks are counted independently and
only their residues, typically a dozen values each, are merged per channel.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double
from formtrace.operators.groups import pack
from formtrace.operators.series import with_chunk
from formtrace.schema import CHANNEL_KEY
from formtrace.sources.scratch import materialize


def count_load_cycles(readings: DataFrame, bin_width: float = 100) -> DataFrame:
    """Return full and half cycle counts and the maximum range per channel and range bin."""
    chunks = pack(with_chunk(readings), [*CHANNEL_KEY, "chunk"], ["ts", "value"])
    chunk_cycles = materialize(_with_cycle_counts(chunks.drop("ts")))
    residues = derive(
        pack(chunk_cycles, CHANNEL_KEY, ["chunk", "residue"]), value="flatten(residue)"
    )
    channel_cycles = materialize(
        _with_cycle_counts(residues.select(*CHANNEL_KEY, "value"))
    )

    def explode_cycles(df: DataFrame, ranges_expr: str, is_full: bool) -> DataFrame:
        exploded = df.selectExpr(*CHANNEL_KEY, f"explode({ranges_expr}) AS size")
        return derive(exploded, is_full=str(is_full))

    half_cycle_ranges = "transform(slice(residue, 2, size(residue)), (point, i) -> abs(point - residue[i]))"
    return aggregate(
        explode_cycles(chunk_cycles, "ranges", True)
        .union(explode_cycles(channel_cycles, "ranges", True))
        .union(explode_cycles(channel_cycles, half_cycle_ranges, False)),
        [*CHANNEL_KEY, f"floor(size / {double(bin_width)}) AS range_class"],
        full_cycles="count_if(is_full)",
        half_cycles="count_if(NOT is_full)",
        max_range="max(size)",
    )


def _with_cycle_counts(df: DataFrame) -> DataFrame:
    @F.pandas_udf("ranges ARRAY<DOUBLE>, residue ARRAY<DOUBLE>")
    def count_cycles(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(rainflow, values), columns=["ranges", "residue"])

    return df.select("*", F.inline(F.array(count_cycles("value")))).drop("value")


def rainflow(values: np.ndarray) -> tuple[list[float], list[float]]:
    """Return the full-cycle ranges and the residual turning points."""
    values = values[np.r_[True, values[1:] != values[:-1]]]
    is_rising = values[1:] > values[:-1]
    is_turning_point = np.ones(len(values), bool)
    is_turning_point[1:-1] = is_rising[1:] != is_rising[:-1]
    ranges, residue = [], []
    for d in values[is_turning_point].tolist():
        while len(residue) >= 3:
            a, b, c = residue[-3:]
            if min(b, c) < min(a, d) or max(b, c) > max(a, d):
                break
            ranges.append(abs(b - c))
            del residue[-2:]
        residue.append(d)
    return ranges, residue
