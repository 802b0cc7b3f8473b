"""Helpers to pack bounded-size groups into arrays for NumPy and to separate oversized groups."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from formtrace import settings
from formtrace.functions import aggregate
from formtrace.operators.joins import LookupTable
from formtrace.sources.scratch import materialize


def split_by_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none)."""
    df = materialize(df)
    sizes = aggregate(df, keys, n="count(*)")
    oversized_keys = materialize(
        sizes.filter(f"n > {settings.task_rows(df.sparkSession)}").drop("n")
    )
    if oversized_keys.isEmpty():
        return df, None
    oversized_lookup = LookupTable(oversized_keys, keys)
    return oversized_lookup.join(df, "left_anti"), materialize(
        oversized_lookup.join(df, "left_semi")
    )


def pack(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collect each group into one row with an array per column, all sorted by the first column.

    The caller must bound the group size, either by time chunk or with ``split_by_size``.
    """
    sorted_structs = f"sort_array(collect_list(struct({', '.join(columns)})))"
    packed = aggregate(df.repartition(*keys), keys, _members=sorted_structs)
    return packed.selectExpr(*keys, *(f"_members.{name} AS {name}" for name in columns))


def unpack(packed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Explode array columns back into rows; the inverse of ``pack``."""
    return packed.selectExpr(*keys, f"inline(arrays_zip({', '.join(columns)}))")


def concat_with_offsets(
    arrays: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated arrays with their offsets and lengths, to vectorize across groups."""
    arrays = list(arrays)
    lengths = np.array([len(array) for array in arrays])
    return np.concatenate(arrays), np.cumsum(lengths) - lengths, lengths
