"""Partition once for a chain of transformations and the final write.

A *lane* is an explicitly assigned Spark partition, processed by one task. The lane count scales
with the input size, which keeps task size bounded. The lane ID is stored in a column, and a
transformation that includes it in its keys preserves it and needs no extra shuffle. Each lane spans
only a few table partitions, so tables drop the column and write the rows without repartitioning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import aggregate, floor_to
from formtrace.sources.layouts import Layout, by_run

LANE_COLUMN = "_lane_id"
# Approximate size of one reading in Parquet. Wider rows count as several readings.
_BYTES_PER_READING = 8
# Maximum number of lane groups that run buckets map to. Each run is spread across one group.
_MAX_GROUPS = 8
# Smaller lanes do not justify the task and file overhead.
_MIN_READINGS_PER_LANE = 62_500
# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1
# A table partition is split only if it exceeds 1 / _PIECES_PER_LANE of a lane's capacity.
_PIECES_PER_LANE = 4


@dataclass(frozen=True)
class RowCodec:
    """A compact row encoding for shuffles. Rows are equal if and only if their ``columns`` are.

    ``shorten`` adds the encoded columns, and ``restore`` adds the original columns back. ``unit``
    holds expressions over the output of ``shorten``; rows with equal values are colocated.
    """

    columns: Sequence[str]
    unit: Sequence[str]
    shorten: Callable[[DataFrame], DataFrame] = lambda rows: rows
    restore: Callable[[DataFrame], DataFrame] = lambda rows: rows


def get_lane_keys(rows: DataFrame) -> list[str]:
    """Return the lane column as a list of extra keys, or an empty list if it is absent."""
    return [LANE_COLUMN] if LANE_COLUMN in rows.columns else []


def get_lane_count(rows: DataFrame) -> int:
    """Return the number of lanes recorded in the lane column's metadata."""
    return rows.schema[LANE_COLUMN].metadata["count"]


def repartition_by_lane(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition into lanes by run bucket, colocating each time chunk of a run.

    Does not scan the data. Rows in the same chunk may go to different lanes if they differ in any
    ``extra_keys`` expression.
    """
    spark = rows.sparkSession
    layout = by_run(spark)
    target_lanes = _estimate_lane_count(rows)
    num_groups = min(layout.run_buckets, _MAX_GROUPS, target_lanes)
    group_size = math.ceil(target_lanes / num_groups)
    hash_keys = ", ".join(
        ["run_uuid", floor_to("ts", settings.chunk_ms(spark)), *extra_keys]
    )
    lane = f"{layout.bucket} % {num_groups} * {group_size} + pmod(xxhash64({hash_keys}), {group_size})"
    return _assign_lanes(rows, lane, num_groups * group_size)


def copartition_with(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Apply the partitioning that ``repartition_by_lane`` gave ``reference_df``, if any.

    The two can then be joined without reshuffling ``reference_df``.
    """
    return (
        _assign_lanes(rows, **reference_df.schema[LANE_COLUMN].metadata)
        if get_lane_keys(reference_df)
        else rows
    )


def restore_lane_partitioning(rows: DataFrame) -> DataFrame:
    """Repartition by the lane column, if present, after a shuffle on other keys."""
    return (
        rows.repartitionById(get_lane_count(rows), F.col(LANE_COLUMN))
        if get_lane_keys(rows)
        else rows
    )


class LanePartitioner:
    """Assigns lanes from per-partition row counts, for layouts with many partitions.

    The input must have the layout's partition columns. Small partitions share a lane and large ones
    are split across several, which keeps the number of output files low.
    """

    def __init__(self, df: DataFrame, layout: Layout):
        spark = df.sparkSession
        self._keys = list(layout.columns)
        partition_counts = sorted(aggregate(df, self._keys, _size="count(*)").collect())
        columns = {
            name: [row[name] for row in partition_counts]
            for name in (*self._keys, "_size")
        }
        *columns["_start"], total_rows = accumulate(columns["_size"], initial=0)
        max_lane_rows = settings.lane_rows(spark)
        columns["_pieces"] = [
            math.ceil(n * _PIECES_PER_LANE / max_lane_rows) for n in columns["_size"]
        ]
        schema = pa.schema([(name, pa.int64()) for name in columns])
        self._partitions = F.broadcast(spark.createDataFrame(pa.table(columns, schema)))
        self._share = min(
            max_lane_rows, total_rows // spark.sparkContext.defaultParallelism + 1
        )
        self._count = total_rows // self._share + 1

    def deal(self, df: DataFrame, hash_keys: Sequence[str]) -> DataFrame:
        """Repartition into lanes, colocating rows with equal table partition and ``hash_keys``."""
        offset_expr = f"_start + pmod(xxhash64({', '.join(hash_keys)}), _pieces) * _size DIV _pieces"
        with_sizes_df = df.join(self._partitions, self._keys, "left")
        repartitioned_df = _assign_lanes(
            with_sizes_df, f"({offset_expr}) DIV {self._share}", self._count
        )
        return repartitioned_df.drop("_size", "_start", "_pieces")


def _assign_lanes(rows: DataFrame, lane: str, count: int) -> DataFrame:
    lane_id = F.expr(f"coalesce(int({lane}), 0)")
    lane_col = lane_id.alias(LANE_COLUMN, metadata={"lane": lane, "count": count})
    return restore_lane_partitioning(rows.drop(LANE_COLUMN).select("*", lane_col))


def _estimate_lane_count(rows: DataFrame) -> int:
    """Estimate the lane count from the largest source, using all cores unless it is tiny."""
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())}
    known_sizes = [size for size in sizes if size < _UNKNOWN_BYTES]
    if not known_sizes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_readings = max(known_sizes) / _BYTES_PER_READING
    required_lanes = num_readings / settings.lane_rows(spark)
    parallelism = max(spark.sparkContext.defaultParallelism, 2 * _MAX_GROUPS)
    return math.ceil(
        max(2, required_lanes, min(parallelism, num_readings / _MIN_READINGS_PER_LANE))
    )
