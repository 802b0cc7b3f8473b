"""Performance tuning settings, read from the Spark session config. They do not affect results."""

from pyspark.sql import SparkSession

from formtrace.session import heap_per_core

CHUNK_MILLIS = "spark.formtrace.chunkMillis"
TASK_ROWS = "spark.formtrace.taskRows"
LANE_ROWS = "spark.formtrace.laneRows"
SPLIT_MEGABYTES = "spark.formtrace.splitMegabytes"
BROADCAST_BYTES = "spark.formtrace.broadcastBytes"
RUN_BUCKETS = "spark.formtrace.runBuckets"
PERIOD_MILLIS = "spark.formtrace.periodMillis"
STREAM_PERIOD_MILLIS = "spark.formtrace.streamPeriodMillis"

# Heap budget per reading in a lane. Chained aggregations and sorts buffer the reading at the same
# time, they get only about half of the heap, and lane sizes are skewed.
_HEAP_BYTES_PER_READING = 3000
# Heap bytes per byte of an input split. Sorting a reading takes 20 times its size on disk.
_SPLIT_HEAP_FACTOR = 50


def _get_positive_int(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value


def chunk_ms(spark: SparkSession) -> int:
    """Return the duration of a time series chunk, which bounds the rows per window partition."""
    return _get_positive_int(spark, CHUNK_MILLIS, 600_000)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task; larger groups are split across tasks."""
    return _get_positive_int(spark, TASK_ROWS, 250_000)


def lane_rows(spark: SparkSession) -> int:
    """Return the target readings per task for chained steps; the default depends on heap size."""
    capacity_rows = heap_per_core(spark) // _HEAP_BYTES_PER_READING
    return _get_positive_int(
        spark, LANE_ROWS, min(max(capacity_rows, 100_000), 1_000_000)
    )


def split_mb(spark: SparkSession) -> int:
    """Return the maximum input split per write task in MB, by default sized to sort in memory."""
    capacity_mb = heap_per_core(spark) // (_SPLIT_HEAP_FACTOR << 20)
    return _get_positive_int(spark, SPLIT_MEGABYTES, min(max(capacity_mb, 1), 16))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which is compared with a lookup table's measured size."""
    return _get_positive_int(spark, BROADCAST_BYTES, 32 * 1024 * 1024)


def run_buckets(spark: SparkSession) -> int:
    """Return the number of run buckets per period for a new or fully overwritten table."""
    return _get_positive_int(spark, RUN_BUCKETS, 8)


def period_ms(spark: SparkSession) -> int:
    """Return the partition time span for batch writes. Corrections rewrite whole partitions."""
    return _get_positive_int(spark, PERIOD_MILLIS, 7 * 86_400_000)


def stream_period_ms(spark: SparkSession) -> int:
    """Return the partition time span for streams. Micro-batches rewrite whole partitions."""
    return _get_positive_int(spark, STREAM_PERIOD_MILLIS, 3_600_000)
