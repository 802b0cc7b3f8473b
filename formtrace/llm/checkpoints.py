"""Disk-efficient checkpointing of the text operators' intermediate tables.

Tables are written to the shared checkpoint directory, so they survive executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter

from formtrace.sources.files import Location
from formtrace.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row may be several megabytes, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


@contextmanager
def _checkpoint_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer that frees shuffle files after the write instead of waiting for GC."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield rows.write.format("parquet").options(**_PARQUET_OPTIONS)
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame, output_dir: Location | None = None) -> DataFrame:
    """Eagerly checkpoint ``rows`` to a compressed scratch table and return a scan of it."""
    spark = rows.sparkSession
    path = f"{(output_dir or scratch_folder(spark)).uri}/rows"
    with _checkpoint_writer(rows) as writer:
        writer.save(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_bucketed(rows: DataFrame, bucket_col: str) -> DataFrame:
    """Like ``store``, but bucket by ``bucket_col`` so joining or grouping on it needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"formtrace_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _checkpoint_writer(rows) as writer:
        writer.bucketBy(num_buckets, bucket_col).saveAsTable(
            table_name, path=f"{scratch_folder(spark).uri}/rows"
        )
    # Bucketing requires a catalog table, which can be dropped once the scan is resolved.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Checkpoint the decorated step's result and clean up its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return store(step(rows, *args, **kwargs), output_dir)

    return wrapper
