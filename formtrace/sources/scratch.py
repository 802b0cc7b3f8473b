"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss and gives Spark accurate size
statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from formtrace.sources.files import Location, ManagedFolder
from formtrace.sources.parquet import parquet_writer, writing

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return Location(spark, tempfile.gettempdir())


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new shared folder, removed with the enclosing scope or else at application exit."""
    scope = _scope.get()
    folder = ManagedFolder(scope or _get_shared_folder(spark), "formtrace")
    if scope is None:
        folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders created in the block on exit. Required for long-running streams."""
    folder = ManagedFolder(_get_shared_folder(spark), "formtrace")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for reuse in the block; partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark).uri}/rows"
    with writing(spark):
        parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)
