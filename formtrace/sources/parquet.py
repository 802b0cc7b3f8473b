"""Parquet writer options and session settings for writes."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formtrace import settings

# Dictionary-encode only low-cardinality columns. Attempting it on timestamps and measurements
# doubles the write time and saves almost no space.
_DICTIONARY_COLUMNS = (
    "run_uuid",
    "robot_id",
    "design_id",
    "field",
    "sensor_type",
    "channel",
    "date",
)
_OPTIONS = {"parquet.enable.dictionary": False} | {
    f"parquet.enable.dictionary#{column}": True for column in _DICTIONARY_COLUMNS
}
# Parquet v2 pages use delta encoding for sorted timestamps and IDs.
_OPTIONS |= {"parquet.writer.version": "v2", "compression": "zstd"}

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_WRITE_DEFAULTS = {
    # Without this, a job's shuffle files stay on disk until the JVM garbage-collects its plan.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.files.openCostInBytes": "512k",
}
_lock = Lock()
_active_writes: Counter[str] = Counter()
_saved_conf: dict[str, dict[str, str | None]] = {}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with encodings tuned for sensor data."""
    return df.write.format("parquet").options(**_OPTIONS)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce disk usage until the session's last active write finishes.

    User settings are preserved, except for a split size too large for a task to sort in memory.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if not _active_writes[session_id]:
            overrides = _get_write_settings(spark)
            _saved_conf[session_id] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply_conf(spark, overrides)
        _active_writes[session_id] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[session_id] -= 1
            if not _active_writes[session_id]:
                del _active_writes[session_id]
                _apply_conf(spark, _saved_conf.pop(session_id))


def _get_write_settings(spark: SparkSession) -> dict[str, str]:
    overrides = {
        key: value
        for key, value in _WRITE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    max_split_mb = settings.split_mb(spark)
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        > max_split_mb << 20
    ):
        overrides[_SPLIT_BYTES] = f"{max_split_mb}m"
    return overrides


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
