"""Helpers for creating a SparkSession and running job steps."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs require no specific config or session time zone."""
    builder = SparkSession.builder.appName("formtrace").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def heap_per_core(spark: SparkSession) -> int:
    """Return the executor heap available to each task, in bytes, when all cores are busy."""
    sc = spark.sparkContext._jsc.sc()
    if sc.isLocal():
        return spark._jvm.Runtime.getRuntime().maxMemory() // sc.defaultParallelism()
    conf = sc.getConf()
    num_executors = max(1, sc.getExecutorMemoryStatus().size() - 1)
    cores = conf.getInt(
        "spark.executor.cores", max(1, sc.defaultParallelism() // num_executors)
    )
    return (conf.getSizeAsMb("spark.executor.memory", "1g") << 20) // cores


def run_concurrently[R](
    spark: SparkSession, actions: Iterable[Callable[[], R]]
) -> list[R]:
    """Run the actions in a thread pool. The first failure is raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def logged_step(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the Spark job description for the block, and log its duration or failure."""
    sc, start = spark.sparkContext, time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    except Exception:
        _log.error("%s: failed", description)
        raise
    finally:
        sc.setJobDescription(previous_description)
    _log.info("%s: done in %.1f s", description, time.monotonic() - start)
