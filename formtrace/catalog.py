"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formtrace.learning import queries as learning
from formtrace.mechanics import queries as mechanics
from formtrace.plans import queries as plans
from formtrace.quality import queries as quality
from formtrace.signals import queries as signals
from formtrace.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, signals, mechanics, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
