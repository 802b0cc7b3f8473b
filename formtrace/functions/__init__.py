"""Spark SQL expression builders.

Most steps apply the same formula to twelve channels. Passing each formula as a SQL string takes one
JVM call, whereas a tree of ``Column`` objects takes several per node.
"""

from formtrace.functions.frames import (
    EARLIER,
    SO_FAR,
    WHOLE,
    aggregate,
    derive,
    derive_once,
    join_null_safe,
    named,
    over,
    stack,
)
from formtrace.functions.numbers import (
    add_known,
    distance,
    double,
    finite,
    floor_to,
    norm,
    pearson,
)
from formtrace.functions.text import one_of, tidy
from formtrace.functions.time import DAY_MS, epoch_ms, iso_time, utc_date

__all__ = [
    "DAY_MS",
    "EARLIER",
    "SO_FAR",
    "WHOLE",
    "add_known",
    "aggregate",
    "derive",
    "derive_once",
    "distance",
    "double",
    "epoch_ms",
    "finite",
    "floor_to",
    "iso_time",
    "join_null_safe",
    "named",
    "norm",
    "one_of",
    "over",
    "pearson",
    "stack",
    "tidy",
    "utc_date",
]
