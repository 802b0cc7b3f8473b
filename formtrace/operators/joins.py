"""Skew-tolerant joins of large DataFrames to run, design or channel lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import aggregate, derive, join_null_safe
from formtrace.sources.scratch import materialize

# Only the most frequent keys are salted. Any other key holds less than 1/10,000 of all rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 16_384
# Hash table overhead per row, excluding its values.
_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table fits the broadcast limit, estimating its size from rows as JSON."""
    row_bytes = f"{_ROW_OVERHEAD_BYTES} + octet_length(to_json(struct(*)))"
    (total_bytes,) = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= settings.broadcast_bytes(table.sparkSession)


class LookupTable:
    """A table with few rows per join key, for joining to arbitrarily skewed DataFrames.

    The table is broadcast if it is small enough. Otherwise skewed keys are salted, and the lookup
    rows for those keys are replicated for each salt. Measuring the size executes the table's plan,
    so pass a materialized table. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = keys
        self._is_small = fits_broadcast(table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to the lookup table.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self._is_small:
            return join_null_safe(df, F.broadcast(self.table), self.keys, how)
        rows_per_salt = settings.task_rows(df.sparkSession)
        salted, replicated = salt_skewed_keys(df, self.table, self.keys, rows_per_salt)
        return join_null_safe(salted, replicated, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` through a single-use ``LookupTable``."""
    return LookupTable(lookup, keys).join(df, how)


def salt_skewed_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs with ``_salt`` as an additional join key.

    For a skewed key, the rows of ``df`` are distributed over salts of at most roughly
    ``rows_per_salt`` rows each, and the rows of ``table`` are replicated for each salt.
    """
    skewed_keys = (
        aggregate(df, keys, _rows="count(*)")
        .filter(f"_rows > {rows_per_salt}")
        .orderBy(F.desc("_rows"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            *keys, f"least(ceil(_rows / {rows_per_salt}), {_MAX_SALTS}) AS _salts"
        )
    )
    salt_counts = F.broadcast(materialize(skewed_keys))

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = join_null_safe(side, salt_counts, keys, "left").fillna(
            {"_salts": 1}
        )
        return derive(with_counts, _salt=salt_expr).drop("_salts")

    # Hashing the partition ID spreads duplicate rows across salts and is stable on task retry.
    return (
        with_salt(df, "pmod(xxhash64(*, spark_partition_id()), _salts)"),
        with_salt(table, "explode(sequence(0L, _salts - 1))"),
    )
