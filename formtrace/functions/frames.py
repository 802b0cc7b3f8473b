"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Window frames.
SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(partition_cols: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def named(columns: Mapping[str, str]) -> list[str]:
    """Return aliased expressions for ``selectExpr``."""
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def derive_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter on it, which would parse each string
    several times. It cannot inline generator output, so this uses a single-row generator.
    """
    return stack(df, ["*"], [columns])


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, named(columns)))


def stack(
    df: DataFrame, id_cols: Sequence[str], rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each input row into one row per mapping of column names to expressions."""
    structs = (f"struct({', '.join(named(row))})" for row in rows)
    return df.selectExpr(*id_cols, f"inline(array({', '.join(structs)}))")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
