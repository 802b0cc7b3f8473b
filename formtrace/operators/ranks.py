"""Exact ranks and quantiles in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formtrace.functions import EARLIER, WHOLE, aggregate, derive, double, over
from formtrace.operators.groups import split_by_size
from formtrace.operators.joins import lookup_join
from formtrace.sources.scratch import materialize


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` within each group, ascending by ``order_by``.

    Rows are range-partitioned evenly, numbered within each partition and offset by the row counts
    of the preceding partitions. ``order_by`` must be unique within a group.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = materialize(
        derive(
            ordered,
            _slice="spark_partition_id()",
            _number="monotonically_increasing_id()",
        )
    )
    partition_keys = [*keys, "_slice"]
    offsets = aggregate(
        numbered, partition_keys, n="count(*)", first="min(_number)"
    ).selectExpr(
        *partition_keys,
        f"coalesce(sum(n) {over(keys, '_slice', EARLIER)}, 0) - first AS _shift",
        f"sum(n) {over(keys, '_slice', WHOLE)} AS group_size",
    )
    joined = lookup_join(numbered, materialize(offsets), partition_keys)
    return derive(joined, rank="_number + _shift").drop("_slice", "_number", "_shift")


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    id_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Add ``group_size`` and the named exact quantiles of ``column`` to all rows of each group.

    Quantile p interpolates linearly at position p * (n - 1) of the n sorted values. Spark's
    ``percentile`` holds a group in memory, so it is only used for small groups; large ones are
    ranked across tasks. ``id_column`` must uniquely identify the rows within a group.
    """
    small_groups, large_groups = split_by_size(df, keys)
    probabilities = ", ".join(map(double, quantiles.values()))
    result = derive(
        small_groups,
        _all=f"percentile({column}, array({probabilities})) {over(keys)}",
        group_size=f"count(*) {over(keys)}",
    )
    result = derive(
        result, **{name: f"_all[{i}]" for i, name in enumerate(quantiles)}
    ).drop("_all")
    if large_groups is None:
        return result
    group_stats = materialize(
        _quantiles_by_rank(large_groups, keys, column, id_column, quantiles)
    )
    return result.unionByName(lookup_join(large_groups, group_stats, keys))


def _quantiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    id_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    def quantile_expr(probability: float) -> str:
        position = f"{double(probability)} * (group_size - 1)"
        low = f"max(IF(rank = floor({position}), {column}, NULL))"
        high = f"max(IF(rank = ceil({position}), {column}, NULL))"
        fraction = f"max({position} - floor({position}))"
        return (
            f"IF({low} = {high}, {low}, (1 - {fraction}) * {low} + {fraction} * {high})"
        )

    ranked = with_rank(df.select(*keys, column, id_column), keys, [column, id_column])
    quantile_exprs = {
        name: quantile_expr(probability) for name, probability in quantiles.items()
    }
    return aggregate(ranked, [*keys, "group_size"], **quantile_exprs)
