"""Partition directory layouts for tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from formtrace import settings
from formtrace.functions import derive
from formtrace.sources.files import Location


@dataclass(frozen=True)
class Layout:
    """Partitioning by ``period_id=<n>/run_bucket=<n>``, with each file sorted by ``order``.

    The bucket is a hash of the run ID, so single-run reads can prune partitions. The period is
    derived from ``time``, a SQL expression in epoch milliseconds, so updates only rewrite the
    affected periods. Without ``time``, the table is partitioned by bucket only.
    """

    run_buckets: int
    order: Sequence[str] = ()
    time: str | None = None
    period_ms: int | None = None

    @property
    def bucket(self) -> str:
        return f"pmod(xxhash64(run_uuid), {self.run_buckets})"

    def period(self, ts: str) -> str:
        return f"coalesce(floor({ts} / {self.period_ms}), 0)"

    @property
    def columns(self) -> dict[str, str]:
        """Partition column names mapped to their SQL expressions."""
        period_columns = {"period_id": self.period(self.time)} if self.time else {}
        return period_columns | {"run_bucket": self.bucket}

    @property
    def partition(self) -> str:
        """SQL expression that builds a row's relative partition path from its partition columns."""
        parts = ", ".join(f"concat('{name}=', {name})" for name in self.columns)
        return f"concat_ws('/', {parts})"

    def place(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return derive(df, **self.columns)

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance by them; Spark splits skewed partitions."""
        return self.place(df).hint("rebalance", *self.columns)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition paths that ``df`` would be written to."""
        return self.partitions_of_placed(self.place(df))

    def partitions_of_placed(self, df: DataFrame) -> set[str]:
        """Return the partition paths of a DataFrame that already has the partition columns."""
        partition_values = df.select(*self.columns)
        return {
            name
            for (name,) in partition_values.distinct()
            .selectExpr(self.partition)
            .collect()
        }

    def partitions_in(
        self, folder: Location, candidates: Iterable[str] | None = None
    ) -> set[str]:
        """List the existing partitions in ``folder``, checking only ``candidates`` if given."""
        partition_glob = "/".join(f"{name}=*" for name in self.columns)
        return folder.matches([partition_glob] if candidates is None else candidates)

    def partitions_for(self, runs: DataFrame, folder: Location) -> set[str]:
        """List existing partitions that may contain the runs from ``first_ts`` to ``last_ts``."""
        if not self.time:
            return self.partitions_in(folder, self.partitions_of(runs))
        periods = [name.partition("=")[2] for name in folder.matches(["period_id=*"])]
        periods_expr = (
            f"CAST(split(nullif('{','.join(periods)}', ''), ',') AS ARRAY<BIGINT>)"
        )
        period_ranges = runs.selectExpr(
            f"{self.period('first_ts')} AS first",
            f"{self.period('last_ts')} AS last",
            f"{self.bucket} AS run_bucket",
        )
        overlap_expr = (
            f"explode(filter({periods_expr}, period -> period BETWEEN first AND last))"
        )
        paths_df = (
            derive(period_ranges.distinct(), period_id=overlap_expr)
            .selectExpr(self.partition)
            .distinct()
        )
        return self.partitions_in(folder, (name for (name,) in paths_df.collect()))


def by_run(spark: SparkSession, *order: str) -> Layout:
    """Return a bucket-only layout for tables used only for lookups or with few rows per run."""
    return Layout(settings.run_buckets(spark), ("run_uuid", *order))


def batch_layout(spark: SparkSession, *order: str, time: str = "ts") -> Layout:
    """Return the layout for tables updated by batch jobs."""
    return replace(
        by_run(spark, *order), time=time, period_ms=settings.period_ms(spark)
    )


def streaming_layout(spark: SparkSession, *order: str, time: str = "ts") -> Layout:
    """Return the layout for streaming tables, where many batches read or rewrite a partition."""
    return replace(
        by_run(spark, *order), time=time, period_ms=settings.stream_period_ms(spark)
    )


def with_unbounded_time_range(runs: DataFrame) -> DataFrame:
    """Add ``first_ts`` and ``last_ts`` bounds that cover every period."""
    return derive(runs, first_ts=f"{-(2**62)}L", last_ts=f"{2**62}L")
