"""Window operations on time series of any length.

A window partitioned by run would put the longest run into one task, so each series is split into
time *chunks* instead. A series has at most one row per millisecond, so the chunk length bounds the
rows in a window. Chunks are processed independently, and only a few rows per chunk are shuffled
again to handle chunk boundaries. Results do not depend on the chunk length.

Every function requires rows that are unique by ``keys`` and ``ts``, with no nulls in those columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import (
    EARLIER,
    SO_FAR,
    add_known,
    aggregate,
    derive,
    floor_to,
    over,
)
from formtrace.sources.lanes import (
    LANE_COLUMN,
    restore_lane_partitioning,
    get_lane_keys,
)


def with_chunk(rows: DataFrame) -> DataFrame:
    """Add ``chunk``, the start of the row's time chunk in milliseconds."""
    return derive(rows, chunk=floor_to("ts", settings.chunk_ms(rows.sparkSession)))


def get_chunk_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the grouping keys that identify a chunk of a series."""
    return [*keys, "chunk", *get_lane_keys(rows)]


def repartition_by_chunk(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``chunk`` and shuffle once for all windows, aggregates and joins per chunk.

    Partitioning by the expression, not the column, lets Spark skip the shuffle for rows that come
    from another chunked step. A downstream join infers not-null filters for only one side;
    applying them explicitly keeps both plans identical, so they reuse one scan and shuffle.
    Rows already partitioned by lane are not shuffled again.
    """
    non_null = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    chunk_expr = F.expr(floor_to("ts", settings.chunk_ms(rows.sparkSession)))
    return with_chunk(
        non_null if get_lane_keys(rows) else non_null.repartition(*keys, chunk_expr)
    )


def replicate_to_overlapping_chunks(
    rows: DataFrame, back_ms: int, ahead_ms: int
) -> DataFrame:
    """Replicate each row to every chunk whose lookback or lookahead range includes it.

    Adds ``chunk``, and ``own``, which is false on the replicas.
    """
    chunk_ms = settings.chunk_ms(rows.sparkSession)
    first = floor_to(f"ts - {ahead_ms}", chunk_ms)
    last = floor_to(f"ts + {back_ms}", chunk_ms)
    replicated = derive(rows, chunk=f"explode(sequence({first}, {last}, {chunk_ms}L))")
    return derive(replicated, own=f"chunk = {floor_to('ts', chunk_ms)}")


def shifted_column_name(column: str, offset: int) -> str:
    """Return the lag or lead column name for ``offset``, e.g. ``previous2_x`` or ``next_x``."""
    if offset == 0:
        return column
    prefix = "previous" if offset < 0 else "next"
    distance = abs(offset)
    return f"{prefix}{distance if distance > 1 else ''}_{column}"


def previous_column_names(columns: Sequence[str]) -> list[str]:
    """Return the lag-1 column name for each of ``columns``."""
    return [shifted_column_name(name, -1) for name in columns]


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``before`` lags and ``after`` leads of ``columns``, named by ``shifted_column_name``.

    Interior rows use a window over their own chunk. The rest use a window over the boundary rows
    of all chunks in the series, which handles gaps of any length between chunks.
    """
    chunk_window = over(get_chunk_keys(rows, keys), "ts")
    series_window = over(keys, "ts")
    offsets = [offset for offset in range(-before, after + 1) if offset]

    def shift_exprs(window: str) -> dict[str, str]:
        return {
            shifted_column_name(c, k): f"lead({c}, {k}) {window}"
            for k in offsets
            for c in columns
        }

    def has_rows_at(*bounds: int) -> str:
        return " AND ".join(
            f"lead(ts, {k}) {chunk_window} IS NOT NULL" for k in bounds if k
        )

    chunks = repartition_by_chunk(rows, keys)
    is_interior = has_rows_at(-before, after)
    width = before + after
    interior = derive(chunks, _inner=is_interior, **shift_exprs(chunk_window)).filter(
        "_inner"
    )
    boundary_context = derive(
        chunks, _inner=is_interior, _core=has_rows_at(-width, width)
    ).filter("NOT _core")
    boundary = derive(
        boundary_context.drop("_core"), **shift_exprs(series_window)
    ).filter("NOT _inner")
    return interior.unionByName(boundary).drop("chunk", "_inner")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    latest: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
    include_own: bool = True,
) -> DataFrame:
    """Add the last non-null value of ``latest`` and the cumulative sum of ``sums`` expressions."""
    latest, sums = latest or {}, sums or {}
    expressions = {**latest, **sums}
    chunk_keys = get_chunk_keys(rows, keys)

    def running_expr(name: str, sql: str, window: str) -> str:
        return (
            f"last({sql}, true) {window}" if name in latest else f"sum({sql}) {window}"
        )

    rows = repartition_by_chunk(rows, keys)
    chunk_aggregates = aggregate(
        rows,
        chunk_keys,
        **{
            n: f"max_by({sql}, ts) FILTER (WHERE {sql} IS NOT NULL)"
            for n, sql in latest.items()
        },
        **{n: f"sum({sql})" for n, sql in sums.items()},
    )
    prefix_aggregates = chunk_aggregates.selectExpr(
        *chunk_keys,
        *(
            f"{running_expr(n, n, over(keys, 'chunk', EARLIER))} AS _earlier_{n}"
            for n in expressions
        ),
    )
    window = over(chunk_keys, "ts", SO_FAR if include_own else EARLIER)
    within_chunk = derive(
        rows, **{n: running_expr(n, sql, window) for n, sql in expressions.items()}
    )
    combined = derive(
        within_chunk.join(
            restore_lane_partitioning(prefix_aggregates), chunk_keys, "left"
        ),
        **{n: f"coalesce({n}, _earlier_{n})" for n in latest},
        **{n: add_known(f"_earlier_{n}", n) for n in sums},
    )
    return combined.drop("chunk", *(f"_earlier_{n}" for n in expressions))


def with_time_span(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_ts`` and ``last_ts`` of the series to each of its rows."""
    chunk_keys = [*keys, "chunk"]
    rows = repartition_by_chunk(rows, keys)
    time_ranges = derive(
        aggregate(rows, chunk_keys, first_ts="min(ts)", last_ts="max(ts)"),
        first_ts=f"min(first_ts) {over(keys)}",
        last_ts=f"max(last_ts) {over(keys)}",
    )
    return rows.join(time_ranges, chunk_keys, "left").drop("chunk")


@dataclass(frozen=True)
class StepSums:
    """Sum expressions over pairs of consecutive rows in a series, e.g. to compute path length.

    Each of ``steps`` is an expression over ``columns`` and their ``previous_<column>``; its sum is
    null if every step is null. The two aggregation phases are separate so that a streaming job can
    store the chunk summaries and recompute only those affected by new readings.
    """

    keys: Sequence[str]
    columns: Sequence[str]
    steps: Mapping[str, str]
    # Extra aggregates: output name -> (``min`` or ``max``, row-level expression).
    extremes: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return one row per series with the sums and the row count as ``points``."""
        return self.across_chunks(self.within_chunks(rows))

    def within_chunks(self, rows: DataFrame) -> DataFrame:
        """Return one row per chunk with its partial sums and its first and last values."""
        chunk_keys = get_chunk_keys(rows, self.keys)
        window = over(chunk_keys, "ts")
        lagged = derive(
            repartition_by_chunk(rows, self.keys),
            _opens=f"lag(ts) {window} IS NULL",
            _closes=f"lead(ts) {window} IS NULL",
            **{
                shifted_column_name(name, -1): f"lag({name}) {window}"
                for name in self.columns
            },
        )
        return aggregate(
            lagged,
            chunk_keys,
            points="count(*)",
            **{name: f"sum({sql})" for name, sql in self.steps.items()},
            **{
                name: f"{agg_func}({sql})"
                for name, (agg_func, sql) in self.extremes.items()
            },
            **{name: f"max({name}) FILTER (WHERE _opens)" for name in self.columns},
            **{
                f"last_{name}": f"max({name}) FILTER (WHERE _closes)"
                for name in self.columns
            },
        ).drop(LANE_COLUMN)

    def across_chunks(self, chunks: DataFrame) -> DataFrame:
        """Merge the chunk summaries, adding the steps that cross chunk boundaries."""
        window = over(self.keys, "chunk")
        lags = {
            shifted_column_name(name, -1): f"lag(last_{name}) {window}"
            for name in self.columns
        }
        return aggregate(
            derive(chunks, **lags),
            self.keys,
            points="sum(points)",
            **{
                name: add_known(f"sum({name})", f"sum({sql})")
                for name, sql in self.steps.items()
            },
            **{
                name: f"{agg_func}({name})"
                for name, (agg_func, _) in self.extremes.items()
            },
        )
