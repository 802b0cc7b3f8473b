"""Gap filling for wide tables whose channels are sampled on independent clocks.

A null cell is a *gap*: the channel has no reading at that timestamp. A NaN cell is a *blank*: a
reading without a usable value, treated as a repeat of the channel's latest value, if any. Handling
blanks here lets raw readings be cleaned and filled in a single pass.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from formtrace.functions import EARLIER, SO_FAR, WHOLE, aggregate, derive, named, over
from formtrace.operators.series import get_chunk_keys, repartition_by_chunk
from formtrace.schema import CHANNELS, RUN_KEY
from formtrace.sources.lanes import restore_lane_partitioning, get_lane_keys

NEAREST_TOLERANCE_MS = 1000

# SQL templates that interpolate at ``ts`` between value a at time ta and a later value b at time tb.
ESTIMATE_EXPRS = {
    "carry_forward": "{a}",
    "backward": "{b}",
    "midpoint": "({a} + {b}) / 2",
    "linear": "{a} + ({b} - {a}) * (ts - {ta}) / ({tb} - {ta})",
    "nearest": "IF(ts - {ta} <= {tb} - ts, {a}, {b})",
}

# Each policy is a SQL template over these terms, whose windows include the current row:
#   a, ta   the latest value and the timestamp of the latest reading; before the channel's first
#           value, that value and its (future) timestamp
#   b, tb   the next reading and its timestamp; b is NaN for a blank and null after the last reading
#   held    same as a, but null before the channel's first value
#   first   the channel's first value in the run
FILL_POLICIES = {
    "keep_gaps": "IF({cell} IS NULL, NULL, {held})",
    "carry_forward": "{a}",
    "backward": "nanvl({b}, {a})",
    "midpoint": "IF(nanvl({b}, {a}) != {a}, " + ESTIMATE_EXPRS["midpoint"] + ", {a})",
    "linear": "IF(nanvl({b}, {a}) != {a}, " + ESTIMATE_EXPRS["linear"] + ", {a})",
    "nearest": f"""
        CASE WHEN {{tb}} - ts <= least(ts - {{ta}} - 1, {NEAREST_TOLERANCE_MS}) THEN nanvl({{b}}, {{a}})
             WHEN abs(ts - {{ta}}) <= {NEAREST_TOLERANCE_MS} THEN {{a}} END""",
    # Halves every displacement, even for observed values. Only for comparison with tables built this way.
    "first_value_mean": "({a} + {first}) / 2",
}


def fill_gaps(
    wide: DataFrame, policy: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Fill each channel of each run independently, using one of ``FILL_POLICIES``.

    A channel with no values in a run stays null for that run.
    """
    return GapFiller.uniform(policy, channels)(wide)


class GapFiller:
    """Computes filled columns, each specified as a ``(policy, channel)`` pair, in one pass.

    ``edges`` aggregates each time chunk's boundary values, ``carry`` propagates them across chunks,
    and ``apply`` fills chunks independently. Streaming jobs call these directly to refill only a
    subset of chunks.
    """

    def __init__(
        self, outputs: Mapping[str, tuple[str, str]], keys: Sequence[str] = RUN_KEY
    ):
        self._keys = keys
        self._formulas: dict[str, str] = {}
        self._terms: dict[str, _FillTerm] = {}
        self._edges: dict[str, str] = {}
        for output, (policy, channel) in outputs.items():
            if policy not in FILL_POLICIES:
                raise ValueError(
                    f"Unknown fill policy {policy!r}; choose from {sorted(FILL_POLICIES)}"
                )
            template, terms = FILL_POLICIES[policy], _build_fill_terms(channel, keys)
            columns = {
                name: f"{name}_{channel}"
                for name in terms
                if "{" + name + "}" in template
            }
            self._formulas[output] = template.format(cell=channel, **columns)
            self._terms |= {column: terms[name] for name, column in columns.items()}
            self._edges |= _chunk_boundary_exprs(channel)

    @classmethod
    def uniform(
        cls,
        policy: str,
        channels: Sequence[str] = CHANNELS,
        keys: Sequence[str] = RUN_KEY,
    ) -> "GapFiller":
        """Create a filler that applies the same policy to every channel, keeping column names."""
        return cls({channel: (policy, channel) for channel in channels}, keys)

    def __call__(self, wide: DataFrame) -> DataFrame:
        """Return the keys, ``ts`` and the filled output columns for every row of a wide table."""
        chunks = repartition_by_chunk(wide, self._keys)
        return self.apply(chunks, self.carry(self.edges(chunks)))

    def edges(self, chunks: DataFrame) -> DataFrame:
        """Aggregate each chunk's first and last values and timestamps for use by other chunks."""
        return aggregate(chunks, get_chunk_keys(chunks, self._keys), **self._edges)

    def carry(self, boundaries: DataFrame) -> DataFrame:
        """Compute each term's cross-chunk value. Requires the boundaries of the entire series."""
        cross_chunk_exprs = {
            f"outside_{name}": term.outside for name, term in self._terms.items()
        }
        return boundaries.selectExpr(
            *get_chunk_keys(boundaries, self._keys), *named(cross_chunk_exprs)
        )

    def apply(
        self, chunks: DataFrame, carry: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Fill complete chunks using ``carry``, keeping ``extra_columns`` from either input."""
        chunk_keys = get_chunk_keys(chunks, self._keys)
        in_chunk_exprs = {
            f"within_{name}": term.within.format(in_chunk=", ".join(chunk_keys))
            for name, term in self._terms.items()
        }
        term_exprs = {
            n: f"{term.choose}(within_{n}, outside_{n})"
            for n, term in self._terms.items()
        }
        return (
            derive(chunks, **in_chunk_exprs)
            .join(restore_lane_partitioning(carry), chunk_keys, "left")
            .selectExpr("*", *named(term_exprs))
            .selectExpr(
                *get_lane_keys(chunks),
                *self._keys,
                "ts",
                *named(self._formulas),
                *extra_columns,
            )
        )


class _FillTerm(NamedTuple):
    """A term's in-chunk and cross-chunk SQL expressions, and the function that combines them."""

    within: str
    outside: str
    choose: str = "coalesce"


def _reported_ts_expr(channel: str) -> str:
    return f"IF({channel} IS NULL, NULL, ts)"


def _chunk_boundary_exprs(channel: str) -> dict[str, str]:
    observed_ts = f"IF({channel} < double('NaN'), ts, NULL)"
    return {
        f"first_value_{channel}": f"min_by({channel}, {observed_ts})",
        f"last_value_{channel}": f"max_by({channel}, {observed_ts})",
        f"first_value_ts_{channel}": f"min({observed_ts})",
        f"first_report_ts_{channel}": f"min({_reported_ts_expr(channel)})",
        f"last_report_ts_{channel}": f"max({_reported_ts_expr(channel)})",
    }


def _build_fill_terms(channel: str, keys: Sequence[str]) -> dict[str, _FillTerm]:
    # Look ahead with lead(): an UNBOUNDED FOLLOWING frame would take quadratic time, and a
    # descending window would require a second sort of all rows.
    lookback = over(["{in_chunk}"], "ts", SO_FAR)
    lookahead = "IGNORE NULLS " + over(["{in_chunk}"], "ts")
    preceding = over(keys, "chunk", EARLIER)
    following = over(keys, "chunk DESC", EARLIER)
    all_chunks = over(keys, "chunk DESC", WHOLE)

    reported_ts = _reported_ts_expr(channel)
    latest_value = f"last(nanvl({channel}, NULL), true) {lookback}"
    carried_value = f"last(last_value_{channel}, true) {preceding}"
    first_value = f"last(first_value_{channel}, true) {all_chunks}"
    first_reading = f"""
        CASE WHEN first_report_ts_{channel} = first_value_ts_{channel} THEN first_value_{channel}
             WHEN first_report_ts_{channel} IS NOT NULL THEN double('NaN') END"""
    # Leading blanks do not count as readings, so the first value's timestamp takes precedence.
    carried_ts = f"greatest(max(last_report_ts_{channel}) {preceding}, min(first_value_ts_{channel}) {all_chunks})"
    return {
        "a": _FillTerm(latest_value, f"coalesce({carried_value}, {first_value})"),
        "ta": _FillTerm(
            f"max({reported_ts}) {lookback}", carried_ts, choose="greatest"
        ),
        "b": _FillTerm(
            f"nvl({channel}, lead({channel}) {lookahead})",
            f"last({first_reading}, true) {following}",
        ),
        "tb": _FillTerm(
            f"nvl({reported_ts}, lead({reported_ts}) {lookahead})",
            f"min(first_report_ts_{channel}) {following}",
        ),
        "held": _FillTerm(latest_value, carried_value),
        "first": _FillTerm("NULL", first_value),
    }
