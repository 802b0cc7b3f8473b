"""Sessionization (gaps and islands): group consecutive rows into streaks, episodes and sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from formtrace.functions import SO_FAR, aggregate, derive, over
from formtrace.operators.series import get_chunk_keys, repartition_by_chunk
from formtrace.sources.lanes import LANE_COLUMN


@dataclass(frozen=True)
class Sessionizer:
    """Split a series into sessions at ``state`` changes and gaps longer than ``max_pause_ms``.

    ``measures`` maps each column to its aggregate function: ``sum``, ``min`` or ``max``.
    """

    keys: Sequence[str]
    measures: Mapping[str, str]
    state: Sequence[str] = ()
    max_pause_ms: int | None = None

    def __call__(self, rows: DataFrame, keep: str = "true") -> DataFrame:
        """Return one row per session that satisfies the SQL predicate ``keep``.

        Each row has the keys, state, measures, ``start_ts`` and ``end_ts``. ``is_first`` and
        ``is_last`` flag the first and last session of each series.
        """
        partial_sessions = self.within_chunks(rows).filter(
            f"is_first OR is_last OR ({keep})"
        )
        return self.across_chunks(partial_sessions).filter(keep)

    def within_chunks(self, rows: DataFrame) -> DataFrame:
        """Sessionize each time chunk independently."""
        single_row_sessions = derive(
            repartition_by_chunk(rows, self.keys),
            start_ts="ts",
            end_ts="ts",
            is_first="true",
            is_last="true",
        )
        return self._join_up(single_row_sessions, get_chunk_keys(rows, self.keys)).drop(
            LANE_COLUMN
        )

    def across_chunks(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge sessions across chunks. Only each chunk's first and last need to be co-located."""
        routed = derive(partial_sessions, _lane="IF(is_first OR is_last, NULL, chunk)")
        return self._join_up(routed, [*self.keys, "_lane"]).drop("_lane")

    def _join_up(
        self, partial_sessions: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = over(partition_keys, "start_ts")
        merge_conditions = [
            "is_first",
            *(f"{name} <=> lag({name}) {window}" for name in self.state),
        ]
        if self.max_pause_ms is not None:
            merge_conditions.append(
                f"start_ts - lag(end_ts) {window} <= {self.max_pause_ms}"
            )
        flagged = derive(
            partial_sessions,
            _opens=f"IF({' AND '.join(merge_conditions)}, 0, 1)",
            is_first=f"is_first AND lag(start_ts) {window} IS NULL",
            is_last=f"is_last AND lead(start_ts) {window} IS NULL",
        )
        numbered = derive(
            flagged, _stretch=f"sum(_opens) {over(partition_keys, 'start_ts', SO_FAR)}"
        )
        return aggregate(
            numbered,
            [*partition_keys, "_stretch", *self.state],
            start_ts="min(start_ts)",
            end_ts="max(end_ts)",
            is_first="bool_or(is_first)",
            is_last="bool_or(is_last)",
            **{name: f"{agg_func}({name})" for name, agg_func in self.measures.items()},
        ).drop("_stretch")
