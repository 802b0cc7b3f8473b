"""Incrementally maintain the aligned channels and their magnitudes."""

from pyspark.sql import DataFrame

from formtrace.functions import derive, over
from formtrace.operators.fill import GapFiller
from formtrace.operators.motion import MAGNITUDES, motion_features, with_magnitudes
from formtrace.operators.pivot import pivot_channels
from formtrace.operators.series import with_chunk
from formtrace.schema import CHANNELS, RUN_KEY
from formtrace.sources.lanes import LANE_COLUMN, LanePartitioner
from formtrace.sources.layouts import streaming_layout
from formtrace.sources.scratch import materialize
from formtrace.streaming.job import RevisingJob

_CHUNK_KEY = [*RUN_KEY, "chunk"]


class MotionFeatures(RevisingJob):
    """Maintains motion features that match a full batch recompute after every micro-batch.

    A chunk's gap-filled values depend only on its own readings and on its *carry*, the nearest
    values outside the chunk. Regardless of run length, a micro-batch therefore only refills chunks
    that received readings or whose carry changed.
    """

    name = "load_cell_live_features"
    keeps_quarantine = True
    keys = RUN_KEY
    filler = GapFiller.uniform("midpoint")

    def revise(self, affected_chunks: DataFrame) -> None:
        pivoted_df = materialize(pivot_channels(self.readings_in(affected_chunks)))
        edges = self.filler.edges(with_chunk(pivoted_df))
        run_partitions = self.homes(affected_chunks, "chunk")
        chunks = materialize(self._chunk_states(edges, affected_chunks, run_partitions))

        required_chunks = chunks.filter("needed")
        wide_df = pivoted_df.unionByName(
            pivot_channels(self.readings_in(required_chunks.filter("NOT touched")))
        )
        features_df = with_magnitudes(
            motion_features(self._filled(wide_df, required_chunks))
        ).filter("rewrite")
        self.table(layout=streaming_layout(self.spark, "ts")).upsert(
            features_df.selectExpr(
                LANE_COLUMN, "run_uuid", "ts", *CHANNELS, *MAGNITUDES
            ),
            ["run_uuid", "ts"],
        )
        # Write chunk state last, so a replayed batch still detects which carry values changed.
        changed_chunks = chunks.filter("changed").select(*_CHUNK_KEY, "edges", "carry")
        self.run_table("chunks", "chunk").upsert(
            changed_chunks.join(run_partitions, "run_uuid"), _CHUNK_KEY
        )

    def _filled(self, wide_df: DataFrame, chunks: DataFrame) -> DataFrame:
        """Return gap-filled rows with the ``rewrite`` flag, in lanes aligned to table partitions."""
        layout = streaming_layout(self.spark, time="chunk")
        chunked_df = layout.place(with_chunk(wide_df))
        carry_df = layout.place(chunks.select(*_CHUNK_KEY, "carry.*", "rewrite"))
        partitioner = LanePartitioner(chunked_df, layout)
        chunked_df, carry_df = (
            partitioner.deal(df, _CHUNK_KEY).drop(*layout.columns)
            for df in (chunked_df, carry_df)
        )
        return self.filler.apply(chunked_df, carry_df, "rewrite")

    def _chunk_states(
        self, edges: DataFrame, affected_chunks: DataFrame, run_partitions: DataFrame
    ) -> DataFrame:
        """Return all chunks of the affected runs with their edges, carry and recompute flags."""
        state_table = self.table("chunks")
        chunks = derive(_pack_into_struct(edges, "edges"), touched="true")
        if state_table.is_complete():
            stored_chunks = (
                state_table.read_near(run_partitions)
                .join(run_partitions, "run_uuid", "left_semi")
                .drop("home")
            )
            unaffected_chunks = derive(
                stored_chunks.join(affected_chunks, _CHUNK_KEY, "left_anti"),
                touched="false",
            )
            chunks = chunks.unionByName(unaffected_chunks, allowMissingColumns=True)
        chunks = materialize(chunks.withColumnRenamed("carry", "old_carry"))
        carry_df = _pack_into_struct(
            self.filler.carry(chunks.select(*_CHUNK_KEY, "edges.*")), "carry"
        )
        carry_changed = (
            "NOT carry <=> old_carry" if "old_carry" in chunks.columns else "true"
        )
        chunks = derive(
            chunks.join(carry_df, _CHUNK_KEY), changed=f"touched OR {carry_changed}"
        )
        # Acceleration depends on the previous two rows, which can span up to two chunks.
        lookback_window = over(
            RUN_KEY, "chunk", "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW"
        )
        lookahead_window = over(
            RUN_KEY, "chunk", "ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING"
        )
        chunks = derive(chunks, rewrite=f"bool_or(changed) {lookback_window}")
        return derive(chunks, needed=f"bool_or(rewrite) {lookahead_window}").drop(
            "old_carry"
        )


def _pack_into_struct(chunks: DataFrame, struct_name: str) -> DataFrame:
    value_columns = ", ".join(
        column for column in chunks.columns if column not in _CHUNK_KEY
    )
    return chunks.selectExpr(*_CHUNK_KEY, f"struct({value_columns}) AS {struct_name}")
