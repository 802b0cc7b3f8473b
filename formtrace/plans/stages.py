"""Stage definitions for the daily refresh: each table, its source and its transformation.

To add a table, add a ``Stage`` that names its source.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formtrace.functions import epoch_ms
from formtrace.operators import motion, pivot, readings, runs
from formtrace.operators.shorthand import repartition_readings_by_lane
from formtrace.schema import SENSOR_READINGS
from formtrace.session import run_concurrently
from formtrace.sources.files import Location
from formtrace.sources.inputs import enforce_schema
from formtrace.sources.lanes import repartition_by_lane
from formtrace.sources.layouts import Layout, by_run, batch_layout
from formtrace.sources.scratch import materialize
from formtrace.sources.tables import Table

LANDING = "landing"
RAW = "load_cell_raw"
UNKEYED = "load_cell_unkeyed"
QUARANTINE = "load_cell_quarantine"
CORRECTIONS = "load_cell_corrections"
CLEAN = "load_cell_clean"
WIDE = "load_cell_pivot_clean"
RUNTIME = "load_cell_runtime_stats"
FEATURES = "load_cell_additional_features"
DISTANCE = "load_cell_total_distance"
FORCE = "load_cell_total_force"
VELOCITY = "load_cell_total_velocity"
ACCELERATION = "load_cell_total_acceleration"

PROCESSED = (CLEAN, WIDE, RUNTIME, FEATURES, DISTANCE, FORCE, VELOCITY, ACCELERATION)
TOTALS = {"velocity": VELOCITY, "acceleration": ACCELERATION, "force": FORCE}
# Tables that retain statistics for archived runs, which cannot be recomputed from the raw table.
RETAINED = {name: f"{name}_retained" for name in (RUNTIME, DISTANCE)}


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that produces table ``name`` by applying ``build`` to table ``source``.

    If the ``amended_by`` table exists, it is passed to ``build`` as the second argument. A
    ``row_wise`` stage derives each row from one source row, so it needs no shuffle. The stage that
    reads the landing directory also returns rejected rows, which are written to separate tables.
    """

    name: str
    source: str
    build: Callable[..., DataFrame]
    layout: Callable[[SparkSession], Layout] | None = None
    row_wise: bool = False
    amended_by: str | None = None

    def table(self, root: Location) -> Table:
        return Table(root, self.name, self.layout and self.layout(root.spark))


def _build_clean_table(
    raw: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    valid_df = readings.valid_readings(enforce_schema(raw, SENSOR_READINGS, RAW))
    return readings.clean_readings(
        repartition_readings_by_lane(readings.union_corrections(valid_df, corrections))
    )


def _wrap_with_lane_partitioning(
    build: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda source: build(repartition_by_lane(source))


def _build_with_retained(
    build: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    retained: DataFrame | None = None,
) -> DataFrame:
    if retained is None:
        return build(source)
    recomputed_df = materialize(build(source))
    return recomputed_df.unionByName(
        retained.join(recomputed_df, "run_uuid", "left_anti")
    )


def all_stages(fill_policy: str = "midpoint") -> list[Stage]:
    """Return all stages in dependency order."""

    def time_series_layout(spark: SparkSession) -> Layout:
        return batch_layout(spark, "ts")

    def raw_layout(spark: SparkSession) -> Layout:
        return batch_layout(spark, "time", time=epoch_ms("time"))

    def build_wide_table(clean_df: DataFrame) -> DataFrame:
        return pivot.align_channels(repartition_readings_by_lane(clean_df), fill_policy)

    def create_stats_stage(
        name: str, source: str, build: Callable[[DataFrame], DataFrame]
    ) -> Stage:
        build_stats = partial(_build_with_retained, build)
        return Stage(name, source, build_stats, by_run, amended_by=RETAINED[name])

    def create_magnitude_stage(quantity: str, source: str) -> Stage:
        build = partial(motion.totals, quantity=quantity)
        return Stage(TOTALS[quantity], source, build, time_series_layout, row_wise=True)

    return [
        Stage(RAW, LANDING, readings.sort_out, raw_layout),
        Stage(
            CLEAN, RAW, _build_clean_table, time_series_layout, amended_by=CORRECTIONS
        ),
        Stage(QUARANTINE, RAW, readings.refused_rows),
        Stage(WIDE, CLEAN, build_wide_table, time_series_layout),
        create_stats_stage(RUNTIME, CLEAN, runs.runtime_stats),
        Stage(
            FEATURES,
            WIDE,
            _wrap_with_lane_partitioning(motion.motion_features),
            time_series_layout,
        ),
        create_stats_stage(
            DISTANCE, WIDE, _wrap_with_lane_partitioning(motion.total_distance)
        ),
        create_magnitude_stage("force", WIDE),
        create_magnitude_stage("velocity", FEATURES),
        create_magnitude_stage("acceleration", FEATURES),
    ]


def get_stage(name: str) -> Stage:
    """Return the stage that builds table ``name``, using the default fill policy."""
    return {stage.name: stage for stage in all_stages()}[name]


def run_downstream[R](
    spark: SparkSession,
    stages: Sequence[Stage],
    source: str,
    action: Callable[[Stage], R],
) -> dict[str, R]:
    """Apply ``action`` to every stage downstream of ``source``, in dependency order."""

    def run_branch(stage: Stage) -> dict[str, R]:
        return {stage.name: action(stage)} | run_downstream(
            spark, stages, stage.name, action
        )

    branch_results = run_concurrently(
        spark, [partial(run_branch, s) for s in stages if s.source == source]
    )
    return {
        name: result for results in branch_results for name, result in results.items()
    }
