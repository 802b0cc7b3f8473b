"""The daily refresh job: ingest the landing files, run all stages and publish the results."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import SparkSession

from formtrace.plans.publish import publish
from formtrace.plans.reload import reload_raw
from formtrace.plans.stages import (
    CLEAN,
    LANDING,
    QUARANTINE,
    RAW,
    WIDE,
    Stage,
    all_stages,
    run_downstream,
)
from formtrace.schema import SENSOR_READINGS
from formtrace.session import logged_step, run_concurrently
from formtrace.sources.files import Location
from formtrace.sources.inputs import fingerprint, read_landing_files, schema_errors
from formtrace.sources.tables import Table

_REFRESH_STATE_FILE = "_refresh.json"


@dataclass(frozen=True)
class Handover:
    """Persisted refresh state, needed to apply corrections to the refreshed tables."""

    fill_policy: str = "midpoint"
    # The raw table version that the clean table was built from.
    raw_version: str | None = None
    # Start of the unused id range for clean rows. A refresh assigns ids below the default.
    next_id: int = 2**62

    @classmethod
    def load(cls, root: Location) -> "Handover":
        return cls(**(root / _REFRESH_STATE_FILE).read_json() or {})

    @classmethod
    def update(cls, root: Location, **changes) -> None:
        (root / _REFRESH_STATE_FILE).write_json(
            asdict(replace(cls.load(root), **changes))
        )


class Refresh:
    """Builds the tables under ``warehouse`` from the Parquet files under ``landing``.

    Without ``landing``, the existing raw table is used, including rows added by streams and
    uploads. Corrections stored in the warehouse are applied in either case.

    Each table records its source versions. With ``resume``, a complete table is reused if its
    source versions are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str | None,
        warehouse: str,
        resume: bool = False,
        fill_policy: str = "midpoint",
    ):
        self.spark = spark
        self.landing = landing
        self.root = Location(spark, warehouse)
        self.resume = resume
        self.fill_policy = fill_policy
        self._has_reloaded = False

    def run(self) -> dict[str, bool]:
        """Run all stages and return whether each table was reused, keyed by table name."""
        initial_source = LANDING if self.landing else RAW
        return run_downstream(
            self.spark, all_stages(self.fill_policy), initial_source, self._run_stage
        )

    def run_stages(self, *stages: Stage) -> dict[str, bool]:
        """Run independent stages concurrently. Their source tables must be complete."""
        results = run_concurrently(
            self.spark, [partial(self._run_stage, stage) for stage in stages]
        )
        return {stage.name: reused for stage, reused in zip(stages, results)}

    def _run_stage(self, stage: Stage) -> bool:
        table = stage.table(self.root)
        sources = self._sources(stage)
        origin = self._origin(stage, sources)
        if (
            stage.name == QUARANTINE
            and self._has_reloaded
            and table.is_built_from(origin)
        ):
            return False
        if self.resume and table.is_built_from(origin):
            return True
        with logged_step(self.spark, f"build {stage.name}"), schema_errors():
            if sources:
                self._derive(stage, table, sources, origin)
            else:
                landing_df = read_landing_files(
                    self.spark, self.landing, SENSOR_READINGS
                )
                reload_raw(table, stage.build(landing_df), origin)
                self._has_reloaded = True
        return False

    def _sources(self, stage: Stage) -> list[Table]:
        if stage.source == LANDING:
            return []
        optional_sources = (
            [Table(self.root, stage.amended_by)] if stage.amended_by else []
        )
        return [
            Table(self.root, stage.source),
            *filter(Table.is_complete, optional_sources),
        ]

    def _origin(self, stage: Stage, sources: list[Table]) -> str:
        if not sources:
            return fingerprint(self.spark, self.landing)
        origin = " and ".join(f"{source.name} {source.version()}" for source in sources)
        return (
            f"{origin} filled by {self.fill_policy}" if stage.name == WIDE else origin
        )

    def _derive(
        self, stage: Stage, table: Table, sources: list[Table], origin: str
    ) -> None:
        """Rebuild a derived table without staging, since consumers read the published copies."""
        source_layout = sources[0].note().layout
        source_version = sources[0].version()
        if stage.name == WIDE:
            Handover.update(self.root, fill_policy=self.fill_policy)
        df = stage.build(*(source.read() for source in sources))
        table.rebuild(df, origin, source_layout if stage.row_wise else None)
        if stage.name == CLEAN:
            Handover.update(
                self.root, raw_version=source_version, next_id=Handover.next_id
            )


def refresh_and_publish(
    spark: SparkSession,
    landing: str | None,
    warehouse: str,
    published: str,
    resume: bool = False,
    fill_policy: str = "midpoint",
) -> dict[str, bool]:
    """Run the daily refresh and publish the tables only if every stage succeeds.

    Returns whether each table was reused from a previous refresh, keyed by table name.
    """
    refresh = Refresh(spark, landing, warehouse, resume, fill_policy)
    reused = refresh.run()
    publish(refresh.root, Location(spark, published))
    return reused
