"""Streaming jobs that maintain statistics for active runs and update them as late data arrives."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, double, finite, floor_to, one_of
from formtrace.learning import scrap
from formtrace.operators.joins import LookupTable
from formtrace.operators.motion import SAMPLED_PATH
from formtrace.operators.readings import force_samples, position_samples
from formtrace.operators.runs import MAX_PAUSE_MS, RUNTIME_S, sheets
from formtrace.operators.series import with_chunk
from formtrace.operators.stretches import Sessionizer
from formtrace.schema import AXES, FORCES, ROBOT_KEY, RUN_KEY
from formtrace.sources.compaction import compact_crowded
from formtrace.sources.files import Location
from formtrace.sources.layouts import streaming_layout
from formtrace.sources.scratch import materialize
from formtrace.streaming.job import RevisingJob

_IS_VALID_FORCE = f"{one_of('field', FORCES)} AND {finite('value')}"
_CHUNK_KEY = [*ROBOT_KEY, "chunk"]


class RunReport(RevisingJob):
    """Reports the start time, end time, runtime and distance of each robot in each run."""

    name = "load_cell_run_report"
    keys = ROBOT_KEY

    def revise(self, affected_chunks: DataFrame) -> None:
        readings = self.readings_in(affected_chunks)
        run_partitions = self.homes(affected_chunks, "chunk")
        time_ranges = aggregate(
            with_chunk(readings), _CHUNK_KEY, first_ts="min(ts)", last_ts="max(ts)"
        )
        path_lengths = SAMPLED_PATH.within_chunks(position_samples(readings))
        chunk_summaries = self.renew_summaries(
            time_ranges.join(path_lengths, _CHUNK_KEY, "left"),
            _CHUNK_KEY,
            run_partitions,
        )
        run_times = aggregate(
            chunk_summaries,
            ROBOT_KEY,
            run_starttime="min(first_ts)",
            run_endtime="max(last_ts)",
        )
        distances = SAMPLED_PATH.across_chunks(chunk_summaries.filter("points > 0"))
        report = run_times.join(distances, list(ROBOT_KEY), "left").selectExpr(
            *run_times.columns,
            f"{RUNTIME_S} AS total_runtime_s",
            "coalesce(points, 0) AS positions",
            "distance",
        )
        self.run_table().upsert(report.join(run_partitions, "run_uuid"), ROBOT_KEY)


class ActivitySessions(RevisingJob):
    """Sessionizes each robot's activity. A late reading can merge two sessions."""

    name = "load_cell_sessions"
    keys = ROBOT_KEY
    sessions = Sessionizer(ROBOT_KEY, {"ticks": "sum"}, max_pause_ms=MAX_PAUSE_MS)

    def worth_keeping(self, readings: DataFrame) -> DataFrame:
        return readings.select(*ROBOT_KEY, "ts").distinct()

    def revise(self, affected_chunks: DataFrame) -> None:
        ticks = derive(self.readings_in(affected_chunks).distinct(), ticks="1")
        run_partitions = self.homes(affected_chunks, "chunk")
        partial_sessions = self.renew_summaries(
            self.sessions.within_chunks(ticks), _CHUNK_KEY, run_partitions
        )
        sessions = self.sessions.across_chunks(partial_sessions).selectExpr(
            *ROBOT_KEY,
            "start_ts",
            "end_ts",
            "ticks",
            "(end_ts - start_ts) / 1000 AS duration_s",
        )
        self.run_table().upsert(sessions.join(run_partitions, "run_uuid"), ROBOT_KEY)


class ForceWindows(RevisingJob):
    """Aggregates total force over 10-second event-time windows that slide every 5 seconds."""

    name = "load_cell_force_windows"
    keys = ROBOT_KEY
    reach_ms = 10_000
    slide_ms = 5000

    def worth_keeping(self, readings: DataFrame) -> DataFrame:
        return readings.filter(_IS_VALID_FORCE)

    def revise(self, affected_chunks: DataFrame) -> None:
        latest_start = floor_to("ts", self.slide_ms)
        window_starts = ", ".join(
            f"{latest_start} - {offset_ms}"
            for offset_ms in range(0, self.reach_ms, self.slide_ms)
        )
        forces = force_samples(self.readings_in(affected_chunks))
        windowed_forces = derive(
            forces, window_start=f"explode(array({window_starts}))"
        )
        windows = aggregate(
            windowed_forces,
            [*ROBOT_KEY, "window_start"],
            samples="count(*)",
            mean_force="avg(f)",
            peak_force="max(f)",
        )
        complete_windows = self.covered_by(
            affected_chunks, windows, "window_start", self.reach_ms
        )
        table = self.table(layout=streaming_layout(self.spark, time="window_start"))
        table.upsert(complete_windows, [*ROBOT_KEY, "window_start"])


class ForcePositionPairs(RevisingJob):
    """Joins each robot's force and position samples that are within 100 ms of each other."""

    name = "load_cell_force_position_pairs"
    keys = ROBOT_KEY
    reach_ms = 100

    def worth_keeping(self, readings: DataFrame) -> DataFrame:
        return readings.filter(finite("value"))

    def revise(self, affected_chunks: DataFrame) -> None:
        readings = self.readings_in(affected_chunks)
        # A force sample's matches fall in two adjacent time bins, so this can be an equi-join.
        bin_ms = 2 * self.reach_ms
        first_bin = floor_to(f"ts - {self.reach_ms}", bin_ms)
        forces = force_samples(readings).selectExpr(
            *ROBOT_KEY,
            "ts AS force_ts",
            "f",
            f"explode(array({first_bin}, {first_bin} + {bin_ms})) AS slot",
        )
        positions = position_samples(readings).selectExpr(
            *ROBOT_KEY, "ts AS position_ts", *AXES, f"{floor_to('ts', bin_ms)} AS slot"
        )
        pair_keys = [*ROBOT_KEY, "force_ts", "position_ts"]
        pairs = (
            forces.join(positions, [*ROBOT_KEY, "slot"])
            .filter(f"abs(force_ts - position_ts) <= {self.reach_ms}")
            .select(*pair_keys, "f", *AXES)
        )
        self.table(layout=streaming_layout(self.spark, time="force_ts")).upsert(
            pairs, pair_keys
        )


class ScrapWarnings(RevisingJob):
    """Maintains each run's current scrap score and an append-only log of issued warnings.

    ``model`` is the location of a model saved by ``scrap.train_early_warning``. Each score uses only
    readings up to its own timestamp. ``status`` is ``at_risk`` or ``normal`` based on the latest
    score, or ``no_load`` if the run's load cells have not detected sheet contact, whether they are
    idle or faulty. ``first_above`` is when the score first exceeded the threshold given all readings
    so far, so a late reading can change or clear it. Logged warnings are never retracted.
    """

    name = "load_cell_scrap_warnings"
    keys = RUN_KEY
    reach_ms = scrap.LEVEL_WINDOW_MS

    def __init__(
        self,
        root: Location,
        run_metadata: DataFrame,
        model: Location,
        threshold: float = 0.6,
    ):
        super().__init__(root)
        self.sheets = LookupTable(sheets(run_metadata), RUN_KEY)
        self.model = LogisticRegressionModel.load(model.uri)
        self.threshold = threshold
        self.log = self.table("log", streaming_layout(self.spark, time="warned_at"))

    def worth_keeping(self, readings: DataFrame) -> DataFrame:
        run_heartbeats = aggregate(readings, RUN_KEY, ts="min(ts)")
        return readings.filter(_IS_VALID_FORCE).unionByName(
            run_heartbeats, allowMissingColumns=True
        )

    def revise(self, affected_chunks: DataFrame) -> None:
        run_partitions = self.homes(affected_chunks, "chunk")
        threshold_sql = double(self.threshold)
        updated_levels = scrap.compute_force_levels(self.readings_in(affected_chunks))
        updated_levels = self.covered_by(
            affected_chunks, updated_levels, "ts", scrap.LEVEL_WINDOW_MS
        )
        levels = self.renew_summaries(
            updated_levels, [*ROBOT_KEY, "ts"], run_partitions
        )
        scores = aggregate(
            scrap.score_partial_runs(levels, self.sheets, self.model),
            RUN_KEY,
            scored_until="max(ts)",
            scrap_score="max_by(score, ts)",
            first_above=f"min(ts) FILTER (WHERE score > {threshold_sql})",
        )
        status = f"""CASE WHEN scrap_score IS NULL THEN 'no_load'
                          WHEN scrap_score > {threshold_sql} THEN 'at_risk' ELSE 'normal' END"""
        runs = materialize(
            derive(run_partitions.join(scores, "run_uuid", "left"), status=status)
        )
        warnings = runs.selectExpr("run_uuid", "first_above AS warned_at").dropna()
        compact_crowded(self.log, self.log.extend_unseen(warnings))
        self.run_table().upsert(runs, RUN_KEY)

    def result(self) -> DataFrame:
        """Return each run's state with a ``warned`` flag and the time of its earliest warning."""
        first_warnings = aggregate(self.log.read(), RUN_KEY, warned_at="min(warned_at)")
        runs = super().result().join(first_warnings, "run_uuid", "left")
        return derive(runs, warned="warned_at IS NOT NULL")
