"""Run-level train/test splitting and sampling."""

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive
from formtrace.operators.joins import LookupTable, lookup_join
from formtrace.operators.pivot import align_channels
from formtrace.operators.ranks import with_rank
from formtrace.operators.readings import valid_readings
from formtrace.schema import CHANNELS, RUN_KEY
from formtrace.session import run_concurrently
from formtrace.sources.scratch import materialize


def time_split(readings: DataFrame, train_percent: int = 80) -> DataFrame:
    """Return ``run_uuid, is_test``, using the earliest runs for training and the rest for testing."""
    run_starts = materialize(aggregate(readings, RUN_KEY, start="min(ts)"))
    ranked_runs = with_rank(run_starts, [], ["start", "run_uuid"])
    is_test = f"rank >= group_size * {train_percent} DIV 100 AS is_test"
    return materialize(ranked_runs.selectExpr("run_uuid", is_test))


def with_time_split(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``is_test``, materializing ``df`` because training and scoring read it several times."""
    materialized, split = run_concurrently(
        df.sparkSession, [lambda: materialize(df), lambda: time_split(readings)]
    )
    return lookup_join(materialized, split, RUN_KEY)


def sample_runs(
    raw_readings: DataFrame,
    run_register: DataFrame,
    sample_every: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return wide-format readings for one in ``sample_every`` runs per design, rounded up.

    Runs are ranked by a seeded hash of their id. Channels are aligned only for the sampled runs.
    """
    runs = valid_readings(raw_readings).select(*RUN_KEY).distinct()
    runs = runs.join(run_register.select("run_uuid", "design_id"), "run_uuid", "left")
    hashed_runs = materialize(derive(runs, lot=f"xxhash64({seed}L, run_uuid)"))
    sampled = with_rank(hashed_runs, ["design_id"], ["lot", "run_uuid"]).filter(
        f"rank * {sample_every} < group_size"
    )
    sample_lookup = LookupTable(
        materialize(sampled.select("run_uuid", "design_id")), RUN_KEY
    )
    wide = align_channels(valid_readings(sample_lookup.join(raw_readings, "left_semi")))
    return sample_lookup.join(wide).selectExpr("design_id", "run_uuid", "ts", *CHANNELS)
