"""Reconcile readings with the run register, and late-arriving readings with the originals."""

from pyspark.sql import DataFrame

from formtrace.functions import DAY_MS, aggregate, derive, finite, stack
from formtrace.operators.joins import lookup_join
from formtrace.operators.readings import get_observations, valid_readings
from formtrace.operators.runs import sheets
from formtrace.schema import READING_KEY, RUN_KEY
from formtrace.sources.scratch import materialize

_DELAYS_MS = {"minute": 60_000, "hour": 3_600_000, "day": DAY_MS, "week": 7 * DAY_MS}


def register_mismatches(
    readings: DataFrame, register: DataFrame, planned_paths: DataFrame
) -> DataFrame:
    """Return one row per run and ``problem`` that excludes it from design, sheet or cell analyses.

    The ``readings`` column counts the run's valid rows, to show how much data is affected.
    """
    planned_designs = materialize(
        derive(planned_paths.select("design_id").distinct(), planned="true")
    )
    registered_runs = derive(sheets(register, "cell_id"), registered="true")
    runs = lookup_join(registered_runs, planned_designs, ["design_id"], "left").join(
        aggregate(readings, RUN_KEY, readings="count(*)"), "run_uuid", "full"
    )
    checks = {
        "unregistered": "registered IS NULL",
        "no_readings": "readings IS NULL",
        "no_design": "registered AND design_id IS NULL",
        "no_planned_path": "design_id IS NOT NULL AND planned IS NULL",
        "no_cell": "registered AND cell_id IS NULL",
        "no_sheet": "registered AND (material IS NULL OR thickness_mm IS NULL)",
    }
    check_exprs = (
        {"problem": f"'{name}'", "applies": condition}
        for name, condition in checks.items()
    )
    mismatches = stack(
        runs, ["run_uuid", "coalesce(readings, 0) AS readings"], check_exprs
    ).filter("applies")
    return mismatches.select("run_uuid", "problem", "readings")


def late_arrival_profile(raw: DataFrame, late: DataFrame) -> DataFrame:
    """Aggregate valid, finite late readings by ``effect`` and delay bucket (``within``).

    Each late reading is compared with the raw observations and classified as an ``addition``, a
    ``correction`` or a ``resend``. Delays of the first two show how long a day's tables keep changing.
    """
    late_readings = materialize(valid_readings(late).filter(finite("value")).distinct())
    affected_runs = materialize(late_readings.select(*RUN_KEY).distinct())
    affected_df = lookup_join(raw, affected_runs, RUN_KEY, "left_semi")
    existing_df = get_observations(valid_readings(affected_df)).withColumnRenamed(
        "value", "stored"
    )
    joined_df = late_readings.join(existing_df, list(READING_KEY), "left")
    bucket_cases = " ".join(
        f"WHEN delay_ms <= {ms} THEN '{name}'" for name, ms in _DELAYS_MS.items()
    )
    classified_df = derive(
        derive(joined_df, delay_ms="unix_millis(received_at) - ts"),
        effect="""CASE WHEN stored IS NULL THEN 'addition'
                       WHEN stored = value THEN 'resend' ELSE 'correction' END""",
        within=f"CASE {bucket_cases} ELSE 'longer' END",
    )
    return aggregate(
        classified_df,
        ["effect", "within"],
        arrivals="count(*)",
        runs="count(DISTINCT run_uuid)",
        max_delay_ms="max(delay_ms)",
    )
