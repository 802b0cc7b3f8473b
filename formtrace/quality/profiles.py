"""Daily data profiles built from sketches whose size is independent of the data volume."""

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, finite, utc_date

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Limits the quantile rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# Theta sketches of 2^14 hashes: exact up to that count, then a standard error of 0.8%.
_SKETCH_BITS = 14
# Pre-merge the per-task sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def compute_channel_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of each channel's finite values, per UTC day and for ``all`` days."""
    df = derive(
        readings.filter(finite("value")),
        period=f"explode(array(string({utc_date('ts')}), 'all'))",
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles = aggregate(
        df,
        ["robot_id", "field", "period"],
        readings="count(*)",
        found=f"percentile_approx(value, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    result_df = derive(
        quantiles, **{name: f"found[{i}]" for i, name in enumerate(_QUANTILES)}
    )
    return result_df.drop("found")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return aggregate(
        summaries,
        ["period"],
        readings="sum(readings)",
        runs=f"theta_union_agg(runs, {_SKETCH_BITS})",
        instants=f"theta_union_agg(instants, {_SKETCH_BITS})",
    )


def build_daily_summaries(readings: DataFrame) -> DataFrame:
    """Count readings and build mergeable sketches of runs and (run, timestamp) pairs per UTC day.

    A theta sketch keeps the smallest hashes, so neither duplicates nor row order affect it.
    """
    partial_summaries = aggregate(
        derive(
            readings, day=utc_date("ts"), part=f"spark_partition_id() % {_MERGE_GROUPS}"
        ),
        ["day", "part"],
        readings="count(*)",
        runs=f"theta_sketch_agg(run_uuid, {_SKETCH_BITS})",
        instants=f"theta_sketch_agg(xxhash64(run_uuid, ts), {_SKETCH_BITS})",
    )
    return _merge_summaries(derive(partial_summaries, period="string(day)"))


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per day and for ``all`` days, using only the daily summaries."""
    return summaries.unionByName(
        _merge_summaries(derive(summaries, period="'all'"))
    ).selectExpr(
        "period",
        "readings",
        "theta_sketch_estimate(runs) AS approx_runs",
        "theta_sketch_estimate(instants) AS approx_instants",
    )
