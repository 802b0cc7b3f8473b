"""Estimate the compliance (deflection per newton) of each work cell's forming tool.

The coefficient c that minimizes the sum of ``|lift - c * f|`` is the median of ``lift / f``
weighted by ``f``. The fit needs one distributed sort and no iteration, and is robust to outliers.
"""

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, finite, stack
from formtrace.operators.joins import lookup_join
from formtrace.operators.ranks import with_rank, with_quantiles
from formtrace.operators.series import with_running_aggregates
from formtrace.schema import RUN_KEY
from formtrace.sources.scratch import materialize

# Series keys must be non-null, so a flag identifies the group of unknown cells.
_CELL_KEY = ["is_known", "cell"]
# The weighted median threshold is just under 0.5 to tolerate rounding error in the running sums.
_JUST_BELOW_HALF = "0.49999999999999D"


def tool_compliance(samples: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Return ``compliance`` (mm/N) per cell, with median height error before and after compensation.

    ``samples`` contains force samples with their measured ``z`` and programmed ``height``.
    """
    valid_samples = samples.filter(f"{finite('f')} AND f > 0")
    deflections = lookup_join(
        valid_samples, run_metadata.select("run_uuid", "cell_id"), RUN_KEY
    ).selectExpr(
        "cell_id IS NOT NULL AS is_known",
        "coalesce(cell_id, 0) AS cell",
        "run_uuid",
        "ts",
        "f",
        "z - height AS lift",
        "lift / f AS ratio",
    )
    # Running sums are ordered by ts, so replace it with the rank.
    ranked = derive(
        with_rank(materialize(deflections), _CELL_KEY, ["ratio", "run_uuid", "ts"]),
        ts="rank",
    )
    count_exprs = {"samples": "count(*)", "runs": "count(DISTINCT run_uuid)"}
    totals = materialize(aggregate(ranked, _CELL_KEY, **count_exprs, total="sum(f)"))
    cumulative_weights = lookup_join(
        with_running_aggregates(ranked, _CELL_KEY, sums={"weight": "f"}),
        totals,
        _CELL_KEY,
    )
    upper_half = cumulative_weights.filter(f"weight >= {_JUST_BELOW_HALF} * total")
    estimates = materialize(aggregate(upper_half, _CELL_KEY, compliance="min(ratio)"))

    errors = stack(
        lookup_join(ranked, estimates, _CELL_KEY),
        [*_CELL_KEY, "ts"],
        [
            {"compensated": "false", "error": "abs(lift)"},
            {"compensated": "true", "error": "abs(lift - compliance * f)"},
        ],
    )
    median_errors = aggregate(
        with_quantiles(
            errors, [*_CELL_KEY, "compensated"], "error", "ts", {"middle": 0.5}
        ),
        _CELL_KEY,
        median_before="max(middle) FILTER (WHERE NOT compensated)",
        median_after="max(middle) FILTER (WHERE compensated)",
    )
    cell_stats = (
        totals.drop("total").join(estimates, _CELL_KEY).join(median_errors, _CELL_KEY)
    )
    return cell_stats.selectExpr(
        "IF(is_known, cell, NULL) AS cell_id", "* EXCEPT (is_known, cell)"
    )
