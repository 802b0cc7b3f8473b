"""Anomaly scoring of force vectors per design and robot."""

from itertools import combinations

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, double, finite
from formtrace.operators.joins import lookup_join
from formtrace.operators.runs import with_design_id
from formtrace.schema import AXES, ROBOT_KEY
from formtrace.sources.scratch import materialize

_GROUP_KEY = ["design_id", "robot_id"]
# A correlation matrix with a smaller determinant is numerically singular.
_SINGULARITY_THRESHOLD = 1e-12


def compute_anomaly_scores(
    forces_df: DataFrame, run_metadata_df: DataFrame, threshold: float = 16.27
) -> DataFrame:
    """Compute the squared Mahalanobis distance of each force sample from its group mean.

    The default threshold is exceeded by one in a thousand normally distributed samples. The score
    is null for groups with fewer than four samples or a singular covariance matrix.
    """
    samples_df = materialize(
        with_design_id(forces_df.drop("f"), run_metadata_df, "left")
    )
    moments_df = aggregate(
        samples_df,
        _GROUP_KEY,
        n="count(*)",
        **{f"mean_{a}": f"avg(f{a})" for a in AXES},
        **{f"spread_{a}": f"stddev_samp(f{a})" for a in AXES},
        **{
            f"{a}{b}": f"try_divide(covar_samp(f{a}, f{b}), stddev_samp(f{a}) * stddev_samp(f{b}))"
            for a, b in combinations(AXES, 2)
        },
    )
    stats_df = derive(
        moments_df, det="1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz"
    )
    valid_stats_df = materialize(
        stats_df.filter(
            f"n >= 4 AND {finite('det')} AND det > {double(_SINGULARITY_THRESHOLD)}"
        )
    )
    standardized_df = derive(
        lookup_join(samples_df, valid_stats_df, _GROUP_KEY, "left"),
        **{a: f"(f{a} - mean_{a}) / spread_{a}" for a in AXES},
    )
    # The inverse of the correlation matrix is its adjugate divided by its determinant.
    score = """(x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
                + 2 * x * y * (xz * yz - xy)
                + 2 * x * z * (xy * yz - xz)
                + 2 * y * z * (xy * xz - yz)) / det"""
    return derive(standardized_df, score=score).selectExpr(
        *ROBOT_KEY, "ts", "score", f"score > {double(threshold)} AS is_anomaly"
    )
