"""Identify operating states with k-means clustering on speed and force."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double, floor_to
from formtrace.mechanics.kinematics import steps
from formtrace.operators.readings import force_samples, position_samples
from formtrace.schema import ROBOT_KEY
from formtrace.sources.scratch import materialize


def operating_states(
    readings: DataFrame, num_states: int = 4, bucket_ms: int = 5000, seed: int = 1
) -> DataFrame:
    """Assign each robot's time buckets to clusters by standardised log speed and log force."""
    bucket_keys = [*ROBOT_KEY, f"{floor_to('ts', bucket_ms)} AS bucket_start"]
    speeds = aggregate(
        steps(position_samples(readings)), bucket_keys, mean_speed="avg(speed)"
    )
    forces = aggregate(force_samples(readings), bucket_keys, mean_force="avg(f)")
    buckets = materialize(speeds.join(forces, [*ROBOT_KEY, "bucket_start"]))

    log_exprs = [f"least(log1p({name}), 710D)" for name in ("mean_speed", "mean_force")]
    num_buckets, *feature_stats = buckets.selectExpr(
        "count(*)", *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    if num_buckets == 0:
        return derive(buckets, state="0")
    zscore_exprs = (
        f"({expr} - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for expr, (mean, stddev) in zip(log_exprs, feature_stats)
    )
    features_df = buckets.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, zscore_exprs)))
    )
    model = KMeans(
        k=num_states, seed=seed, maxIter=200, tol=1e-3, predictionCol="state"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
