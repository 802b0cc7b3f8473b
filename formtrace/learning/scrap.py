"""Scrap classification from force history, trained on inspected runs.

Two signals indicate a defective sheet: a sharp force drop caused by a tear, and a force that is
high for the material and thickness. Both can be computed at any point in a run from the readings
so far, so completed runs and live warnings share the same features.
"""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, floor_to
from formtrace.learning.regression import Features, clip_expr
from formtrace.operators.joins import LookupTable, lookup_join
from formtrace.operators.readings import force_samples
from formtrace.operators.runs import sheets
from formtrace.operators.series import with_running_aggregates
from formtrace.schema import ROBOT_KEY, RUN_KEY
from formtrace.session import run_concurrently
from formtrace.sources.files import Location
from formtrace.sources.scratch import materialize

LEVEL_WINDOW_MS = 5000
# Below this many newtons the tool is not touching the sheet.
_CONTACT_FORCE = 100

_FEATURES = Features(
    numbers=[
        "usual",
        "usual IS NULL",
        "robot_id = 2",
        # Only a force drop of more than about 20% indicates a tear.
        clip_expr("least(level - usual + 0.2, 0)", 0.3),
        clip_expr("IF(usual IS NULL, 0, ln(thickness_mm))", 5),
        "usual IS NOT NULL AND thickness_mm IS NULL",
    ],
    categories={"IF(usual IS NULL, NULL, material)": 64},
)


def compute_force_levels(readings: DataFrame) -> DataFrame:
    """Compute the log median force per robot and five-second bucket; null when not under load."""
    bucketed = derive(
        force_samples(readings), sampled_at="ts", ts=floor_to("ts", LEVEL_WINDOW_MS)
    )
    median_expr = "percentile_disc(0.5) WITHIN GROUP (ORDER BY f)"
    medians = aggregate(
        bucketed, [*ROBOT_KEY, "ts"], f=median_expr, last_ts="max(sampled_at)"
    )
    return derive(
        medians, level=f"IF(f > {_CONTACT_FORCE}, ln(least(f, 1e6)), NULL)"
    ).drop("f")


def with_running_mean_level(levels: DataFrame) -> DataFrame:
    """Drop null levels and add ``usual``, the running mean level per run and robot."""
    contact_levels = levels.filter("level IS NOT NULL")
    running_totals = with_running_aggregates(
        contact_levels, ROBOT_KEY, sums={"total": "level", "n": "1"}
    )
    return derive(running_totals, usual="total / n").drop("total", "n")


def _with_sheet_and_label(df: DataFrame, run_register: DataFrame) -> DataFrame:
    return lookup_join(df, sheets(run_register, "scrapped"), RUN_KEY, "left")


def _fit(examples: DataFrame, weight: str = "1D") -> LogisticRegressionModel:
    labelled = derive(examples.filter("scrapped IS NOT NULL"), weight=weight)
    # One featureless example per class acts as a weak prior and allows fitting with no labels.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS scrapped", "1D AS weight"
    )
    train_df = _FEATURES.add_to(labelled.unionByName(prior, allowMissingColumns=True))
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=50, tol=1e-4, weightCol="weight"
    )
    return estimator.fit(derive(train_df, label="double(scrapped)"))


def _score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    scored = model.transform(_FEATURES.add_to(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def _build_final_run_features(
    readings: DataFrame, run_register: DataFrame
) -> DataFrame:
    """Build end-of-run features per robot. A run with no load gets one row with null levels."""
    final_levels = aggregate(
        compute_force_levels(readings).filter("level IS NOT NULL"),
        ROBOT_KEY,
        level="max_by(level, ts)",
        usual="avg(level)",
    )
    runs = readings.select(*RUN_KEY).distinct().join(final_levels, "run_uuid", "left")
    return _with_sheet_and_label(runs, run_register)


def _average_score_per_run(scored: DataFrame) -> DataFrame:
    return aggregate(scored, ["run_uuid", "scrapped"], scrap_score="avg(score)")


def classify_runs(
    readings: DataFrame,
    run_register: DataFrame,
    model_path: Location,
    num_folds: int = 4,
) -> DataFrame:
    """Return out-of-fold scores for every run, and save a model fitted on all folds."""
    fold_expr = f"pmod(xxhash64(run_uuid), {num_folds})"
    examples = materialize(
        derive(_build_final_run_features(readings, run_register), fold=fold_expr)
    )

    def score_fold(fold: int) -> DataFrame:
        return _score(
            examples.filter(f"fold = {fold}"), _fit(examples.filter(f"fold != {fold}"))
        )

    actions = [partial(score_fold, fold) for fold in range(num_folds)]
    *scored_folds, _ = run_concurrently(
        model_path.spark, [*actions, lambda: _fit(examples).save(model_path.uri)]
    )
    return _average_score_per_run(reduce(DataFrame.unionByName, scored_folds))


def score_new_runs(
    readings: DataFrame, run_register: DataFrame, model_path: Location
) -> DataFrame:
    """Score runs with the model that ``classify_runs`` saved."""
    model = LogisticRegressionModel.load(model_path.uri)
    return _average_score_per_run(
        _score(_build_final_run_features(readings, run_register), model)
    )


def train_early_warning(
    readings: DataFrame, run_register: DataFrame, model_path: Location
) -> None:
    """Fit and save a model for in-progress runs, weighting runs equally regardless of length."""
    examples = materialize(
        _with_sheet_and_label(
            with_running_mean_level(compute_force_levels(readings)), run_register
        )
    )
    example_counts = materialize(aggregate(examples, ROBOT_KEY, moments="count(*)"))
    _fit(lookup_join(examples, example_counts, ROBOT_KEY), weight="1 / moments").save(
        model_path.uri
    )


def score_partial_runs(
    levels: DataFrame, sheet_lookup: LookupTable, model: LogisticRegressionModel
) -> DataFrame:
    """Return ``run_uuid, ts, score`` as of the last sample in each five-second bucket."""
    scored = _score(sheet_lookup.join(with_running_mean_level(levels), "left"), model)
    bucket_scores = aggregate(
        scored, ["run_uuid", "ts AS slot"], ts="max(last_ts)", score="avg(score)"
    )
    return bucket_scores.drop("slot")
