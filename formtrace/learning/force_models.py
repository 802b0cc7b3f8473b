"""Models that predict force from tool position, the other robot's forces or recent history.

Each model has one function that builds its examples and another that trains on those not marked
``is_test``, saves the model to a new directory and scores all examples with the saved model.
"""

from functools import partial

from pyspark.sql import DataFrame

from formtrace.functions import stack
from formtrace.learning.regression import Features, RobustRegression, clip_expr
from formtrace.mechanics.forces import (
    forming_forces_with_position,
    rolling_stats,
    with_future_peak,
)
from formtrace.operators.joins import lookup_join
from formtrace.operators.pivot import align_channels
from formtrace.operators.readings import all_not_null, force_samples
from formtrace.operators.runs import sheets
from formtrace.operators.series import with_time_span
from formtrace.schema import FORCE_CHANNELS, FORCES, ROBOT_KEY, RUN_KEY, robot_columns
from formtrace.session import run_concurrently
from formtrace.sources.files import Location

# Material, thickness, depth and position scale the force, so they are additive in log space. The
# first seconds of a run, before the tool makes contact, get separate terms.
_MOTION_REGRESSION = RobustRegression(
    label="log1p(f)",
    features=Features(
        numbers=[clip_expr("ln(thickness_mm)", 5), "thickness_mm IS NULL"],
        categories={
            "material": 64,
            "round(z)": 64,
            "least((ts - first_ts) DIV 500, 10)": 64,
            "struct(design_id, floor(x / 100), floor(y / 100))": 256,
        },
    ),
)

# Rolling features are relative to the current force and clipped, because larger differences
# indicate a spike or the initial contact.
_RECENT_PEAK = "log1p(max_force) - log1p(f)"
_FORECAST_REGRESSION = RobustRegression(
    label="log1p(coming_peak)",
    features=Features(
        [
            "log1p(f)",
            clip_expr(_RECENT_PEAK, 0.5),
            f"{_RECENT_PEAK} > 0.5",
            clip_expr("log1p(mean_force) - log1p(f)", 0.5),
            "log1p(samples)",
        ]
    ),
    first_guess=f"log1p(f) + {clip_expr(_RECENT_PEAK, 0.5)}",
    fits=1,
)

_LOAD_CELL_REGRESSIONS = {
    field: RobustRegression(f"{field}_2", Features(robot_columns(FORCES, 1)))
    for field in FORCES
}


def _log_force_to_newtons(log_force: str) -> str:
    return (
        f"IF({log_force} IS NULL, NULL, expm1(least(greatest({log_force}, 0D), 700D)))"
    )


def build_motion_examples(
    readings_df: DataFrame, run_metadata_df: DataFrame
) -> DataFrame:
    """Return the forming robot's force samples with position, run timing and sheet properties."""
    samples_df = with_time_span(forming_forces_with_position(readings_df), ROBOT_KEY)
    return lookup_join(samples_df, sheets(run_metadata_df), RUN_KEY, "left")


def predict_force_from_motion(examples_df: DataFrame, model_dir: Location) -> DataFrame:
    """Compute ``predicted_f`` from position, time, design and sheet, using no force features."""
    _MOTION_REGRESSION.train(examples_df.filter("NOT is_test"), model_dir)
    return _MOTION_REGRESSION.predict(examples_df, model_dir, "estimate").selectExpr(
        "run_uuid",
        "ts",
        "is_test",
        "f",
        f"{_log_force_to_newtons('estimate')} AS predicted_f",
    )


def build_load_cell_examples(readings_df: DataFrame) -> DataFrame:
    """Return both robots' aligned forces for rows where all of robot 1's forces are non-null."""
    return align_channels(readings_df, channels=FORCE_CHANNELS).filter(
        all_not_null(robot_columns(FORCES, 1))
    )


def predict_load_cell_forces(examples_df: DataFrame, models_dir: Location) -> DataFrame:
    """Compute ``predicted`` for each force component of robot 2 from robot 1's forces."""
    train_df = examples_df.filter("NOT is_test")
    run_concurrently(
        models_dir.spark,
        [
            partial(model.train, train_df, models_dir / field)
            for field, model in _LOAD_CELL_REGRESSIONS.items()
        ],
    )
    for field, model in _LOAD_CELL_REGRESSIONS.items():
        examples_df = model.predict(
            examples_df, models_dir / field, f"estimate_{field}"
        )
    rows = (
        {"field": f"'{f}'", "actual": f"{f}_2", "predicted": f"estimate_{f}"}
        for f in FORCES
    )
    long_df = stack(examples_df, ["run_uuid", "ts", "is_test"], rows)
    return long_df.select("run_uuid", "ts", "field", "is_test", "actual", "predicted")


def build_forecast_examples(readings_df: DataFrame) -> DataFrame:
    """Return force samples with trailing 5-second statistics and the peak of the next 5 seconds."""
    return rolling_stats(with_future_peak(force_samples(readings_df).drop(*FORCES)))


def forecast_peak(examples_df: DataFrame, model_dir: Location) -> DataFrame:
    """Compute ``predicted_peak`` using only features from samples up to ``ts``."""
    _FORECAST_REGRESSION.train(examples_df.filter("NOT is_test"), model_dir)
    return _FORECAST_REGRESSION.predict(examples_df, model_dir, "estimate").selectExpr(
        *ROBOT_KEY,
        "ts",
        "is_test",
        "f",
        "coming_peak",
        f"{_log_force_to_newtons('estimate')} AS predicted_peak",
    )
