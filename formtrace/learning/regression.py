"""Feature vector assembly for MLlib, and linear regression that is robust to outliers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from formtrace.functions import derive, double
from formtrace.sources.files import Location
from formtrace.sources.scratch import cached

# Far above any real reading, but small enough to keep sums of squares precise for the solver.
_MAX_FEATURE_VALUE = 1e6
_RESIDUAL_EXPR = "(label - prediction)"


def clip_expr(expr: str, limit: float = _MAX_FEATURE_VALUE) -> str:
    """Return SQL that clips ``expr`` to ``[-limit, limit]`` and replaces null or NaN with 0."""
    filled_expr = f"coalesce(nanvl(double({expr}), NULL), 0D)"
    return f"least(greatest({filled_expr}, {double(-limit)}), {double(limit)})"


@dataclass(frozen=True)
class Features:
    """Numeric feature expressions, and categorical ones mapped to their number of hash buckets.

    The transformation is stateless, so unseen categories and missing values need no extra handling.
    """

    numbers: Sequence[str]
    categories: Mapping[str, int] = field(default_factory=dict)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        numeric_cols = {
            f"_number_{i}": clip_expr(sql) for i, sql in enumerate(self.numbers)
        }
        categorical_cols = {
            f"_name_{i}": f"coalesce(string({c}), '')"
            for i, c in enumerate(self.categories)
        }
        features_df = derive(df, **numeric_cols, **categorical_cols)
        for name, num_buckets in zip(categorical_cols, self.categories.values()):
            hasher = FeatureHasher(
                inputCols=[name], outputCol=f"{name}_slots", numFeatures=num_buckets
            )
            features_df = hasher.transform(features_df)
        input_cols = [*numeric_cols, *(f"{name}_slots" for name in categorical_cols)]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(features_df)
        return assembled.selectExpr(*df.columns, "features")


@dataclass(frozen=True)
class RobustRegression:
    """Iteratively reweighted least squares with Cauchy weights.

    Each iteration weights rows by their residuals from the previous fit. ``first_guess`` provides
    the initial prediction.
    """

    label: str
    features: Features
    first_guess: str | None = None
    fits: int = 2

    def train(self, df: DataFrame, model_path: Location) -> None:
        """Fit on the labelled rows and save the model. Nothing is saved if there are no labels."""
        train_df = self.features.add_to(
            df.filter(f"{self.label} IS NOT NULL")
        ).selectExpr(
            "features",
            f"{clip_expr(self.label)} AS label",
            f"{clip_expr(self.first_guess or self.label)} AS prediction",
        )
        with cached(train_df):
            model = self._fit(train_df)
        if model is not None:
            model.save(model_path.uri)

    def _fit(self, train_df: DataFrame) -> LinearRegressionModel | None:
        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
        for _ in range(self.fits):
            (scale,) = train_df.selectExpr(
                f"percentile_approx(abs({_RESIDUAL_EXPR}), 0.5, 1000)"
            ).first()
            if scale is None:
                return None
            weight_expr = (
                f"1 / (1 + pow({_RESIDUAL_EXPR} / {double(max(scale, 1e-6))}, 2))"
            )
            weighted = derive(train_df, weight=weight_expr).drop("prediction")
            model = estimator.fit(weighted)
            train_df = model.transform(weighted)
        return model

    def predict(
        self, df: DataFrame, model_path: Location, prediction_col: str
    ) -> DataFrame:
        """Add the saved model's predictions as ``prediction_col``, or nulls if no model was saved."""
        if not model_path.exists():
            return derive(df, **{prediction_col: "CAST(NULL AS DOUBLE)"})
        model = LinearRegressionModel.load(model_path.uri).setPredictionCol(
            prediction_col
        )
        return model.transform(self.features.add_to(df)).drop("features")
