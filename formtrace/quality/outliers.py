"""Outlier detection and removal using IQR fences and a rolling median."""

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, double, norm
from formtrace.operators.motion import SAMPLED_PATH
from formtrace.operators.ranks import with_quantiles
from formtrace.operators.readings import all_not_null
from formtrace.operators.series import shifted_column_name, with_neighbours
from formtrace.schema import AXES, CHANNEL_KEY, FIELDS, FORCES, READING_KEY, ROBOT_KEY
from formtrace.sources.scratch import materialize

_IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"


def with_iqr_fences(observations: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Add fences ``multiplier`` interquartile ranges below Q1 and above Q3 of each channel."""
    quartiles = with_quantiles(
        observations, CHANNEL_KEY, "value", "ts", {"q1": 0.25, "q3": 0.75}
    )
    margin = f"{double(multiplier)} * (q3 - q1)"
    df = derive(quartiles, lower_fence=f"q1 - {margin}", upper_fence=f"q3 + {margin}")
    return df.drop("q1", "q3", "group_size")


def find_iqr_outliers(observations: DataFrame) -> DataFrame:
    """Return the observations strictly outside the IQR fences for their run and channel."""
    return with_iqr_fences(observations).filter(_IS_OUTLIER)


def compute_outlier_free_stats(observations: DataFrame) -> DataFrame:
    """Compute distance and force statistics per run and robot, excluding IQR outliers."""
    pivoted_df = aggregate(
        with_iqr_fences(observations),
        [*ROBOT_KEY, "ts"],
        removed=f"count_if({_IS_OUTLIER})",
        **{
            f: f"min(value) FILTER (WHERE field = '{f}' AND NOT {_IS_OUTLIER})"
            for f in FIELDS
        },
    )
    pivoted_df = materialize(derive(pivoted_df, f=norm(FORCES)).drop(*FORCES))
    force_stats = aggregate(
        pivoted_df,
        ROBOT_KEY,
        removed="sum(removed)",
        mean_force="avg(f)",
        peak_force="max(f)",
    )
    distances = SAMPLED_PATH(pivoted_df.filter(all_not_null(AXES)))
    return force_stats.join(distances, list(ROBOT_KEY), "left").select(
        *ROBOT_KEY, "removed", "distance", "mean_force", "peak_force"
    )


def despike(
    observations: DataFrame, half_window: int = 3, threshold: float = 4.4478
) -> DataFrame:
    """Apply a Hampel filter with ``half_window`` observations on either side.

    A spike lies more than ``threshold`` median absolute deviations from the local median. The
    default corresponds to three standard deviations of Gaussian noise.
    """
    window_cols = [
        shifted_column_name("value", offset)
        for offset in range(-half_window, half_window + 1)
    ]

    def sort_nulls_last(values: list[str]) -> str:
        return f"sort_array(array({', '.join(values)}), false)"

    def median_expr(sorted_col: str) -> str:
        left = f"{sorted_col}[(n - 1) DIV 2]"
        right = f"{sorted_col}[n DIV 2]"
        return f"IF(n % 2 = 1, {left}, ({left} + {right}) / 2)"

    df = with_neighbours(
        observations, CHANNEL_KEY, ["value"], before=half_window, after=half_window
    )
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in window_cols)
    df = derive(df, n=non_null_count, levels=sort_nulls_last(window_cols))
    df = derive(df, local_median=median_expr("levels"))
    df = derive(
        df,
        deviations=sort_nulls_last(
            [f"abs({name} - local_median)" for name in window_cols]
        ),
    )
    max_deviation = f"{double(threshold)} * {median_expr('deviations')}"
    df = derive(df, is_spike=f"abs(value - local_median) > {max_deviation}")
    df = derive(df, despiked="IF(is_spike, local_median, value)")
    return df.select(*READING_KEY, "value", "local_median", "is_spike", "despiked")
