"""Example-based tests for the gap fill policies."""

import pytest

from formtrace.operators.fill import GapFiller, fill_gaps
from tests.odd_data import NAN

TIMES = [0, 2000, 2500, 4000, 9000]
EXAMPLES = {
    "gaps": (
        [None, 10.0, None, 30.0, None],
        {
            "keep_gaps": [None, 10, None, 30, None],
            "carry_forward": [10, 10, 10, 30, 30],
            "backward": [10, 10, 30, 30, None],
            "midpoint": [10, 10, 20, 30, 30],
            "linear": [10, 10, 15, 30, 30],
            "nearest": [None, 10, 10, 30, None],
            "first_value_mean": [10, 10, 10, 20, 20],
        },
    ),
    "blanks repeat the latest value": (
        [NAN, 10.0, None, NAN, 30.0],
        {
            "keep_gaps": [None, 10, None, 10, 30],
            "backward": [10, 10, 10, 10, 30],
            "midpoint": [10, 10, 10, 10, 30],
            "linear": [10, 10, 10, 10, 30],
        },
    ),
    "a silent channel": ([None, NAN, None, None, None], {"midpoint": [None] * 5}),
}


@pytest.mark.parametrize("example", EXAMPLES)
def test_fill_policies(spark, both_scales, example):
    values, expected = EXAMPLES[example]
    rows = [(1, ts, value) for ts, value in zip(TIMES, values)] + [(2, 2500, 99.0)]
    wide_df = spark.createDataFrame(rows, "run_uuid BIGINT, ts BIGINT, x_1 DOUBLE")
    filled_df = GapFiller({policy: (policy, "x_1") for policy in expected})(wide_df)
    first_run = filled_df.filter("run_uuid = 1").toArrow().sort_by("ts")
    assert first_run.select(list(expected)).to_pydict() == expected


def test_rejects_unknown_fill_policy(spark):
    with pytest.raises(ValueError, match="Unknown fill policy"):
        fill_gaps(spark.range(1), "cubic")
