"""Chunked and sliced operators return the same results as a single pass over each group."""

import random

import pandas as pd
import pytest

from formtrace import settings
from formtrace.operators.ranks import with_rank, with_quantiles
from formtrace.operators.series import (
    StepSums,
    with_running_aggregates,
    shifted_column_name,
    with_neighbours,
)
from formtrace.operators.stretches import Sessionizer
from tests.compare import to_arrow_table, assert_same_rows
from tests.conftest import configured


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build series of 1 to 200 rows around the Unix epoch, with ties, nulls and multi-chunk gaps."""
    rng, records = random.Random(5), []
    for key, length in enumerate([1, 2, 3, 7, 200]):
        ts = -300
        for _ in range(length):
            ts += rng.choice([1, 1, 1, 2, 3, 40, 500])
            records.append((key, ts, rng.choice([None, -1.0, 2.0, 2.0, rng.random()])))
    return pd.DataFrame(records, columns=["key", "ts", "x"])


@pytest.fixture(params=[1, 16, 10**9])
def rows(request, spark, table):
    with configured(spark, {settings.CHUNK_MILLIS: str(request.param)}):
        yield spark.createDataFrame(
            to_arrow_table(table.sample(frac=1, random_state=1))
        )


@pytest.mark.parametrize(("before", "after"), [(2, 0), (1, 3)])
def test_lag_and_lead_columns(rows, table, before, after):
    offsets = [offset for offset in range(-before, after + 1) if offset]
    expected = table.assign(
        **{
            shifted_column_name("x", k): table.groupby("key").x.shift(-k)
            for k in offsets
        }
    )
    assert_same_rows(with_neighbours(rows, ["key"], ["x"], before, after), expected)


def test_forward_fill_and_cumulative_sum(rows, table):
    groups = table.groupby("key")
    expected = table.assign(held=groups.x.ffill(), total=groups.ts.cumsum())
    assert_same_rows(
        with_running_aggregates(
            rows, ["key"], latest={"held": "x"}, sums={"total": "ts"}
        ),
        expected,
    )


def test_sums_consecutive_differences(rows, table):
    abs_diffs = table.groupby("key").x.diff().abs().groupby(table.key)
    expected = pd.DataFrame(
        {"points": abs_diffs.size(), "way": abs_diffs.sum(min_count=1)}
    ).reset_index()
    assert_same_rows(
        StepSums(["key"], ["x"], {"way": "abs(x - previous_x)"})(rows), expected
    )


def test_sessionizer_splits_on_state_change_or_gap(rows, table):
    state = table.x.fillna(99)
    is_session_start = (state != state.shift()) | ~(
        table.groupby("key").ts.diff() <= 40
    )
    expected = table.groupby(is_session_start.cumsum()).agg(
        key=("key", "first"),
        start_ts=("ts", "min"),
        end_ts=("ts", "max"),
        n=("ts", "size"),
    )
    sessionizer = Sessionizer(["key"], {"n": "sum"}, state=["x"], max_pause_ms=40)
    assert_same_rows(
        sessionizer(rows.selectExpr("*", "1 AS n")).select(*expected), expected
    )


def test_ranks_continue_across_slices(spark, as_if_huge, table):
    expected = table.assign(
        group_size=table.groupby("key").ts.transform("size"),
        rank=table.groupby("key").cumcount(),
    )
    assert_same_rows(
        with_rank(spark.createDataFrame(to_arrow_table(table)), ["key"], ["ts"]),
        expected,
    )


def test_quantiles_of_small_and_large_groups(spark, both_scales, table):
    non_null = table.dropna()
    probabilities = {"least": 0, "p33": 0.33, "p50": 0.5, "greatest": 1}
    values = non_null.groupby("key").x
    expected = non_null.assign(
        group_size=values.transform("size"),
        **{
            name: values.transform("quantile", probability)
            for name, probability in probabilities.items()
        },
    )
    actual = with_quantiles(
        spark.createDataFrame(to_arrow_table(non_null)),
        ["key"],
        "x",
        "ts",
        probabilities,
    )
    assert_same_rows(actual, expected)
