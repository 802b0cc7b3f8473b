"""Tests that jobs match their SQL definitions on edge-case data split into tiny chunks."""

import pytest

from formtrace.catalog import QUERIES
from formtrace.definitions import list_definitions
from tests.compare import assert_same_rows, run_reference_query


@pytest.mark.parametrize(
    "name", [name for name in list_definitions() if name in QUERIES]
)
def test_job_matches_sql_definition(spark, as_if_huge, odd_dir, name):
    expected = run_reference_query(odd_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)
