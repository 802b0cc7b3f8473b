"""Tests for the lifecycle of published tables: corrections, failures, archiving and naming."""

import pytest
from formtrace.functions import DAY_MS
from formtrace.plans.history import ReadingHistory
from formtrace.schema import LATE_READINGS, SENSOR_READINGS
from formtrace.sources import tables
from formtrace.sources.tables import Table
from tests.odd_data import ms_to_datetime, make_reading, write_table

MONTH_MS = 30 * DAY_MS


def test_history_supports_point_in_time_queries(spark, root):
    raw_df = spark.createDataFrame([make_reading(1, 1, "x", 0, 1.0)], SENSOR_READINGS)
    late_df = spark.createDataFrame(
        [(1, ms_to_datetime(50), *make_reading(1, 1, "x", 0, 2.0))], LATE_READINGS
    )
    history = ReadingHistory(root).write(raw_df, late_df)
    snapshots = [
        history.as_known_at(ms_to_datetime(ms), run_uuid=1).collect()
        for ms in (49.999, 50)
    ]
    assert snapshots == [[(1, 1, "x", 0, 1.0)], [(1, 1, "x", 0, 2.0)]]
