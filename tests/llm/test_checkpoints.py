"""Tests for checkpointing intermediate DataFrames."""

from formtrace.llm.checkpoints import store


def test_store_leaves_unset_config_unset(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert store(spark.range(3)).count() == 3
    assert spark.conf.get(key, None) is None
