"""Physical-plan properties: JVM-only execution, pushed filters, pruned columns."""

import pytest

from keelson.operators import history as h
from keelson.plans import history_jobs, message_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_topic_filter_pushed_and_columns_pruned(spark, tiny_dir):
    df = message_jobs.counter_totals(spark, tiny_dir)
    scan = df._jdf.queryExecution().executedPlan().toString()
    formatted = _formatted(spark, df)
    assert "EqualTo(topic,sales)" in formatted
    read_schema = [line for line in formatted.splitlines() if line.startswith("ReadSchema")][0]
    assert "key" not in read_schema and "timestamp" not in read_schema
    assert scan.count("regexp_extract_all") == 1


def test_merge_never_windows_over_raw_versions(spark, tiny_dir):
    """Every window in a merge runs over the per-(key, day) aggregate, never over raw versions."""
    hist, changes = history_jobs._inputs(spark, tiny_dir)
    formatted = _formatted(spark, h.merge(hist, changes))
    body = formatted.split("\n\n", 1)[1]
    windows = [blk for blk in body.split("\n\n") if blk.lstrip().startswith("(") and ") Window" in blk.split("\n")[0]]
    assert windows
    assert all("_chosen" in w for w in windows)
