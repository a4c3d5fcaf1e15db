"""Physical plan checks: no Python where built-ins suffice, no single-task
window over all rows, column pruning and filter pushdown at the scan."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest

from tideflow.plans import clicks, orders, patterns, sensors, windows

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF")

JVM_ONLY = [
    sensors.sensor_rolling_sum,
    sensors.sensor_rolling_max_by_first,
    sensors.running_average,
    sensors.retract_changelog,
    sensors.jump_alert,
    sensors.rolling_top3,
    sensors.broadcast_switch,
    sensors.rising_alarm,
    sensors.over_rows_count_sum,
    windows.tumbling_window_count,
    windows.sliding_window_count,
    windows.session_window_count,
    windows.window_lateness_firings,
    patterns.cep_group,
    patterns.cep_times_or_more,
    patterns.cep_followed_by,
    clicks.unique_visitor_rolling,
    clicks.hot_items_hourly_top3,
    clicks.user_sessions,
    orders.order_receipt_reconciliation,
    orders.login_failure_alerts,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_in_plan(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    assert not any(op in text for op in PYTHON_OPERATORS), fn.__name__


def test_unkeyed_scan_is_split_by_chunk(spark, sf01, small_chunks):
    text = plan_text(windows.watermark_trace(spark, sf01))
    assert "hashpartitioning(_chunk" in text
    # the only single-partition step is the prefix over the per-chunk table
    assert text.count("SinglePartition") == 1


def test_hot_keys_split_by_chunk(spark, sf01, small_chunks):
    text = plan_text(sensors.sensor_rolling_sum(spark, sf01))
    assert "hashpartitioning(id" in text and "_chunk" in text
    # the rows are shuffled by part once, for the window and the join; the other column is that of the totals
    shuffled = Counter(re.findall(r"hashpartitioning\((_group#\d+), _chunk", text))
    assert sorted(shuffled.values()) == [1, 2]


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(windows.tumbling_window_count(spark, sf01))
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint>" in text


def test_pattern_condition_reaches_scan(spark, sf01):
    text = plan_text(patterns.cep_single(spark, sf01))
    assert "GreaterThanOrEqual(vc,140)" in text


@pytest.mark.parametrize("fn", [clicks.hot_items_hourly_top3, sensors.udtaf_top2], ids=["hot_items", "top2"])
def test_top_k_limited_before_shuffle(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_session_scans_set_their_number_of_tasks(spark, sf01, small_chunks):
    """Spark must not join the partitions that a session scan sorts."""
    plan = windows.session_window_count(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2
