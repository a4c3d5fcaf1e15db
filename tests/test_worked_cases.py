"""Small tables made up for these tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from tideflow.plans import clicks, orders, sensors, topics, windows
from tideflow.sources import sinks
from tideflow.sources.tables import SCHEMAS

T = 1_772_409_600  # a full hour, in seconds


@pytest.fixture()
def result(spark, tmp_path):
    """Run a job over given tables and return its rows, sorted."""

    def run(job, **tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return sorted((tuple(r) for r in job(spark, str(tmp_path)).collect()), key=repr)

    return run


def test_login_failure_alerts(result):
    logins = [
        (1, 7, "a", "fail", 100), (2, 7, "a", "fail", 101), (3, 7, "a", "fail", 101), (4, 7, None, "fail", 102),
        (5, 7, None, "fail", 102),  # the same attempt again
        (6, 7, "a", "fail", 104), (7, 7, "a", "success", 105), (8, 7, "a", "fail", 105), (9, 8, "a", "fail", 105), (10, 8, "a", "FAIL", 106),
    ]
    assert result(orders.login_failure_alerts, login_events=logins) == [(7, 1, 2, 100, 101), (7, 2, 4, 101, 102)]


def test_purchases_after_login_alerts(result):
    logins = [(i, u, "a", "fail", t) for i, (u, t) in enumerate([(7, 1000), (7, 1001), (7, 1002), (7, 2000), (7, 2001), (8, 1000), (8, 1002)])]
    clicks_made = [
        (1, 7, 50, 1, "buy", 1001), (2, 7, 50, 1, "buy", 1001),  # the second is the same purchase again
        (3, 7, 50, 2, "buy", 2801), (4, 7, 51, None, "buy", 2802), (5, 7, 51, None, "buy", 3802), (6, 7, 51, None, "pv", 2001), (7, 8, 50, 1, "buy", 1002),
        (8, 7, 52, 1, "buy", 1000),
    ]
    got = result(orders.purchases_after_login_alerts, login_events=logins, user_behavior=clicks_made)
    assert got == [(1, 7, 50, 1001, 1, 1001), (3, 7, 50, 2801, 3, 2001), (4, 7, 51, 2802, 2, 2001)]


def test_order_timeout(result):
    events = [
        (1, 1, "create", "", 100), (2, 1, "pay", "x", 1000), (3, 2, "create", "", 100), (4, 2, "pay", "", 1001),
        (5, 3, "create", "", 100), (6, 3, "create", "", 50), (7, 4, "pay", "y", 60), (8, 5, "CREATE", "", 60),
    ]
    assert result(orders.order_timeout, order_events=events) == [(2, 100, 1001), (3, 50, None)]


def test_hot_items(result):
    views = [(i, 1, item, 1, kind, T + at) for i, (item, kind, at) in enumerate([(5, "pv", 0), (5, "pv", 10), (4, "pv", 299), (3, "pv", 299), (9, "PV", 5), (2, "pv", 299), (2, "pv", 300)])]
    got = result(clicks.hot_items_hourly_top3, user_behavior=views)
    end = lambda n: T + 300 * n
    want = [(end(1), 1, 5, 2), (end(1), 2, 2, 1), (end(1), 3, 3, 1)]
    want += [(end(n), rank, item, pv) for n in range(2, 13) for rank, item, pv in ((1, 2, 2), (2, 5, 2), (3, 3, 1))]
    assert got == sorted(want + [(end(13), 1, 2, 1)], key=repr)


def test_user_sessions(result):
    events = [(1, 1, 9, 1, "pv", 0), (2, 1, 9, 1, "buy", 1800), (3, 1, 9, 1, "pv ", 3601), (4, 2, 9, 1, "pv", 5), (5, 2, 9, 1, "pv", 5)]
    assert result(clicks.user_sessions, user_behavior=events) == [(1, 0, 3600, 2, 1, 1), (1, 3601, 5401, 1, 0, 0), (2, 5, 1805, 2, 2, 0)]


READINGS = [(1, "a", 60_000, 5), (2, "b", 10_000, None), (3, "a", 119_999, 8), (4, "a", 70_000, None), (5, "a", 120_000, 1), (6, "a", 119_999, 2)]


def test_watermark_trace(result):
    marks = [None, 56_999, 56_999, 116_998, 116_998, 116_999]
    assert result(windows.watermark_trace, sensor_readings=READINGS) == [(r[0], r[1], r[2], m) for r, m in zip(READINGS, marks)]


def test_sensor_window_stats(result):
    want = [("a", 120_000, 1, 0, 1, 1, 1.0), ("a", 60_000, 4, 1, 2, 8, 5.0), ("b", 0, 1, 1, None, None, None)]
    assert result(sensors.sensor_window_stats, sensor_readings=READINGS) == want


def test_sensor_session_gaps(result):
    times = [0, 2_000, 5_000, 5_000, 15_001, 75_001]  # silences of 2, 3, 0, 10.001 and 60 seconds
    got = result(sensors.sensor_session_gaps, sensor_readings=[(i, "a", t, 1) for i, t in enumerate(times)])
    counts = dict(zip(sensors.SESSION_GAPS, (4, 3, 3, 1, 1, 1)))
    assert got == sorted([("a", gap, n) for gap, n in counts.items()], key=repr)


def test_latest_reading_and_repeated_merge(spark, result, tmp_path):
    want = [("a", 5, 120_000, 1), ("b", 2, 10_000, None)]
    assert result(topics.sensor_latest_upsert, sensor_readings=READINGS) == want
    batch = spark.createDataFrame([(i, s, t, v) for s, i, t, v in READINGS], topics.LATEST_SCHEMA)
    for _ in range(2):  # merging again changes nothing
        merged = sinks.merge_latest(spark, f"{tmp_path}/table", batch, ["id"], ["ts", "seq"], topics.LATEST_SCHEMA)
        assert sorted(map(tuple, merged.collect())) == want


def test_channel_install_funnel(result):
    actions = [
        (1, 1, "install", "x", 5), (2, 1, "download", "x", 10), (3, 1, "install", "x", 10), (4, 1, "uninstall", "x", 9),
        (5, 2, "download", None, 1), (6, 2, "install", None, 2), (7, 2, "uninstall", None, 3), (8, 2, "uninstall", None, 3),
        (9, 3, "install", "y", 1), (10, 3, "download", "y", 2), (11, 3, "uninstall", "y", 3), (12, 4, "Install", "z", 1),
    ]
    assert result(clicks.channel_install_funnel, app_marketing=actions) == [("x", 1, 1, 0), ("y", 1, 0, 0), ("z", 0, 0, 0), (None, 1, 1, 1)]


def test_hourly_installed_base(result):
    hour = 3_600_000
    actions = [
        (1, 1, "install", "x", 5), (2, 1, "install", "y", hour - 1), (3, 2, "install", "y", hour), (4, 1, "uninstall", "y", 2 * hour + 1),
        (5, 1, "install", "y", 2 * hour + 2), (6, 2, "install", None, 3 * hour), (7, 1, "uninstall", "q", 3 * hour),
    ]
    want = [("y", 0, 1, 0, 1), ("y", hour, 1, 0, 2), ("y", 3 * hour, 0, 2, 0), (None, 3 * hour, 1, 0, 1)]
    assert result(clicks.hourly_installed_base, app_marketing=actions) == sorted(want, key=repr)
