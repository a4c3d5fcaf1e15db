"""Every job that has reference SQL beside it returns exactly that SQL's
result, on the sf0.01 tables and on the small tables with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck
from tideflow.plans import clicks, monitoring, orders, patterns, sensors, text, topics, windows

BATCH_MODULES = [sensors, monitoring, windows, patterns, clicks, orders, text, topics]


def _pairs(modules):
    out = []
    for mod in modules:
        for name in dir(mod):
            sql = getattr(mod, name.upper() + "_SQL", None)
            fn = getattr(mod, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs(BATCH_MODULES))
def test_batch_job_matches_reference_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01).toPandas(), duck(sf01, sql))


@pytest.mark.parametrize("fn,sql", _pairs(BATCH_MODULES))
def test_batch_job_on_odd_tables(spark, data_dir, fn, sql):
    odd = os.path.join(data_dir, "odd")
    assert_same(fn(spark, odd).toPandas(), duck(odd, sql))


@pytest.mark.parametrize("fn,sql", _pairs([monitoring]))
def test_monitoring_with_split_sensors(spark, data_dir, small_chunks, fn, sql):
    small = os.path.join(data_dir, "sf0.001")
    assert_same(fn(spark, small).toPandas(), duck(small, sql))


@pytest.mark.parametrize(
    "fn,sql",
    [
        pytest.param(windows.session_window_count, windows.SESSION_WINDOW_COUNT_SQL, id="session_window_count"),
        pytest.param(windows.sql_session_sum, windows.SQL_SESSION_SUM_SQL, id="sql_session_sum"),
        pytest.param(clicks.user_sessions, clicks.USER_SESSIONS_SQL, id="user_sessions"),
    ],
)
def test_sessions_over_several_chunks(spark, data_dir, small_chunks, fn, sql):
    small = os.path.join(data_dir, "sf0.001")
    assert_same(fn(spark, small).toPandas(), duck(small, sql))
