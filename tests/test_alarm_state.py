"""Folding readings in two parts, carrying per-key state across a horizon,
gives the same alarms as folding them all at once."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideflow.operators.alerts import rising_alarm_fold
from tideflow.operators.joins import latest_control

READING = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 6)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(READING, min_size=1, max_size=30), horizon=st.integers(0, 40))
def test_two_part_fold_equals_whole(spark, rows, horizon):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "seq bigint, id string, ts bigint, vc int")
    whole, _, _ = rising_alarm_fold(df, ["id"], "ts", "seq", "vc", 5)
    first, state, _ = rising_alarm_fold(df.where(F.col("ts") <= horizon), ["id"], "ts", "seq", "vc", 5, horizon=horizon)
    rest, _, _ = rising_alarm_fold(df.where(F.col("ts") > horizon), ["id"], "ts", "seq", "vc", 5, state=state)
    got = sorted(tuple(r) for r in first.unionByName(rest).collect())
    assert got == sorted(tuple(r) for r in whole.collect())


def test_latest_control_with_chunks(spark, small_chunks):
    data = spark.createDataFrame([(i, "d", t) for i, t in enumerate(range(0, 100, 3))], "seq bigint, id string, ts bigint")
    control = spark.createDataFrame(
        [(i, t, str(i % 3)) for i, t in enumerate(range(5, 100, 10))], "seq bigint, ts bigint, value string"
    )
    got = {r.ts: r.cmd for r in latest_control(data, control, "ts", "ts", "seq", "value", "cmd").collect()}
    assert got == {t: str((t - 5) // 10 % 3) if t >= 5 else None for t in range(0, 100, 3)}
