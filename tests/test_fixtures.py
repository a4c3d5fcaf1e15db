"""Small inline cases with hand-checked results, run through the operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideflow.functions import udfs
from tideflow.functions.text import java_split
from tideflow.operators import alerts, eventtime as et, patterns, rolling
from tideflow.operators.joins import latest_control, reconcile
from tideflow.operators.scan import Agg, running
from tideflow.plans.orders import pay_entries, receipt_entries

SCHEMA = "seq bigint, id string, ts bigint, vc int"
S1, S2 = "sensor_1", "sensor_2"


def frame(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], SCHEMA)


@pytest.fixture()
def f1(spark):
    return frame(spark, [(S1, 1, 10), (S1, 2, 20), (S2, 3, 30), (S2, 5, 50), (S1, 6, 60)])


@pytest.fixture()
def f2(spark):
    return frame(
        spark, [(S1, 1, 10), (S1, 200, 20), (S1, 300, 30), (S2, 4, 30), (S1, 6, 30), (S1, 9, 60), (S1, 5, 10)]
    )


@pytest.fixture()
def f3(spark):
    return frame(spark, [(S1, 1000, 10), (S1, 2000, 20), (S2, 3000, 30), (S1, 4000, 40), (S1, 5000, 50), (S2, 6000, 60)])


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_rolling_sum_keeps_first_time(f1):
    res = rolling.running_sum(f1, ["id"], "seq", "vc", "vc_sum", carry_first=["ts"])
    assert ordered(res, "id", "ts", "vc_sum") == [(S1, 1, 10), (S1, 1, 30), (S2, 3, 30), (S2, 3, 80), (S1, 1, 90)]


def test_jump_alerts_skip_exact_threshold(f1):
    res = alerts.jump_alerts(f1, ["id"], "seq", "vc", 10)
    assert sorted(r.ts for r in res.collect()) == [5, 6]


def test_running_mean(f1):
    res = rolling.running_mean(f1, ["id"], "seq", "vc", "avg")
    assert [r.avg for r in res.orderBy("seq").collect()] == [10.0, 15.0, 30.0, 40.0, 30.0]


def test_top3_final(f1):
    res = rolling.rolling_top_k(f1, ["id"], "seq", "vc", 3, "top3").orderBy("seq").collect()
    last = {r.id: r.top3 for r in res}
    assert last == {S1: [60, 20, 10], S2: [50, 30]}


def _counts(df):
    return sorted((r.id, r.window_start, r.window_end, r.cnt) for r in df.collect())


def test_tumbling_sliding_session_windows(f1):
    tumble = et.assign_windows(f1, "ts", 5).groupBy("id", "window_start", "window_end").count().withColumnRenamed("count", "cnt")
    assert _counts(tumble) == [(S1, 0, 5, 2), (S1, 5, 10, 1), (S2, 0, 5, 1), (S2, 5, 10, 1)]
    slide = et.assign_windows(f1, "ts", 6, 3).groupBy("id", "window_start", "window_end").count().withColumnRenamed("count", "cnt")
    assert _counts(slide) == [
        (S1, -3, 3, 2), (S1, 0, 6, 2), (S1, 3, 9, 1), (S1, 6, 12, 1), (S2, 0, 6, 2), (S2, 3, 9, 2)
    ]
    s = et.sessions(f1, ["id"], "ts", "seq", 3).groupBy("id", "session_start").agg(
        (F.max("ts") + 3).alias("end"), F.count(F.lit(1)).alias("cnt")
    )
    assert sorted(tuple(r) for r in s.collect()) == [(S1, 1, 5, 2), (S1, 6, 9, 1), (S2, 3, 8, 2)]


def _seqs_to_ts(df, matches):
    ts = {r.seq: r.ts for r in df.collect()}
    return sorted(tuple(ts[s] for s in r.seqs) for r in matches.collect())


def test_unkeyed_patterns(f1):
    is_s1, is_s2 = F.col("id") == S1, F.col("id") == S2
    single = patterns.strict_sequence(f1, [], "ts", "seq", [is_s1])
    assert _seqs_to_ts(f1, single) == [(1,), (2,), (6,)]
    more = patterns.times_or_more_within(f1, [], "ts", "seq", is_s1, 2, 10**9)
    assert _seqs_to_ts(f1, more) == [(1, 2), (1, 2, 6), (2, 6)]
    consecutive = patterns.strict_sequence(f1, [], "ts", "seq", [is_s1, is_s1])
    assert _seqs_to_ts(f1, consecutive) == [(1, 2)]
    optional = patterns.optional_pair_then_next(f1, [], "ts", "seq", is_s1, is_s2)
    assert _seqs_to_ts(f1, optional) == [(1, 2, 3), (3,), (5,)]
    within = patterns.strict_sequence(f1, [], "ts", "seq", [is_s1, is_s1], within=3)
    assert _seqs_to_ts(f1, within) == [(1, 2)]


def test_max_and_max_by_ties(f2):
    mx = rolling.running_max(f2, ["id"], "seq", "vc", "vc_max", carry_first=["ts"])
    by_first = rolling.running_max_by(f2, ["id"], "seq", "vc", ["ts", "vc"], ties="first")
    by_last = rolling.running_max_by(f2, ["id"], "seq", "vc", ["ts", "vc"], ties="last")
    fifth = 5
    assert [tuple(r) for r in mx.where(F.col("seq") == fifth).select("id", "ts", "vc_max").collect()] == [(S1, 1, 30)]
    assert [tuple(r) for r in by_first.where(F.col("seq") == fifth).select("best_ts", "best_vc").collect()] == [(300, 30)]
    assert [tuple(r) for r in by_last.where(F.col("seq") == fifth).select("best_ts", "best_vc").collect()] == [(6, 30)]


def test_loop_and_group_patterns(f2):
    is_s1 = F.col("id") == S1
    loop = patterns.loop_then_next(f2, [], "ts", "seq", is_s1, 2, 3, F.col("vc") == 30, greedy=False)
    assert _seqs_to_ts(f2, loop) == [(1, 5, 6), (6, 9, 200, 300), (9, 200, 300)]
    group = patterns.strict_sequence(f2, [], "ts", "seq", [is_s1, F.col("vc") > 10, is_s1, F.col("vc") > 10])
    assert _seqs_to_ts(f2, group) == [(1, 4, 5, 6), (5, 6, 9, 200), (6, 9, 200, 300)]


def test_greedy_loop_keeps_rows_that_fit_both(spark):
    # levels 100, 101, then 105 fits the loop and the next stage: greedy takes it into the loop
    df = frame(spark, [(S1, 1, 100), (S1, 2, 101), (S1, 3, 105), (S1, 4, 95)])
    loop, nxt = F.col("vc") >= 100, (F.col("vc") >= 90) & (F.col("vc") <= 119)
    greedy = patterns.loop_then_next(df, ["id"], "ts", "seq", loop, 2, 3, nxt, greedy=True)
    lazy = patterns.loop_then_next(df, ["id"], "ts", "seq", loop, 2, 3, nxt, greedy=False)
    assert _seqs_to_ts(df, greedy) == [(1, 2, 3, 4), (2, 3, 4)]
    assert _seqs_to_ts(df, lazy) == [(1, 2, 3), (1, 2, 3, 4), (2, 3, 4)]


def test_second_precision_windows_and_over_frame(f3):
    sec = f3.withColumn("t", F.floor(F.col("ts") / 1000))

    def sums(size, slide):
        w = et.watermarked_windows(sec, "seq", "t", size, slide, 5)
        agg = w.where(F.col("cls") == et.ON_TIME).groupBy("id", "window_start", "window_end").agg(F.sum("vc").alias("s"))
        return sorted(tuple(r) for r in agg.collect())

    assert sums(2, 2) == [(S1, 0, 2, 10), (S1, 2, 4, 20), (S1, 4, 6, 90), (S2, 2, 4, 30), (S2, 6, 8, 60)]
    assert sums(3, 2) == [(S1, 0, 3, 30), (S1, 2, 5, 60), (S1, 4, 7, 90), (S2, 2, 5, 30), (S2, 4, 7, 60), (S2, 6, 9, 60)]
    s = et.sessions(sec, ["id"], "t", "seq", 2).groupBy("id", "session_start").agg((F.max("t") + 2).alias("e"), F.sum("vc").alias("s"))
    assert sorted(tuple(r) for r in s.collect()) == [(S1, 1, 7, 120), (S2, 3, 5, 30), (S2, 6, 8, 60)]
    prev = running(sec, ["id"], ["t", "seq"], [Agg("p", "last", F.struct(F.col("vc").alias("v")), inclusive=False)])
    pairs = prev.select("seq", "id", (F.lit(1) + F.col("p").isNotNull().cast("int")).alias("c"), (F.col("vc") + F.coalesce(F.col("p.v"), F.lit(0))).alias("s"))
    assert [tuple(r)[1:] for r in pairs.orderBy("seq").collect()] == [
        (S1, 1, 10), (S1, 2, 30), (S2, 1, 30), (S1, 2, 60), (S1, 2, 90), (S2, 2, 90)
    ]


def test_retract_changelog_for_one_key(f3):
    res = rolling.retract_changelog(f3.where(F.col("id") == S1), ["id"], "seq", "vc", "vc_sum")
    got = [(r.is_add, r.vc_sum) for r in res.orderBy("seq", "is_add").collect()]
    assert got == [(True, 10), (False, 10), (True, 30), (False, 30), (True, 70), (False, 70), (True, 120)]


def test_registered_functions(spark, f3):
    name = udfs.register_name_length(spark, "name_length")
    assert spark.sql(f"SELECT {name}('sensor_1') AS n").first().n == 8
    assert f3.select(udfs.call(name, F.col("id")).alias("n")).first().n == 8
    pieces = udfs.register_split_pieces(spark, "split_pieces")
    got = spark.sql(f"SELECT pos, word FROM {pieces}('sensor_1')").collect()
    assert [(r.pos, r.word) for r in got] == [(1, "sensor"), (2, "1")]
    mean = udfs.register_mean(spark, "mean_of")
    avgs = {r.id: r.avg for r in udfs.mean_by(f3, ["id"], "vc", "avg", mean).collect()}
    assert avgs == {S1: 30.0, S2: 45.0}
    top = udfs.register_top2(spark, "top_two")
    ranks = sorted(tuple(r) for r in udfs.top2_by(f3, "id", "vc", top).collect())
    assert ranks == [(S1, "first", 50), (S1, "second", 40), (S2, "first", 60), (S2, "second", 30)]


def test_top2_tie_and_single(spark):
    df = frame(spark, [(S1, 1, 7), (S1, 2, 7), (S2, 3, 4), ("sensor_3", 4, None)])
    udfs.register_top2(spark, "top_two")
    ranks = sorted(tuple(r) for r in udfs.top2_by(df, "id", "vc", "top_two").collect())
    assert ranks == [(S1, "first", 7), (S1, "second", 7), (S2, "first", 4)]


def test_unique_visitors_rolling(spark):
    rows = [(1, 1, "pv"), (2, 1, "pv"), (3, 1, "buy"), (4, 1, "buy"), (5, 2, "pv")]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, behavior string")
    views = df.where(F.col("behavior") == "pv")
    assert [r.uv for r in rolling.running_distinct(views, "user_id", "seq", "uv").orderBy("seq").collect()] == [1, 1, 2]
    assert views.count() == 3


def test_lateness_classes_and_firings(spark):
    df = frame(spark, [("k", 1, 1), ("k", 4, 1), ("k", 8, 1), ("k", 2, 1), ("k", 11, 1), ("k", 3, 1)])
    c = et.watermarked_windows(df, "seq", "ts", 5, 5, 3, 3)
    assert [r.cls for r in c.orderBy("seq").collect()] == ["on_time", "on_time", "on_time", "late", "on_time", "dropped"]
    fired = sorted((r.window_start, r.firing, r.cnt) for r in et.window_firings(c, ["id"], "seq").collect())
    assert fired == [(0, 1, 2), (0, 2, 3), (5, 1, 1), (10, 1, 1)]


def test_rising_alarm_timer_rules(spark):
    df = frame(spark, [("k", 0, 10), ("k", 2, 20), ("k", 6, 30), ("k", 7, 30), ("k", 8, 40)])
    res = alerts.rising_alarms(df, ["id"], "ts", "seq", "vc", 5)
    assert sorted(r.alarm_ts for r in res.collect()) == [5, 13]


@pytest.fixture(params=["1000000", "2"])
def rows_per_chunk(spark, request):
    spark.conf.set("tideflow.scan.rowsPerChunk", request.param)
    yield
    spark.conf.unset("tideflow.scan.rowsPerChunk")


def test_broadcast_switch(spark, rows_per_chunk):
    data = frame(spark, [("d", 1, 0), ("d", 3, 0), ("d", 5, 0), ("d", 7, 0)])
    control = spark.createDataFrame([(1, 2, "1"), (2, 4, "2"), (3, 6, "x")], "seq bigint, ts bigint, value string")
    res = latest_control(data, control, "ts", "ts", "seq", "value", "cmd")
    branch = F.when(F.col("cmd") == "1", 1).when(F.col("cmd") == "2", 2).otherwise(3)
    assert [r.b for r in res.select("seq", branch.alias("b")).orderBy("seq").collect()] == [3, 1, 2, 3]


def test_broadcast_switch_ties_and_padding(spark, rows_per_chunk):
    data = frame(spark, [("d", 10, 0), ("d", 20, 0)])
    control = spark.createDataFrame([(1, 10, "2"), (2, 10, "1"), (3, 15, " 1")], "seq bigint, ts bigint, value string")
    res = latest_control(data, control, "ts", "ts", "seq", "value", "cmd")
    assert [r.cmd for r in res.orderBy("seq").collect()] == ["1", " 1"]


def test_reconciliation_statuses(spark):
    # made-up orders and receipts for the test
    pays = spark.createDataFrame(
        [(1, 1, "pay", "aaa", 100), (2, 2, "pay", "bbb", 200), (3, 3, "pay", "", 300), (4, 3, "pay", "", 300)],
        "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint",
    )
    recs = spark.createDataFrame(
        [("aaa", "card", 101), ("zzz", "wallet", 400), ("", "card", 300), ("", "card", 300)],
        "tx_id string, pay_channel string, event_time bigint",
    )
    res = reconcile(pay_entries(pays), receipt_entries(recs))
    got = sorted(((r.tx_id, r.order_id, r.status) for r in res.collect()), key=repr)
    want = [("", None, "receipt_only"), ("", 3, "order_only"), ("aaa", 1, "matched"), ("bbb", 2, "order_only"), ("zzz", None, "receipt_only")]
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize(
    "line,pieces",
    [
        ("hello world", ["hello", "world"]),
        ("a  b ", ["a", "", "b"]),
        (" lead", ["", "lead"]),
        ("   ", []),
        ("", [""]),
        ("tab\there,", ["tab\there,"]),
    ],
)
def test_java_split(spark, line, pieces):
    got = spark.createDataFrame([(line,)], "line string").select(java_split(F.col("line"), " ").alias("w")).first().w
    assert got == pieces


def test_followed_by_any_within(spark):
    df = frame(spark, [(S1, 0, 150), (S1, 1000, 10), (S1, 2000, 145), (S1, 2999, 50), (S1, 3000, 20), (S2, 100, 30)])
    res = patterns.followed_by_any_within(df, ["id"], "ts", "seq", F.col("vc") >= 140, F.col("vc") < 60, 3000)
    assert _seqs_to_ts(df, res) == [(0, 1000), (0, 2999), (2000, 2999), (2000, 3000)]


def test_followed_by_first_and_until(spark):
    df = frame(spark, [(S1, 0, 150), (S1, 1, 145), (S1, 2, 50), (S1, 3, 10), (S1, 4, 150), (S1, 5, 5)])
    first = patterns.followed_by_first(df, ["id"], "ts", "seq", F.col("vc") >= 140, F.col("vc") < 20)
    assert _seqs_to_ts(df, first) == [(0, 3), (1, 3), (4, 5)]
    runs = patterns.times_or_more_within(df, ["id"], "ts", "seq", F.col("vc") >= 140, 2, 10, stop=F.col("vc") < 100)
    assert _seqs_to_ts(df, runs) == [(0, 1)]
