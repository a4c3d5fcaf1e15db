"""Jobs without reference SQL, checked against plain-Python models of their
definitions over the same tables."""

from __future__ import annotations

import csv
import io
import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from tideflow.plans import clicks, patterns, sensors, topics, windows
from tideflow.streaming import jobs


def _readings(base: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/sensor_readings.parquet")


def rising_alarm_model(df: pd.DataFrame, hold: int = 5000) -> set[tuple]:
    out = set()
    df = df[df["vc"].notna()].sort_values(["id", "ts", "seq"])
    for key, g in df.groupby("id", sort=False):
        prev = pending = None
        for ts, vc in zip(g["ts"].tolist(), g["vc"].tolist()):
            if pending is not None and ts > pending:
                out.add((key, pending))
                pending = None
            if prev is None or vc > prev:
                if pending is None:
                    pending = ts + hold
            else:
                pending = None
            prev = vc
        if pending is not None:
            out.add((key, pending))
    return out


def top3_model(df: pd.DataFrame) -> dict[int, tuple]:
    res = {}
    for _, g in df.sort_values(["id", "seq"]).groupby("id", sort=False):
        top: list[int] = []
        for seq, vc in zip(g["seq"].tolist(), g["vc"].tolist()):
            if vc is not None and not pd.isna(vc):
                top = sorted(top + [int(vc)], reverse=True)[:3]
            res[seq] = tuple(top)
    return res


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rising_alarm_matches_model(spark, base):
    got = {tuple(r) for r in sensors.rising_alarm(spark, base).collect()}
    assert len(got) == sensors.rising_alarm(spark, base).count()
    assert got == rising_alarm_model(_readings(base))


def test_rising_alarms_more_than_hold_apart(spark, sf01):
    rows = sorted((r.id, r.alarm_ts) for r in sensors.rising_alarm(spark, sf01).collect())
    for (a, t1), (b, t2) in zip(rows, rows[1:]):
        if a == b:
            assert t2 - t1 > 5000


def test_stream_rising_alarm_equals_batch(spark, sf01):
    got = sorted(tuple(r) for r in jobs.stream_rising_alarm(spark, sf01).collect())
    want = sorted(tuple(r) for r in sensors.rising_alarm(spark, sf01).collect())
    assert got == want


def test_rolling_top3_matches_model(spark, base):
    model = top3_model(_readings(base))
    got = {r.seq: tuple(r.top3) for r in sensors.rolling_top3(spark, base).collect()}
    assert got == model


def test_rolling_top3_split_chunks(spark, sf01, small_chunks):
    spark.conf.set("tideflow.scan.rowsPerChunk", "500")
    model = top3_model(_readings(sf01))
    got = {r.seq: tuple(r.top3) for r in sensors.rolling_top3(spark, sf01).collect()}
    assert got == model


def test_hourly_alert_summary_matches_model(spark, base):
    df = _readings(base)
    counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    nn = df[df["vc"].notna()].sort_values(["id", "seq"])
    for key, g in nn.groupby("id"):
        vals, tss = g["vc"].tolist(), g["ts"].tolist()
        for i in range(1, len(vals)):
            if abs(vals[i] - vals[i - 1]) > 10:
                counts[(key, tss[i] - tss[i] % 3600000)][0] += 1
    for key, t in rising_alarm_model(df):
        counts[(key, t - t % 3600000)][1] += 1
    got = {(r.id, r.hour_start): [r.jumps, r.alarms] for r in sensors.hourly_alert_summary(spark, base).collect()}
    assert got == dict(counts)


def greedy_model(df: pd.DataFrame, lo=2, hi=3, greedy=True) -> set[tuple]:
    out = set()
    for key, g in df.sort_values(["id", "ts", "seq"]).groupby("id", sort=False):
        seqs, vcs = g["seq"].tolist(), g["vc"].tolist()
        loop = [(not pd.isna(v)) and v >= 100 for v in vcs]
        nxt = [(not pd.isna(v)) and 90 <= v <= 119 for v in vcs]
        hits = [i for i, f in enumerate(loop) if f]
        for j in range(len(hits)):
            for n in range(lo, hi + 1):
                if j + n > len(hits):
                    break
                members = hits[j : j + n]
                last = members[-1]
                if last + 1 >= len(seqs) or not nxt[last + 1]:
                    continue
                if greedy and n < hi and loop[last + 1]:
                    continue
                out.add((key, tuple(seqs[i] for i in members) + (seqs[last + 1],)))
    return out


def test_cep_greedy_matches_model(spark, base):
    got = {(r.id, tuple(r.seqs)) for r in patterns.cep_greedy(spark, base).collect()}
    assert got == greedy_model(_readings(base))


def test_approx_hourly_uv_within_bound(spark, sf01):
    exact = {r.hour_start: r.uv for r in clicks.hourly_pv_uv(spark, sf01).collect()}
    approx = {r.hour_start: r.uv_approx for r in clicks.approx_hourly_uv(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for h, n in exact.items():
        assert abs(approx[h] - n) <= 0.05 * n + 2


def test_approx_quantiles_within_rank_bound(spark, sf01):
    df = _readings(sf01)
    df = df[df["vc"].notna()]
    df = df.assign(hour_start=df["ts"] - df["ts"] % 3600000)
    groups = {k: sorted(g["vc"].astype(int).tolist()) for k, g in df.groupby(["id", "hour_start"])}
    res = sensors.approx_sensor_level_quantiles(spark, sf01).collect()
    assert len(res) == len(groups)
    for r in res:
        vals = groups[(r.id, r.hour_start)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and any(lo <= p <= hi for p in positions), (r, q)


def test_udtf_split_matches_java_split(spark, base):
    df = _readings(base)

    def java_split(s: str, sep: str) -> list[str]:
        parts = s.split(sep)
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if parts == [""] and s != "":
            return []
        return parts

    want = {(seq, i + 1, w) for seq, s in zip(df["seq"], df["id"]) for i, w in enumerate(java_split(s, "_"))}
    got = {(r.seq, r.pos, r.word) for r in sensors.udtf_split_lateral(spark, base).collect()}
    assert got == want


def test_topic_json_sink_round_trip(spark, sf01):
    df = _readings(sf01)
    msgs = topics.topic_json_sink(spark, sf01).toPandas()
    assert len(msgs) == len(df)
    decoded = sorted(((m["id"], m["ts"], m["vc"]) for m in map(json.loads, msgs["value"])), key=repr)
    want = sorted(((i, int(t), None if pd.isna(v) else int(v)) for i, t, v in zip(df["id"], df["ts"], df["vc"])), key=repr)
    assert decoded == want
    assert all(list(json.loads(v).keys()) == ["id", "ts", "vc"] and " " not in v.replace(json.loads(v)["id"], "") for v in msgs["value"][:200])
    counts = msgs["partition"].value_counts()
    assert set(counts.index) == {0, 1, 2, 3} and counts.max() - counts.min() <= 1


def test_topic_csv_sink_round_trip(spark, sf01):
    df = _readings(sf01)
    msgs = topics.topic_csv_sink(spark, sf01).toPandas()
    parsed = sorted((tuple(next(csv.reader(io.StringIO(v)))) for v in msgs["value"]), key=repr)
    want = sorted(((i, str(t), "" if pd.isna(v) else str(int(v))) for i, t, v in zip(df["id"], df["ts"], df["vc"])), key=repr)
    assert parsed == want


def test_merge_sensor_feeds_count_law(spark, sf01):
    n = spark.read.parquet(f"{sf01}/sensor_readings.parquet").count()
    js = topics.sensor_json_ingest(spark, sf01).count()
    cs = topics.sensor_csv_ingest(spark, sf01).count()
    res = topics.merge_sensor_feeds(spark, sf01)
    assert res.count() == n + js + cs
    assert {r.source for r in res.select("source").distinct().collect()} == {"table", "json", "csv"}


def test_proctime_line_count_law(spark, sf01):
    n = spark.read.parquet(f"{sf01}/sensor_messages.parquet").count()
    total = sum(r.cnt for r in windows.proctime_line_count(spark, sf01).collect())
    assert total == 2 * n


def test_event_timer_passes_readings_through(spark, sf01):
    main, timers = sensors.event_timer_outputs(spark, sf01)
    assert main.count() == len(_readings(sf01))
    assert timers.count() == timers.distinct().count()


def test_unique_visitor_rolling_law(spark, sf01):
    res = clicks.unique_visitor_rolling(spark, sf01).orderBy("seq").toPandas()
    assert res["uv"].is_monotonic_increasing
    assert res["uv"].iloc[-1] == res["user_id"].nunique()


def test_side_outputs_partition_rows(spark, sf01):
    tagged = sensors.threshold_side_output(spark, sf01)
    outs = sensors.side_outputs(tagged)
    assert outs["main"].count() + outs["high"].count() == tagged.count()
    assert outs["high"].where("vc <= 5 OR vc IS NULL").count() == 0


def test_late_rows_law(spark, sf01):
    rows = windows.late_rows_side_output(spark, sf01).collect()
    assert rows and all(r.max_seen >= r.window_start + 11000 for r in rows)


def test_lateness_counts_sum_to_rows(spark, sf01):
    total = sum(r.cnt for r in windows.lateness_class_counts(spark, sf01).collect())
    assert total == len(_readings(sf01))
    assert math.isfinite(total)


def firings_simulation(df: pd.DataFrame, size=5000, delay=3000, lateness=3000) -> set[tuple]:
    """Step-by-step model: readings in arrival order, a late reading fires its
    window at once, windows fire when the watermark passes, the rest at the end."""
    import heapq

    counts: dict[tuple, int] = {}
    fired: dict[tuple, int] = {}
    waiting: list[tuple] = []
    out = set()
    m = None
    for ident, ts in df.sort_values("seq")[["id", "ts"]].itertuples(index=False):
        start = ts - ts % size
        w = (ident, start)
        end = start + size
        if m is not None and m >= end + delay + lateness:
            cls = "dropped"
        elif m is not None and m >= end + delay:
            cls = "late"
        else:
            cls = "on_time"
        if cls != "dropped":
            if w not in counts:
                heapq.heappush(waiting, (start, ident))
            counts[w] = counts.get(w, 0) + 1
        if cls == "late":
            fired[w] = fired.get(w, 0) + 1
            out.add((ident, start, end, fired[w], counts[w]))
        m = ts if m is None else max(m, ts)
        while waiting and waiting[0][0] + size + delay <= m:
            s0, k = heapq.heappop(waiting)
            if (k, s0) not in fired:
                fired[(k, s0)] = 1
                out.add((k, s0, s0 + size, 1, counts[(k, s0)]))
    for (k, s0), n in counts.items():
        if (k, s0) not in fired:
            out.add((k, s0, s0 + size, 1, n))
    return out


def test_window_firings_match_simulation(spark, base):
    from tideflow.plans import windows as w

    got = {tuple(r) for r in w.window_lateness_firings(spark, base).collect()}
    assert got == firings_simulation(_readings(base))
