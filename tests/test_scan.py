"""The chunked scans equal a plain ordered fold for any chunk width,
including keys that hold most rows and NULL values."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideflow.operators import eventtime, scan
from tideflow.operators.scan import Agg, Chunking, following, running
from tideflow.plans import windows

ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.one_of(st.none(), st.integers(-5, 5)))


def model(rows, inclusive, descending):
    by_key: dict[str, list[tuple[int, int | None]]] = {}
    for seq, (k, v) in enumerate(rows):
        by_key.setdefault(k, []).append((seq, v))
    out = {}
    for k, items in by_key.items():
        items = sorted(items, reverse=descending)
        seen: list[int | None] = []
        for seq, v in items:
            frame = seen + [v] if inclusive else list(seen)
            vals = [x for x in frame if x is not None]
            out[seq] = (
                sum(vals) if vals else None,
                len(vals),
                max(vals) if vals else None,
                min(vals) if vals else None,
                vals[0] if vals else None,
                vals[-1] if vals else None,
            )
            seen.append(v)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(ROW, min_size=1, max_size=40),
    width=st.integers(1, 9),
    hot_above=st.integers(0, 6),
    inclusive=st.booleans(),
    descending=st.booleans(),
)
def test_running_equals_fold(spark, rows, width, hot_above, inclusive, descending):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq bigint, k string, v int")
    chunking = Chunking("seq", 0, width, (len(rows) - 1) // width + 1, len(rows), hot_above)
    aggs = [Agg(n, n, F.col("v"), inclusive) for n in ("sum", "count", "max", "min", "first", "last")]
    res = running(df, ["k"], ["seq"], aggs, chunking, descending=descending)
    got = {r.seq: (r["sum"], r["count"], r["max"], r["min"], r["first"], r["last"]) for r in res.collect()}
    assert got == model(rows, inclusive, descending)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=40), width=st.integers(1, 7), k=st.integers(1, 4), hot_above=st.integers(0, 6))
def test_following_equals_lead(spark, rows, width, k, hot_above):
    df = spark.createDataFrame([(i, key, v) for i, (key, v) in enumerate(rows)], "seq bigint, k string, v int")
    chunking = Chunking("seq", 0, width, (len(rows) - 1) // width + 1, len(rows), hot_above)
    res = following(df, ["k"], ["seq"], F.col("seq"), k, "nxt", chunking)
    got = {r.seq: list(r.nxt) for r in res.collect()}
    want = {}
    for key in {k2 for k2, _ in rows}:
        seqs = [i for i, (k2, _) in enumerate(rows) if k2 == key]
        for j, s in enumerate(seqs):
            want[s] = seqs[j + 1 : j + 1 + k]
    assert got == want


def test_unkeyed_scan_with_null_keys_and_many_chunks(spark):
    rnd = random.Random(7)
    rows = [(i, None if i % 5 == 0 else "k", rnd.randint(0, 100)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    chunking = Chunking("seq", 0, 11, 300 // 11 + 1, 300, 20)
    res = running(df, ["k"], ["seq"], [Agg("m", "max", F.col("v"), inclusive=False)], chunking)
    got = {r.seq: r.m for r in res.collect()}
    best: dict = {}
    for seq, k, v in rows:
        assert got[seq] == best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)


@pytest.mark.parametrize("rows_per_chunk", ["3", "1000000"])
def test_plan_chunks_choice(spark, rows_per_chunk):
    """The chunk count follows the row count."""
    from tideflow.operators.scan import plan_chunks

    spark.conf.set("tideflow.scan.rowsPerChunk", rows_per_chunk)
    try:
        c = plan_chunks(spark.range(100).withColumnRenamed("id", "seq"), "seq")
    finally:
        spark.conf.unset("tideflow.scan.rowsPerChunk")
    assert c.origin == 0 and c.width * c.count >= 100
    assert (c.count > 1) == (rows_per_chunk == "3")


def test_only_hot_keys_are_split(spark):
    from tideflow.operators.scan import with_chunks

    rows = [(i, "hot" if i % 4 else f"cold{i}", 1) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    chunked = with_chunks(df, ["k"], Chunking("seq", 0, 10, 20, 200, 10))
    per_key = {r.k: r.n for r in chunked.groupBy("k").agg(F.countDistinct("_chunk").alias("n")).collect()}
    assert per_key["hot"] == 20
    assert all(n == 1 for k, n in per_key.items() if k != "hot")


def test_stray_times_leave_hot_keys_split(spark, small_chunks):
    """One time far from all others must not put the rest into one chunk."""
    from tideflow.operators.scan import plan_chunks, with_chunks

    times = [0, 10**15, *range(1_700_000_000, 1_700_003_000)]
    df = spark.createDataFrame([("hot", t) for t in times], "k string, ts bigint")
    sizes = [r["count"] for r in with_chunks(df, ["k"], plan_chunks(df, "ts")).groupBy("_chunk").count().collect()]
    assert sum(sizes) == len(times) and max(sizes) <= 30
    ordered = with_chunks(df, [], plan_chunks(df, "ts")).orderBy("ts").select("_chunk").collect()
    assert [r[0] for r in ordered] == sorted(r[0] for r in ordered)


def test_rows_of_a_task_do_not_grow_with_the_input(spark, monkeypatch):
    """Sessions of many sensors, one of them with a tenth of all readings."""
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    spark.conf.set("tideflow.scan.rowsPerChunk", "500")
    try:
        most = []
        for count in (10_000, 40_000):
            readings = spark.range(count).selectExpr("id AS seq", "if(id % 10 = 0, 0, id % 1000) AS key", "id * 10 AS ts")
            found = eventtime.sessions(readings, ["key"], "ts", "seq", 3000)
            most.append(found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        assert max(most) <= 3_000
    finally:
        spark.conf.unset("tideflow.scan.rowsPerChunk")


def test_session_counts_of_a_task_do_not_grow_with_the_input(spark, monkeypatch, tmp_path):
    """Sensor 0 sends a tenth of all readings without a pause; every other reading is a session of its own."""
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    spark.conf.set("tideflow.scan.rowsPerChunk", "500")
    try:
        for count in (10_000, 40_000):
            readings = spark.range(count).selectExpr(
                "id AS seq", "CAST(if(id % 10 = 0, 0, id % 1000) AS string) AS id", "id * 10 AS ts", "1 AS vc"
            )
            readings.write.parquet(f"{tmp_path}/{count}/sensor_readings.parquet")
            found = windows.session_window_count(spark, f"{tmp_path}/{count}")
            assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 3_000
            assert found.where("id = '0'").collect() == [("0", 0, (count - 10) * 10 + 3_000, count // 10)]
            assert found.where("id <> '0' AND cnt = 1 AND session_end = session_start + 3000").count() == count * 9 // 10
    finally:
        spark.conf.unset("tideflow.scan.rowsPerChunk")
