"""Streaming jobs fed in several micro-batches, and stopped and resumed,
give the batch result; nothing is lost or written twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same
from tideflow.plans import orders, sensors, text, windows
from tideflow.streaming import jobs
from tideflow.streaming import orders as order_streams

PARTS = 4


def split_tables(src: str, dest: str, names: list[str], parts: int, keep: int | None = None) -> None:
    """Copy tables as folders of ``parts`` files in arrival order (the first
    ``keep`` files only), with increasing modification times."""
    for name in names:
        table = pq.read_table(f"{src}/{name}.parquet")
        order = "seq" if "seq" in table.column_names else ("line_no" if "line_no" in table.column_names else None)
        if order:
            table = table.sort_by(order)
        folder = f"{dest}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(parts if keep is None else keep):
            path = f"{folder}/part-{i:04d}.parquet"
            if os.path.exists(path):
                continue
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tideflow-test-")


def distinct_viewers(spark, base):
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{base}/user_behavior.parquet")
    return df.where(F.col("behavior") == "pv").agg(F.count_distinct("user_id").alias("uv"))


def test_dedup_of_parts_out_of_order(spark, scratch):
    """Made-up readings: the parts with the lowest seqs come last, one of them in a later run."""
    parts = [
        [(7, "a", 1, 5), (8, "b", 1, None), (9, "a", 2, 5)],
        [(4, "c", 1, 5), (5, "a", 1, 5), (6, "b", 1, None)],
        [(1, "d", 1, None), (2, "a", 1, 5), (3, "c", 1, 5)],
        [(10, "d", 1, None), (11, "a", 1, 5), (12, "e", 1, 5)],
    ]
    folder = f"{scratch}/data/sensor_readings.parquet"
    os.makedirs(folder)
    for first, last in ((0, 2), (2, 4)):
        for i in range(first, last):
            columns = dict(zip(("seq", "id", "ts", "vc"), zip(*parts[i])))
            schema = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])
            pq.write_table(pa.table(columns, schema), f"{folder}/part-{i}.parquet")
            os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        got = jobs.dedup_redelivered_readings(spark, f"{scratch}/data", out_dir=f"{scratch}/out", files_per_batch=1)
    assert_same(got.toPandas(), sensors.dedup_redelivered_readings(spark, f"{scratch}/data").toPandas())
    emitted = spark.read.parquet(f"{scratch}/out/out/firsts/*").select("id", "ts", "vc")
    assert emitted.count() == emitted.distinct().count() == got.count() == 6


def test_reconcile_orders_many_batches(spark, sf01, scratch):
    data = f"{scratch}/data"
    # Two order files against five receipt files: one stream runs ahead of the other.
    split_tables(sf01, data, ["order_events"], 2, keep=1)
    split_tables(sf01, data, ["receipts"], 5, keep=3)
    order_streams.stream_reconcile_orders(spark, data, out_dir=f"{scratch}/out", files_per_batch=1)
    split_tables(sf01, data, ["order_events"], 2)
    split_tables(sf01, data, ["receipts"], 5)
    got = order_streams.stream_reconcile_orders(spark, data, out_dir=f"{scratch}/out", files_per_batch=1).toPandas()
    from helpers import duck

    assert_same(got, duck(sf01, order_streams.STREAM_RECONCILE_ORDERS_SQL))


def test_hourly_levels_many_batches(spark, sf01, scratch):
    data = f"{scratch}/data"
    split_tables(sf01, data, ["sensor_messages"], 3, keep=2)
    jobs.stream_topic_hourly_levels(spark, data, out_dir=f"{scratch}/out", files_per_batch=1)
    split_tables(sf01, data, ["sensor_messages"], 3)
    got = jobs.stream_topic_hourly_levels(spark, data, out_dir=f"{scratch}/out", files_per_batch=1).toPandas()
    from helpers import duck

    assert_same(got, duck(sf01, jobs.STREAM_TOPIC_HOURLY_LEVELS_SQL))
    good = duck(sf01, f"SELECT count(*) AS n FROM ({jobs.SENSOR_CSV_INGEST_SQL})").n[0] + duck(sf01, f"SELECT count(*) AS n FROM ({jobs.SENSOR_JSON_INGEST_SQL})").n[0]
    assert good + spark.read.parquet(f"{scratch}/out/quarantine").count() == spark.read.parquet(f"{sf01}/sensor_messages.parquet").count()


def test_ingest_resume_writes_each_message_once(spark, sf01, scratch):
    data = f"{scratch}/data"
    out = f"{scratch}/out"
    split_tables(sf01, data, ["sensor_messages"], PARTS, keep=1)
    jobs.sensor_json_ingest(spark, data, out_dir=out, files_per_batch=1)
    split_tables(sf01, data, ["sensor_messages"], PARTS)
    got = jobs.sensor_json_ingest(spark, data, out_dir=out, files_per_batch=1).toPandas()
    from tideflow.plans import topics

    want = topics.sensor_json_ingest(spark, sf01).toPandas()
    assert_same(got, want)
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    total = spark.read.parquet(f"{sf01}/sensor_messages.parquet").where("topic = 'sensor-json'").count()
    assert len(got) + quarantine == total


def test_order_timeout_side_outputs(spark, sf01):
    paid, late = orders.order_timeout_outputs(spark, sf01)
    assert paid.join(late, "order_id").count() == 0


def test_cli_ingest_from_stored_topic(spark, sf01, scratch):
    from tideflow import cli
    from tideflow.plans import topics

    data = f"{scratch}/data"
    split_tables(sf01, data, ["sensor_messages"], 2)
    out = f"{scratch}/out"
    args = ["ingest", "--format", "csv", "--topic-location", f"{data}/sensor_messages.parquet",
            "--table", f"{out}/table", "--quarantine", f"{out}/bad", "--progress", f"{out}/progress"]
    cli.main(args)
    cli.main(args)
    got = spark.read.parquet(f"{out}/table").select("partition", "offset", "id", "ts", "vc", "event_date").toPandas()
    assert_same(got, topics.sensor_csv_ingest(spark, sf01).toPandas())
    total = spark.read.parquet(f"{sf01}/sensor_messages.parquet").where("topic = 'sensor-csv'").count()
    assert len(got) + spark.read.parquet(f"{out}/bad").count() == total


def test_readings_behind_the_bound_go_aside(spark, scratch):
    """Made-up readings: the third comes nine hours late, after its time was settled."""
    hour = 3_600_000
    parts = [[(1, "a", 0, 5), (2, "a", 10 * hour, 3)], [(3, "b", 20 * hour, 1)], [(4, "a", 1000, 4), (5, "b", 20 * hour + 1, 2)]]
    folder = f"{scratch}/data/sensor_readings.parquet"
    os.makedirs(folder)
    for i, part in enumerate(parts):
        schema = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])
        pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    alarms = jobs.stream_rising_alarm(spark, f"{scratch}/data", out_dir=f"{scratch}/out", files_per_batch=1)
    assert {tuple(r) for r in jobs.readings_too_late(spark, f"{scratch}/out").collect()} == {(4, "a", 1000, 4)}
    assert {tuple(r) for r in alarms.collect()} == {("a", 5000), ("b", 20 * hour + 5000)}


def test_receipt_after_its_transaction_was_reported(spark, scratch):
    """Made-up payments: the receipt for the first comes after both sides' times have passed."""
    orders = [[(1, 7, "pay", "x", 0)], [(2, 8, "pay", "y", 50_000)], [(3, 9, "pay", "z", 60_000)], [(4, 10, "pay", "v", 61_000)]]
    receipts = [[("w", "bank", 10)], [("y", "bank", 50_001)], [("v", "bank", 61_000)], [("x", "bank", 1)]]
    kinds = {
        "order_events": pa.schema([("seq", pa.int64()), ("order_id", pa.int64()), ("event_type", pa.string()), ("tx_id", pa.string()), ("event_time", pa.int64())]),
        "receipts": pa.schema([("tx_id", pa.string()), ("pay_channel", pa.string()), ("event_time", pa.int64())]),
    }
    for name, parts in (("order_events", orders), ("receipts", receipts)):
        os.makedirs(f"{scratch}/data/{name}.parquet")
        for i, part in enumerate(parts):
            path = f"{scratch}/data/{name}.parquet/part-{i}.parquet"
            pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(zip(*part), kinds[name])], kinds[name]), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    rows = order_streams.stream_reconcile_orders(spark, f"{scratch}/data", out_dir=f"{scratch}/out", files_per_batch=1).collect()
    assert sorted((r.tx_id, r.status) for r in rows) == [("v", "matched"), ("w", "receipt_only"), ("x", "matched"), ("y", "matched"), ("z", "order_only")]
    reported = spark.read.parquet(f"{scratch}/out/table").where("tx_id = 'x'").collect()
    assert "order_only" in {r.status for r in reported}  # written while its receipt was missing


def test_cli_copy_between_stored_topics(spark, sf01, scratch):
    from tideflow import cli
    from tideflow.plans import topics

    split_tables(sf01, f"{scratch}/data", ["sensor_messages"], 2)
    args = ["copy", "--sensor", "sensor_2", "--target-topic", "second", "--topic-location", f"{scratch}/data/sensor_messages.parquet",
            "--target-location", f"{scratch}/copied", "--progress", f"{scratch}/progress"]
    cli.main(args)
    cli.main(args)
    got = spark.read.parquet(f"{scratch}/copied")
    want = topics.filter_copy(spark.read.parquet(f"{sf01}/sensor_messages.parquet"), "sensor_2")
    assert {r.topic for r in got.select("topic").distinct().collect()} == {"second"}
    assert_same(got.selectExpr("src_partition", "src_offset", "string(value) AS value").toPandas(), want.toPandas())
    with pytest.raises(SystemExit):
        cli.main(args[:5] + args[-2:])
