"""File, generated and topic sources."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from tideflow.plans import clicks, text
from tideflow.sources import files, generated, topics


def test_text_file_word_count_equals_table_count(spark, sf01):
    folder = tempfile.mkdtemp(prefix="tideflow-text-")
    lines = spark.read.parquet(f"{sf01}/word_lines.parquet").orderBy("line_no").select("line").toPandas()["line"]
    with open(os.path.join(folder, "lines.txt"), "w", encoding="utf-8", newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")
    got = text.text_file_word_count(spark, folder).toPandas()
    want = text.batch_word_count(spark, sf01).toPandas()
    assert_same(got, want)


def test_read_delimited_pipe_table(spark):
    folder = tempfile.mkdtemp(prefix="tideflow-csv-")
    with open(os.path.join(folder, "s.txt"), "w") as fh:
        fh.write("sensor_1|1000|10\nsensor_2|2000|\n")
    df = files.read_delimited(spark, folder, "id string, ts bigint, vc int", sep="|")
    assert sorted(tuple(r) for r in df.collect()) == [("sensor_1", 1000, 10), ("sensor_2", 2000, None)]
    t = files.register_delimited_table(spark, "pipe_sensors", folder, "id STRING, ts BIGINT, vc INT", sep="|")
    assert t.count() == 2


def test_read_delimited_strict_fails_on_bad_record(spark):
    folder = tempfile.mkdtemp(prefix="tideflow-csv-")
    with open(os.path.join(folder, "s.txt"), "w") as fh:
        fh.write("sensor_1,1000,ten\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, folder, "id string, ts bigint, vc int").collect()
    lenient = files.read_delimited(spark, folder, "id string, ts bigint, vc int", strict=False).collect()
    assert lenient[0].vc is None


def test_generated_events_are_deterministic_and_bounded(spark):
    channels = ["store_a", "store_b", "store_c"]
    a = generated.marketing_events(spark, 5000, channels, users=1000, seed=3, partitions=4)
    b = generated.marketing_events(spark, 5000, channels, users=1000, seed=3, partitions=7)
    assert_same(a.toPandas(), b.toPandas())
    stats = a.agg(F.min("user_id"), F.max("user_id"), F.countDistinct("channel"), F.countDistinct("behavior")).first()
    assert stats[0] >= 0 and stats[1] < 1000 and stats[2] == 3 and stats[3] == 4
    counts = clicks.generated_channel_behavior_count(spark, 5000, channels, seed=3)
    assert sum(r.cnt for r in counts.collect()) == 5000


@pytest.mark.parametrize(
    "value,ok",
    [
        # made-up messages for the test: clean, spaced, reordered, extra field, string and fractional levels
        ('{"id":"sensor_7","ts":1772409600123,"vc":37}', True),
        ('{ "ts" : 1772409600123 , "id" : "sensor_7" }', True),
        ('{"id":"sensor_7","ts":1772409600123,"vc":null,"unit":"cm"}', True),
        ('{"id":"sensor_7","ts":1772409600123,"vc":"37"}', False),
        ('{"id":"sensor_7","ts":1772409600123,"vc":37.5}', False),
        ('{"id":"sensor_7","ts":1772409600123.0,"vc":37}', False),
        ('{"id":"","ts":1772409600123,"vc":37}', False),
        ('{"id":"sensor_7","vc":37}', False),
        ('{"id":"sensor_7","ts":1772409600123,"vc":3000000000}', False),
        ('{"id":"sensor_7","ts":17724', False),
        ("", False),
        ("[1,2]", False),
        ("sensor_7;1772409600123;37", False),
    ],
)
def test_json_message_validation(spark, value, ok):
    df = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    assert df.select(topics.parse_json_value(F.col("value")).alias("p")).first().p.ok is ok


@pytest.mark.parametrize(
    "value,ok",
    [
        # made-up messages for the test
        ("sensor_7,1772409600123,37", True),
        ('"sensor_7",1772409600123,37', True),
        ("sensor_7,-5,0", True),
        (" sensor_7 , 1772409600123 ,37 ", False),
        ("sensor_7,1772409600123", False),
        ("sensor_7,1772409600123,37,cm", False),
        ("sensor_7,1772409600123,n/a", False),
        ("sensor_7,1772409600.5,37", False),
        (",1772409600123,37", False),
        ("sensor_7,1772409600123,3000000000", False),
        ("", False),
    ],
)
def test_csv_message_validation(spark, value, ok):
    df = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    assert df.select(topics.parse_csv_value(F.col("value")).alias("p")).first().p.ok is ok


def test_csv_value_quoting(spark):
    df = spark.createDataFrame([("a,b", 1, None), ('q"x', 2, 3), ("plain id", 3, 4)], "id string, ts bigint, vc int")
    got = [r.v for r in df.select(topics.csv_value([F.col("id"), F.col("ts"), F.col("vc")]).alias("v")).collect()]
    assert got == ['"a,b",1,', '"q""x",2,3', "plain id,3,4"]


def test_name_length_inline_equals_registered(spark, sf01):
    from tideflow.functions import udfs

    name = udfs.register_name_length(spark, "name_length")
    df = spark.read.parquet(f"{sf01}/sensor_readings.parquet").select("id")
    res = df.select(udfs.name_length_inline(F.col("id")).alias("a"), udfs.call(name, F.col("id")).alias("b"))
    assert res.where("a <> b").count() == 0


def test_cli_runs_job_with_side_output(spark, sf01):
    from tideflow import cli

    out = tempfile.mkdtemp(prefix="tideflow-cli-")
    cli.main(["rising_alarm", "--input", sf01, "--output", f"{out}/alarms", "--all-outputs", f"{out}/all"])
    readings = spark.read.parquet(f"{sf01}/sensor_readings.parquet").count()
    assert spark.read.parquet(f"{out}/all/output0").count() == readings
    assert spark.read.parquet(f"{out}/alarms").count() == spark.read.parquet(f"{out}/all/output1").count() > 0


def test_generated_event_stream(spark):
    out = tempfile.mkdtemp(prefix="tideflow-gen-")
    s = generated.marketing_event_stream(spark, 100, ["a", "b", "c"], users=50, seed=1)
    q = s.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/ck")
    q = q.trigger(availableNow=True).start()
    try:
        assert q.awaitTermination(120)
    finally:
        if q.isActive:
            q.stop()
    df = spark.read.parquet(f"{out}/rows")
    assert df.count() == 100
    assert df.where("user_id < 0 OR user_id >= 50 OR channel NOT IN ('a', 'b', 'c')").count() == 0
