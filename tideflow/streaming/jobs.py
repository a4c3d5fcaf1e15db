"""Structured Streaming jobs.

Each job reads its tables as streams, keeps its progress in a checkpoint
under the shared folder, runs until the available input is processed
(``availableNow``), and returns its output table read back.  Run again
with the same locations, a job resumes from its checkpoint: committed
batches are not reprocessed and nothing is written twice.

Jobs whose result Spark's own stateful operators give exactly use them:
update-mode aggregation (counts, sums, distinct users) and exactly-once
file sinks (ingest, topic copy).  Word counts keep their totals there too, through
``tideflow.streaming.keyed``, as do the jobs in ``tideflow.streaming.sensors`` and
``tideflow.streaming.orders``.  Rising alarms run in ``foreachBatch`` with one row per
sensor stored per batch id (``tideflow.sources.snapshots``), so a replayed batch
recomputes the same state and output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import alerts
from tideflow.operators.eventtime import floor_to
from tideflow.plans.text import words
from tideflow.plans.topics import CSV_TOPIC, JSON_TOPIC, SENSOR_CSV_INGEST_SQL, SENSOR_JSON_INGEST_SQL, filter_copy
from tideflow.sources import sinks, topics
from tideflow.sources.tables import stream_table
from tideflow.sources.snapshots import Snapshots
from tideflow.streaming.keyed import run_keyed, written
from tideflow.streaming.processors import WordTotals
from tideflow.streaming.runs import job_root, run_available

# ------------------------------------------------------ keyed update tables


def _upsert_job(updates: DataFrame, key: list[str], schema: str, root: str, large_state: bool = False) -> DataFrame:
    """Stream update-mode rows into a keyed table; the newest batch wins.  A batch writes
    only the keys that it changes, and writing it again changes nothing."""
    spark = updates.sparkSession
    table = f"{root}/table"
    full_schema = schema + ", _batch bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Every key comes once in a batch, so its rows are written as they are.
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    run_available(
        updates.writeStream.outputMode("update").foreachBatch(upsert),
        f"{root}/checkpoint",
        large_state_session=spark if large_state else None,
    )
    return sinks.read_keyed(spark, table, key, ["_batch"], full_schema).drop("_batch")


def table_group_sum(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Sum of levels per sensor, maintained as readings stream in."""
    src = stream_table(spark, base_dir, "sensor_readings", files_per_batch)
    agg = src.groupBy("id").agg(F.sum("vc").alias("vc_sum"))
    return _upsert_job(agg, ["id"], "id string, vc_sum bigint", job_root(spark, "table-group-sum", out_dir))


def stream_channel_behavior_count(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-channel, per-behaviour action counts upserted into a keyed table."""
    src = stream_table(spark, base_dir, "app_marketing", files_per_batch)
    agg = src.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))
    return _upsert_job(
        agg, ["channel", "behavior"], "channel string, behavior string, cnt bigint", job_root(spark, "channel-counts", out_dir)
    )


def stream_unique_visitors(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Exact number of distinct page viewers in a one-row table.  The set of
    seen users is the deduplication state; the count is updated per batch."""
    src = stream_table(spark, base_dir, "user_behavior", files_per_batch)
    seen = src.where(F.col("behavior") == "pv").dropDuplicates(["user_id"])
    agg = seen.groupBy().agg(F.count(F.lit(1)).alias("uv"))
    table = _upsert_job(agg, [], "uv bigint", job_root(spark, "unique-visitors", out_dir), large_state=True)
    return spark.range(1).join(table, how="left").select(F.coalesce(F.col("uv"), F.lit(0)).alias("uv"))


STREAM_UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


# ------------------------------------------------------------------ ingest


def ingest_topic(
    messages: DataFrame, topic: str, fmt: str, table: str, quarantine: str, progress: str
) -> None:
    """Validate every message of ``topic``: good rows go to ``table``
    partitioned by event_date, malformed messages (with partition, offset
    and value) to ``quarantine``.  Both are exactly-once file sinks."""
    good, bad = _split(messages, topic, fmt)
    run_available(good.writeStream.format("parquet").partitionBy("event_date").option("path", table), f"{progress}/table")
    run_available(bad.writeStream.format("parquet").option("path", quarantine), f"{progress}/quarantine")


def _split(messages: DataFrame, topic: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    parsed = topics.parse_topic(messages, topic, fmt)
    return topics.typed_readings(parsed), topics.quarantined(parsed)


def _ingest(spark: SparkSession, base_dir: str, topic: str, fmt: str, name: str, out_dir: str | None, files_per_batch) -> DataFrame:
    root = job_root(spark, name, out_dir)
    msgs = stream_table(spark, base_dir, "sensor_messages", files_per_batch)
    ingest_topic(msgs, topic, fmt, f"{root}/table", f"{root}/quarantine", f"{root}/progress")
    return spark.read.parquet(f"{root}/table").select("partition", "offset", "id", "ts", "vc", "event_date")


def sensor_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the CSV sensor topic into a typed table by day with quarantine."""
    return _ingest(spark, base_dir, CSV_TOPIC, "csv", "csv-ingest", out_dir, files_per_batch)


def sensor_json_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the JSON sensor topic into a typed table by day with quarantine."""
    return _ingest(spark, base_dir, JSON_TOPIC, "json", "json-ingest", out_dir, files_per_batch)


def copy_sensor(
    messages: DataFrame, source: str, sensor: str, target: str, progress: str, location: str | None = None, options: dict | None = None
) -> None:
    """Copy one sensor's well-formed CSV messages from the topic ``source`` to ``target``, on
    a broker if ``options`` name one, else stored at ``location``.  A broker may get
    messages twice when a failed batch is repeated; a stored topic gets each once."""
    kept = filter_copy(messages, sensor, source).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(target).alias("topic"),
        "src_partition",
        "src_offset",
    )
    run_available(sinks.stream_topic(kept, location, options), progress)


def sensor_filter_copy(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Continuously copy sensor_1's well-formed CSV messages to a target topic
    (malformed ones are set aside by the filter, never failing the job)."""
    root = job_root(spark, "filter-copy", out_dir)
    msgs = stream_table(spark, base_dir, "sensor_messages", files_per_batch)
    copy_sensor(msgs, CSV_TOPIC, "sensor_1", "sensor-csv-sensor_1", f"{root}/checkpoint", f"{root}/topic")
    aside = topics.quarantined(topics.parse_topic(msgs, CSV_TOPIC, "csv"))
    run_available(aside.writeStream.format("parquet").option("path", f"{root}/aside"), f"{root}/checkpoint-aside")
    back = spark.read.parquet(f"{root}/topic")
    return back.select("src_partition", "src_offset", F.col("value").cast("string").alias("value"))


def stream_topic_hourly_levels(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly levels per sensor from the messages of both topics, corrected by messages of any
    lateness; a reading sent twice counts once.  Malformed messages go to <out_dir>/quarantine."""
    root = job_root(spark, "hourly-levels", out_dir)
    messages = stream_table(spark, base_dir, "sensor_messages", files_per_batch)
    (csv, bad_csv), (json, bad_json) = _split(messages, CSV_TOPIC, "csv"), _split(messages, JSON_TOPIC, "json")
    bad = bad_csv.unionByName(bad_json).writeStream.format("parquet").option("path", f"{root}/quarantine")
    run_available(bad, f"{root}/checkpoint-quarantine")
    readings = csv.unionByName(json).select("id", "ts", "vc").dropDuplicates(["id", "ts", "vc"])
    hours = readings.groupBy("id", floor_to(F.col("ts"), 3_600_000).alias("hour_start")).agg(
        F.count("*").alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"),
        F.max_by("vc", F.when(F.col("vc").isNotNull(), F.struct("ts", "vc"))).alias("last_vc"),
    )
    schema = "id string, hour_start bigint, readings bigint, min_vc int, max_vc int, avg_vc double, last_vc int"
    return _upsert_job(hours, ["id", "hour_start"], schema, root, large_state=True)


STREAM_TOPIC_HOURLY_LEVELS_SQL = f"""
WITH r AS (SELECT id, ts, vc FROM ({SENSOR_CSV_INGEST_SQL}) UNION SELECT id, ts, vc FROM ({SENSOR_JSON_INGEST_SQL}))
SELECT id, ts - (ts % 3600000 + 3600000) % 3600000 AS hour_start, count(*) AS readings, min(vc) AS min_vc, max(vc) AS max_vc,
       avg(vc) AS avg_vc, arg_max(vc, (ts, vc)) FILTER (vc IS NOT NULL) AS last_vc
FROM r GROUP BY ALL
"""


# ------------------------------------------------------------------- dedup


def dedup_redelivered_readings(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """First arrival of each distinct reading (id, ts, vc), whatever order
    the files come in.

    The streaming aggregate keeps, in the state store, each reading's smallest seq,
    the times of the first and the last batch that brought it, and that of the batch
    that brought the smallest seq.  So a batch can tell by itself which readings are new
    and which have an earlier arrival than the one emitted; the latter go to a
    side table that is applied when the output is read."""
    root = job_root(spark, "dedup", out_dir)
    snaps = Snapshots(spark, root)
    src = stream_table(spark, base_dir, "sensor_readings", files_per_batch)
    reading = ["id", "ts", "vc"]
    now = F.current_timestamp()
    firsts = src.withColumn("now", now).groupBy(*reading).agg(
        F.min("seq").alias("seq"), F.min("now").alias("first"), F.max("now").alias("last"), F.min_by("now", "seq").alias("smallest")
    )
    schema = "id string, ts bigint, vc int, seq bigint"

    def log(batch: DataFrame, batch_id: int) -> None:
        if snaps.has_output("firsts", batch_id, 0):
            return
        batch = batch.persist()
        snaps.begin()
        snaps.emit("firsts", batch_id, 0, batch.where("first = last").select(*reading, "seq"))
        snaps.emit("earlier", batch_id, 0, batch.where("first < last AND smallest = last").select(*reading, "seq"))
        snaps.commit()
        batch.unpersist()

    run_available(
        firsts.writeStream.outputMode("update").foreachBatch(log), f"{root}/checkpoint", large_state_session=spark
    )
    emitted, earlier = snaps.output("firsts", schema), snaps.output("earlier", schema)
    if not earlier.isEmpty():
        emitted = emitted.unionByName(earlier).groupBy(*reading).agg(F.min("seq").alias("seq"))
    return emitted.select("seq", *reading)


# --------------------------------------------------------------- word count


def streaming_word_count(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, shares: int = 64
) -> DataFrame:
    """Running count per word at each occurrence over a stream of lines, in
    (line_no, pos) order.  The words are dealt to ``shares`` by their hash; each share
    keeps the totals of its words in Spark's state store."""
    root = job_root(spark, "word-count", out_dir)
    occurrences = words(stream_table(spark, base_dir, "word_lines", files_per_batch)).select(
        F.pmod(F.xxhash64("word"), F.lit(shares)).cast("int").alias("share"), "line_no", "pos", "word"
    )
    schema = "line_no bigint, pos int, word string, cnt bigint"
    run_keyed(occurrences, "share", WordTotals(), schema, root)
    return written(spark, root, schema)


# ------------------------------------------------------- end of input


def _final_batch(snaps: Snapshots, name: str) -> int | None:
    last = snaps.last_state_id(name)
    return None if last is None else last[0]


# ------------------------------------------------------------ rising alarm

_KEY_STATE = "id string, prev int, pending bigint, last_t bigint"


def stream_rising_alarm(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    hold: int = 5000,
    disorder: int = 7 * 3600 * 1000,
    flush: bool = True,
) -> DataFrame:
    """Rising-level alarms from a stream of readings, written to a table.

    Readings are held until the largest event time seen has moved
    ``disorder`` past them, then folded per sensor in (ts, seq) order,
    continuing from the sensor's saved state (previous level, pending
    timer).  A pending timer fires once every reading up to its time has
    been folded.  At the end of the input the held readings are folded and
    pending timers fire.  A reading that arrives after its time has been folded,
    more than ``disorder`` behind, takes no part and goes to the side table that
    ``readings_too_late`` returns.  The fold
    is the JVM segment fold of ``rising_alarm_fold``, so no task holds a
    whole sensor's readings."""
    root = job_root(spark, "rising-alarm", out_dir)
    snaps = Snapshots(spark, root)
    buf_schema = "seq bigint, id string, ts bigint, vc int"

    def step(batch: DataFrame, batch_id: int, phase: int = 0) -> None:
        if snaps.has_state("keys", batch_id, phase):
            return
        snaps.begin()
        keys = snaps.state_before("keys", batch_id, phase, _KEY_STATE)
        prev_max = snaps.state_before("max", batch_id, phase, "m bigint").first()
        prev_m = prev_max["m"] if prev_max else None
        new = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
        folded = alerts.MIN_LONG if prev_m is None else prev_m - disorder
        snaps.emit("too_late", batch_id, phase, new.where(F.col("ts") <= folded))
        new = new.where(F.col("ts") > folded)
        new = new.persist()
        batch_max = new.agg(F.max("ts")).first()[0]
        m = max([v for v in (prev_m, batch_max) if v is not None], default=None)
        # Each reading is stored once; a batch reads back those whose time has come with it.
        waiting = snaps.output("readings", buf_schema).where(F.col("ts") > folded)
        ready = waiting.unionByName(new)
        horizon = None
        if phase == 0:
            horizon = m - disorder if m is not None else alerts.MIN_LONG
            ready = ready.where(F.col("ts") <= horizon)
        alarms, new_keys, segments = alerts.rising_alarm_fold(
            ready, ["id"], "ts", "seq", "vc", hold, state=keys, horizon=horizon
        )
        segments.persist()
        snaps.emit("alarms", batch_id, phase, alarms)
        snaps.write_state("max", batch_id, phase, spark.createDataFrame([(m,)], "m bigint"))
        snaps.emit("readings", batch_id, phase, new)
        snaps.write_state("keys", batch_id, phase, new_keys.select("id", "prev", "pending", "last_t"))
        snaps.commit()
        segments.unpersist()
        new.unpersist()

    src = stream_table(spark, base_dir, "sensor_readings", files_per_batch)
    run_available(src.writeStream.foreachBatch(lambda b, i: step(b, i, 0)), f"{root}/checkpoint")
    last = _final_batch(snaps, "keys")
    if flush and last is not None:
        step(spark.createDataFrame([], buf_schema), last, 1)
    return snaps.output("alarms", "id string, alarm_ts bigint")


def readings_too_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings that the rising-alarm job in ``out_dir`` left out as too late."""
    return Snapshots(spark, out_dir).output("too_late", "seq bigint, id string, ts bigint, vc int")
