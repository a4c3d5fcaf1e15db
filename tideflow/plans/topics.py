"""Jobs over the sensor topics and the sinks: strict ingest with
quarantine, feed merging, topic-to-topic filtering, text/topic output,
catalog tables and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.session import run_dir
from tideflow.sources import sinks, topics
from tideflow.sources.tables import read_table

CSV_TOPIC, JSON_TOPIC = "sensor-csv", "sensor-json"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_messages")


def ingest_outputs(messages: DataFrame, topic: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined messages) of one topic."""
    parsed = topics.parse_topic(messages, topic, fmt)
    return topics.typed_readings(parsed), topics.quarantined(parsed)


def sensor_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the well-formed CSV sensor messages, with their UTC day."""
    return ingest_outputs(_messages(spark, base_dir), CSV_TOPIC, "csv")[0]


def sensor_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the well-formed JSON sensor messages, with their UTC day."""
    return ingest_outputs(_messages(spark, base_dir), JSON_TOPIC, "json")[0]


def merge_sensor_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table and both topics' well-formed messages as one
    typed stream tagged with its source; nothing deduplicated."""
    table = read_table(spark, base_dir, "sensor_readings").select(F.lit("table").alias("source"), "id", "ts", "vc")
    msgs = _messages(spark, base_dir)
    js = ingest_outputs(msgs, JSON_TOPIC, "json")[0].select(F.lit("json").alias("source"), "id", "ts", "vc")
    cs = ingest_outputs(msgs, CSV_TOPIC, "csv")[0].select(F.lit("csv").alias("source"), "id", "ts", "vc")
    return table.unionByName(js).unionByName(cs)


def filter_copy(messages: DataFrame, sensor: str, topic: str = CSV_TOPIC) -> DataFrame:
    """Well-formed CSV messages of one sensor, rewritten plainly as
    ``id,ts,vc`` with their source position."""
    parsed = topics.parse_topic(messages, topic, "csv")
    kept = parsed.where(F.col("parsed.ok") & (F.col("parsed.id") == sensor))
    return kept.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.concat_ws(",", F.col("parsed.id"), F.col("parsed.ts").cast("string"), F.col("parsed.vc").cast("string")).alias("value"),
    )


def sensor_filter_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV messages of sensor_1, as copied to the target topic."""
    return filter_copy(_messages(spark, base_dir), "sensor_1")


def csv_sink_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings written as pipe-delimited lines (no header, no quoting) to a
    folder of text files, read back as the result."""
    df = read_table(spark, base_dir, "sensor_readings")
    path = run_dir(spark, "readings-text")
    sinks.write_lines(df.select(sinks.delimited_line([F.col("id"), F.col("ts"), F.col("vc")], "|").alias("line")), path)
    return sinks.read_lines(spark, path)


CSV_SINK_READINGS_SQL = """
SELECT concat_ws('|', id, ts::VARCHAR, coalesce(vc::VARCHAR, '')) AS line FROM sensor_readings
"""


def topic_json_sink(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """Readings published as compact JSON messages spread evenly over four
    partitions; the published messages are read back."""
    df = sinks.row_positions(read_table(spark, base_dir, "sensor_readings"), "seq")
    msgs = df.select(
        topics.json_value(F.col("id"), F.col("ts"), F.col("vc")).alias("value"),
        topics.spread_partitions(F.col("_pos"), partitions).alias("partition"),
    )
    location = run_dir(spark, "topic-json")
    sinks.write_topic(msgs, location, "sensor-json-out")
    back = topics.read_topic(spark, location)
    return back.select(F.col("value").cast("string").alias("value"), "partition")


def topic_csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings published as CSV text messages; read back."""
    df = read_table(spark, base_dir, "sensor_readings")
    msgs = df.select(topics.csv_value([F.col("id"), F.col("ts"), F.col("vc")]).alias("value"))
    location = run_dir(spark, "topic-csv")
    sinks.write_topic(msgs, location, "sensor-csv-out")
    return topics.read_topic(spark, location).select(F.col("value").cast("string").alias("value"))


def catalog_table_load(spark: SparkSession, base_dir: str, name: str = "sensor_readings_saved") -> DataFrame:
    """Save readings as a named catalog table (replacing an earlier one),
    list it in the catalog and read it back by name.

    Each run writes a new folder and registers it as an external table;
    an earlier external table of that name is dropped first, which removes
    only its catalog entry.  A managed table of that name is never
    replaced, since dropping it would delete data this job did not write.
    """
    df = read_table(spark, base_dir, "sensor_readings").select("seq", "id", "ts", "vc")
    if spark.catalog.tableExists(name):
        kind = next((t.tableType for t in spark.catalog.listTables() if t.name == name), None)
        if kind != "EXTERNAL":
            raise RuntimeError(f"table {name} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    df.write.mode("errorifexists").option("path", run_dir(spark, "catalog")).saveAsTable(name)
    listed = [t.name for t in spark.catalog.listTables()]
    if name not in listed:
        raise RuntimeError(f"table {name} not listed in the catalog")
    return spark.table(name)


CATALOG_TABLE_LOAD_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

LATEST_SCHEMA = "id string, seq bigint, ts bigint, vc int"


def sensor_latest_upsert(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Each sensor's latest reading by (ts, seq), kept in a keyed table
    that readings are merged into batch by batch."""
    df = read_table(spark, base_dir, "sensor_readings").select("id", "seq", "ts", "vc")
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    path = run_dir(spark, "latest")
    if lo is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    width = (hi - lo) // batches + 1
    bounds = [(lo + i * width, lo + (i + 1) * width) for i in range(batches)]
    result = None
    for start, end in bounds:
        batch = df.where((F.col("seq") >= start) & (F.col("seq") < end))
        result = sinks.merge_latest(spark, path, batch, ["id"], ["ts", "seq"], LATEST_SCHEMA)
    return result


SENSOR_LATEST_UPSERT_SQL = """
WITH b AS (SELECT id, arg_max({'seq': seq, 'ts': ts, 'vc': vc}, (ts, seq)) AS r FROM sensor_readings GROUP BY id)
SELECT id, r.seq AS seq, r.ts AS ts, r.vc AS vc FROM b
"""


_CSV_FIELDS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM sensor_messages WHERE topic = 'sensor-csv' AND value IS NOT NULL),
f AS (SELECT *, string_split(v, ',') AS parts FROM m),
u AS (
  SELECT "partition", "offset", len(parts) AS n,
         regexp_replace(parts[1], '^"(.*)"$', '\\1', 's') AS pid,
         regexp_replace(parts[2], '^"(.*)"$', '\\1', 's') AS pts,
         regexp_replace(parts[3], '^"(.*)"$', '\\1', 's') AS pvc
  FROM f),
ok AS (
  SELECT "partition", "offset", pid AS id, CAST(pts AS BIGINT) AS ts, CAST(pvc AS INTEGER) AS vc
  FROM u
  WHERE n = 3 AND length(pid) > 0
    AND regexp_full_match(pts, '-?[0-9]+') AND TRY_CAST(pts AS BIGINT) IS NOT NULL
    AND regexp_full_match(pvc, '-?[0-9]+') AND TRY_CAST(pvc AS INTEGER) IS NOT NULL)
"""
SENSOR_CSV_INGEST_SQL = _CSV_FIELDS_SQL + """
SELECT "partition", "offset", id, ts, vc, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM ok
"""
SENSOR_FILTER_COPY_SQL = _CSV_FIELDS_SQL + """
SELECT "partition" AS src_partition, "offset" AS src_offset, concat_ws(',', id, ts::VARCHAR, vc::VARCHAR) AS value
FROM ok WHERE id = 'sensor_1'
"""
_JSON_OK_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM sensor_messages WHERE topic = 'sensor-json' AND value IS NOT NULL),
j AS (SELECT *, json_valid(v) AS valid FROM m),
ok AS (
  SELECT "partition", "offset", json_extract_string(v, '$.id') AS id, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts,
         CASE WHEN json_type(v, '$.vc') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.vc') AS INTEGER) END AS vc
  FROM j
  WHERE valid AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.id') = 'VARCHAR' AND length(json_extract_string(v, '$.id')) > 0
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.ts') AS BIGINT) IS NOT NULL
    AND (json_type(v, '$.vc') IS NULL OR json_type(v, '$.vc') = 'NULL'
         OR (json_type(v, '$.vc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.vc') AS INTEGER) IS NOT NULL)))
"""
SENSOR_JSON_INGEST_SQL = _JSON_OK_SQL + """
SELECT "partition", "offset", id, ts, vc, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM ok
"""
