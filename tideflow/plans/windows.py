"""Event-time window jobs over sensor readings: tumbling, sliding and
session windows under a shared watermark, lateness and its side output,
and the processing-time line count over topic messages.

The watermark is shared by all sensors: for a reading, ``M`` is the
largest event time among readings with a smaller ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import eventtime as et
from tideflow.operators.scan import Agg
from tideflow.sources.tables import read_table

SIZE, DELAY, LATENESS = 5000, 3000, 3000


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def _window_counts(df: DataFrame, size: int, slide: int, delay: int) -> DataFrame:
    pairs = et.watermarked_windows(df.select("seq", "id", "ts"), "seq", "ts", size, slide, delay, 0)
    kept = pairs.where(F.col("cls") == et.ON_TIME)
    return kept.groupBy("id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def tumbling_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor in 5 s windows; a reading is dropped once the
    shared watermark has passed its window's end plus the 3 s delay."""
    return _window_counts(_readings(spark, base_dir), SIZE, SIZE, DELAY)


_WINDOW_COUNT_SQL = """
WITH m AS (
  SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings),
w AS (
  SELECT id, m,
         unnest(range((ts - {size}) - ((ts - {size}) % {slide}) + {slide}, ts - (ts % {slide}) + 1, {slide})) AS window_start
  FROM m)
SELECT id, window_start, window_start + {size} AS window_end, count(*) AS cnt
FROM w WHERE m IS NULL OR m < window_start + {size} + {delay}
GROUP BY ALL
"""
TUMBLING_WINDOW_COUNT_SQL = _WINDOW_COUNT_SQL.format(size=5000, slide=5000, delay=3000)


def sliding_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor in 6 s windows sliding by 3 s, 3 s watermark delay;
    a reading may count in one of its windows and be dropped from the other."""
    return _window_counts(_readings(spark, base_dir), 6000, 3000, DELAY)


SLIDING_WINDOW_COUNT_SQL = _WINDOW_COUNT_SQL.format(size=6000, slide=3000, delay=3000)


def session_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor session; a session ends after 3 s without readings."""
    totals = [Agg("_last", "max", F.col("ts")), Agg("cnt", "count", F.lit(1))]
    s = et.session_totals(_readings(spark, base_dir).select("seq", "id", "ts"), ["id"], "ts", "seq", 3000, totals)
    return s.select("id", "session_start", (F.col("_last") + F.lit(3000)).alias("session_end"), "cnt")


SESSION_WINDOW_COUNT_SQL = """
WITH g AS (
  SELECT id, ts, seq, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 3000 THEN 0 ELSE 1 END AS s
  FROM sensor_readings),
n AS (SELECT id, ts, sum(s) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 3000 AS session_end, count(*) AS cnt FROM n GROUP BY id, sid
"""


def _seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("t_s", F.floor(F.col("ts") / 1000).cast("bigint"))


def _sql_window_sum(spark: SparkSession, base_dir: str, size: int, slide: int) -> DataFrame:
    df = _seconds(_readings(spark, base_dir).select("seq", "id", "ts", "vc"))
    pairs = et.watermarked_windows(df, "seq", "t_s", size, slide, 5, 0)
    kept = pairs.where(F.col("cls") == et.ON_TIME)
    agg = kept.groupBy("id", "window_start", "window_end").agg(F.sum("vc").alias("vc_sum"))
    return agg.select(
        "id",
        F.timestamp_seconds("window_start").alias("window_start"),
        F.timestamp_seconds("window_end").alias("window_end"),
        "vc_sum",
    )


def sql_tumble_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor in 2 s tumbling windows of second-precision
    event time, 5 s watermark."""
    return _sql_window_sum(spark, base_dir, 2, 2)


def sql_hop_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor in 3 s windows sliding by 2 s, 5 s watermark."""
    return _sql_window_sum(spark, base_dir, 3, 2)


_SQL_WINDOW_SUM_SQL = """
WITH m AS (
  SELECT id, vc, ts // 1000 AS t,
         max(ts // 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings),
w AS (SELECT id, vc, m, unnest(range((t - {size}) - ((t - {size}) % {slide}) + {slide}, t - (t % {slide}) + 1, {slide})) AS ws
      FROM m)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + {size}) * 1000000) AS window_end,
       sum(vc)::BIGINT AS vc_sum
FROM w WHERE m IS NULL OR m < ws + {size} + 5 GROUP BY id, ws
"""
SQL_TUMBLE_SUM_SQL = _SQL_WINDOW_SUM_SQL.format(size=2, slide=2)
SQL_HOP_SUM_SQL = _SQL_WINDOW_SUM_SQL.format(size=3, slide=2)


def sql_session_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor session of second-precision event time, 2 s gap."""
    df = _seconds(_readings(spark, base_dir).select("seq", "id", "ts", "vc"))
    totals = [Agg("_last", "max", F.col("t_s")), Agg("vc_sum", "sum", F.col("vc"))]
    s = et.session_totals(df, ["id"], "t_s", "seq", 2, totals)
    return s.select(
        "id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + 2).alias("session_end"),
        "vc_sum",
    )


SQL_SESSION_SUM_SQL = """
WITH g AS (
  SELECT id, vc, seq, ts // 1000 AS t,
         CASE WHEN ts // 1000 - lag(ts // 1000) OVER (PARTITION BY id ORDER BY ts // 1000, seq) <= 2 THEN 0 ELSE 1 END AS s
  FROM sensor_readings),
n AS (SELECT id, vc, t, sum(s) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp((max(t) + 2) * 1000000) AS session_end,
       sum(vc)::BIGINT AS vc_sum
FROM n GROUP BY id, sid
"""


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the watermark it met: M - 3000 - 1 (3 s disorder)."""
    df = et.with_max_seen(_readings(spark, base_dir).select("seq", "id", "ts"), "seq", "ts")
    return df.select("seq", "id", "ts", et.watermark(F.col("max_seen"), DELAY).alias("watermark"))


WATERMARK_TRACE_SQL = """
SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark
FROM sensor_readings
"""


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return et.watermarked_windows(df, "seq", "ts", SIZE, SIZE, DELAY, LATENESS)


def lateness_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time, readings on time, late or dropped (5 s windows,
    3 s delay, 3 s allowed lateness)."""
    c = _classified(spark, base_dir)
    return c.groupBy(et.floor_to(F.col("ts"), 3_600_000).alias("hour_start"), F.col("cls")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


_CLASSES_SQL = """
WITH m AS (
  SELECT seq, id, ts, vc, ts - (ts % 5000) AS window_start,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings),
c AS (
  SELECT *, CASE WHEN m IS NULL OR m < window_start + 8000 THEN 'on_time'
                 WHEN m < window_start + 11000 THEN 'late' ELSE 'dropped' END AS cls
  FROM m)
"""
LATENESS_CLASS_COUNTS_SQL = _CLASSES_SQL + """
SELECT ts - (ts % 3600000) AS hour_start, cls, count(*) AS cnt FROM c GROUP BY ALL
"""


def late_rows_side_output_outputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(window counts, dropped readings): the main output counts on-time and
    late readings per window; the side output holds the dropped ones."""
    c = _classified(spark, base_dir)
    main = c.where(F.col("cls") != et.DROPPED).groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    side = c.where(F.col("cls") == et.DROPPED).select("seq", "id", "ts", "vc", "window_start", "max_seen")
    return main, side


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late for their window even with 3 s allowed lateness."""
    return late_rows_side_output_outputs(spark, base_dir)[1]


LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSES_SQL + """
SELECT seq, id, ts, vc, window_start, m AS max_seen FROM c WHERE cls = 'dropped'
"""


def window_lateness_firings_outputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(firings, dropped readings)."""
    c = _classified(spark, base_dir)
    dropped = c.where(F.col("cls") == et.DROPPED).select("seq", "id", "ts", "vc", "window_start", "max_seen")
    return et.window_firings(c, ["id"], "seq"), dropped


def window_lateness_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firings of 5 s per-sensor window counts: once when the watermark
    passes (or at the end), then again for each late reading."""
    return window_lateness_firings_outputs(spark, base_dir)[0]


WINDOW_LATENESS_FIRINGS_SQL = _CLASSES_SQL + """,
n0 AS (SELECT id, window_start, count(*) AS n0 FROM c WHERE cls = 'on_time' GROUP BY ALL),
l AS (SELECT id, window_start, row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS k FROM c WHERE cls = 'late')
SELECT id, window_start, window_start + 5000 AS window_end, 1 AS firing, n0 AS cnt FROM n0
UNION ALL
SELECT l.id, l.window_start, l.window_start + 5000,
       (k + CASE WHEN n0.n0 > 0 THEN 1 ELSE 0 END)::INTEGER, coalesce(n0.n0, 0) + k
FROM l LEFT JOIN n0 USING (id, window_start)
"""


def proctime_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical message lines per 100 s window sliding by 50 s of arrival
    (broker append) time."""
    msgs = read_table(spark, base_dir, "sensor_messages").select(
        F.col("value").cast("string").alias("line"), "timestamp"
    )
    w = F.window("timestamp", "100 seconds", "50 seconds")
    agg = msgs.groupBy("line", w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select("line", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
