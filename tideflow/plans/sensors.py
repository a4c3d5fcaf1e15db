"""Jobs over water-level sensor readings: rolling aggregates, alerts,
deduplication, routing, functions and sinks.

Every job takes ``(spark, base_dir)``, reads ``sensor_readings`` (and
other tables) from ``base_dir`` and returns a DataFrame.  Keys are sensor
ids exactly as stored; arrival order is ``seq``.  The ``*_SQL`` constants
state the same results in plain SQL over the tables, as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions import udfs
from tideflow.operators import alerts, rolling
from tideflow.operators.eventtime import floor_to
from tideflow.operators.joins import latest_control
from tideflow.operators.scan import Agg, running
from tideflow.sources.tables import read_table

KEY = ["id"]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


# --------------------------------------------------------------- rolling


def sensor_rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of levels per sensor in arrival order, carrying the time
    of the sensor's first reading."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    res = rolling.running_sum(df, KEY, "seq", "vc", "vc_sum", carry_first=["ts"])
    return res.select("seq", "id", "ts", "vc_sum")


SENSOR_ROLLING_SUM_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM sensor_readings
"""


def sensor_rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running highest level per sensor, other fields from its first reading."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    res = rolling.running_max(df, KEY, "seq", "vc", "vc_max", carry_first=["ts"])
    return res.select("seq", "id", "ts", "vc_max")


SENSOR_ROLLING_MAX_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM sensor_readings
"""


def _max_by(spark: SparkSession, base_dir: str, ties: str) -> DataFrame:
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    res = rolling.running_max_by(df, KEY, "seq", "vc", ["seq", "ts", "vc"], ties=ties)
    return res.select("seq", "id", "best_seq", "best_ts", "best_vc")


def sensor_rolling_max_by_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the whole reading with the highest level so far; the
    earliest of equal maxima wins."""
    return _max_by(spark, base_dir, "first")


def sensor_rolling_max_by_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the whole reading with the highest level so far; a later
    equal maximum takes over."""
    return _max_by(spark, base_dir, "last")


_MAX_BY_SQL = """
WITH r AS (
  SELECT seq, id, ts, vc,
         max(CASE WHEN vc IS NOT NULL THEN {key} END)
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings)
SELECT seq, id, best[4]::BIGINT AS best_seq, best[5]::BIGINT AS best_ts, best[3]::INTEGER AS best_vc FROM r
"""
SENSOR_ROLLING_MAX_BY_FIRST_SQL = _MAX_BY_SQL.format(key="[vc::BIGINT, -seq, vc::BIGINT, seq, ts]")
SENSOR_ROLLING_MAX_BY_LAST_SQL = _MAX_BY_SQL.format(key="[vc::BIGINT, seq, vc::BIGINT, seq, ts]")


def running_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the mean level so far after each reading."""
    df = _readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.running_mean(df, KEY, "seq", "vc", "avg_vc").select("seq", "id", "avg_vc")


RUNNING_AVERAGE_SQL = """
SELECT seq, id,
       avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS avg_vc
FROM sensor_readings
"""


def rolling_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the three highest levels so far, duplicates kept."""
    df = _readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.rolling_top_k(df, KEY, "seq", "vc", 3, "top3").select("seq", "id", "top3")


def retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the running per-sensor sum as retract and add rows."""
    df = _readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.retract_changelog(df, KEY, "seq", "vc", "vc_sum").select("seq", "id", "is_add", "vc_sum")


RETRACT_CHANGELOG_SQL = """
WITH s AS (
  SELECT seq, id,
         sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS now_sum,
         sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::BIGINT AS before_sum,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM sensor_readings)
SELECT seq, id, true AS is_add, now_sum AS vc_sum FROM s WHERE rn = 1
UNION ALL
SELECT seq, id, false AS is_add, before_sum AS vc_sum FROM s WHERE rn > 1 AND now_sum IS DISTINCT FROM before_sum
UNION ALL
SELECT seq, id, true AS is_add, now_sum AS vc_sum FROM s WHERE rn > 1 AND now_sum IS DISTINCT FROM before_sum
"""


def table_group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor over the whole input."""
    return _readings(spark, base_dir).groupBy("id").agg(F.sum("vc").alias("vc_sum"))


TABLE_GROUP_SUM_SQL = "SELECT id, sum(vc)::BIGINT AS vc_sum FROM sensor_readings GROUP BY id"


# ---------------------------------------------------------------- alerts


def jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by more than 10."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return alerts.jump_alerts(df, KEY, "seq", "vc", 10).select("seq", "id", "ts", "vc", "prev_vc")


JUMP_ALERT_SQL = """
WITH r AS (
  SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, ts, vc, prev_vc FROM r WHERE abs(vc - prev_vc) > 10
"""


def rising_alarm_outputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(main, side): the readings pass through the main output; alarms go
    to the side output."""
    df = _readings(spark, base_dir)
    side = alerts.rising_alarms(df.select("seq", "id", "ts", "vc"), KEY, "ts", "seq", "vc", 5000)
    return df, side


def rising_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm when a sensor's level keeps rising for 5 s of event time."""
    return rising_alarm_outputs(spark, base_dir)[1].select("id", "alarm_ts")


def event_timer_outputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(main, timers): readings unchanged, and one fired timer per sensor and
    instant ts + 5 s."""
    df = _readings(spark, base_dir)
    return df, alerts.event_timers(df, KEY, "ts", 5000)


def event_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time timers fired 5 s after each reading, one per sensor and instant."""
    return event_timer_outputs(spark, base_dir)[1].select("id", "fire_ts")


EVENT_TIMER_SQL = "SELECT DISTINCT id, ts + 5000 AS fire_ts FROM sensor_readings"


def hourly_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour, the number of level-jump alerts and rising alarms."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    jumps = alerts.jump_alerts(df, KEY, "seq", "vc", 10).select(
        "id", floor_to(F.col("ts"), 3_600_000).alias("hour_start"), F.lit(1).alias("j"), F.lit(0).alias("a")
    )
    alarms = alerts.rising_alarms(df, KEY, "ts", "seq", "vc", 5000).select(
        "id", floor_to(F.col("alarm_ts"), 3_600_000).alias("hour_start"), F.lit(0).alias("j"), F.lit(1).alias("a")
    )
    return (
        jumps.unionByName(alarms)
        .groupBy("id", "hour_start")
        .agg(F.sum("j").cast("bigint").alias("jumps"), F.sum("a").cast("bigint").alias("alarms"))
    )


SESSION_GAPS = (2_000, 3_000, 10_000, 60_000, 300_000, 1_800_000)


def sensor_session_gaps(spark: SparkSession, base_dir: str, gaps: tuple[int, ...] = SESSION_GAPS) -> DataFrame:
    """How many sessions each sensor has for several inactivity gaps, to compare them.

    One ordered pass finds the silence before each reading; every gap then counts the
    silences longer than itself."""
    times = _readings(spark, base_dir).select("id", "ts").distinct()
    silent = running(times, KEY, ["ts"], [Agg("before", "max", F.col("ts"), inclusive=False)])
    silence = F.col("ts") - F.col("before")
    counts = silent.groupBy("id").agg(*[(F.count_if(silence > g) + 1).alias(str(g)) for g in gaps])
    rows = F.explode(F.array(*[F.struct(F.lit(g).cast("bigint").alias("gap_ms"), F.col(str(g)).alias("sessions")) for g in gaps]))
    return counts.select("id", rows.alias("row")).select("id", "row.*")


SENSOR_SESSION_GAPS_SQL = """
WITH s AS (SELECT id, ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) AS silence FROM sensor_readings)
SELECT id, gap_ms, 1 + count(*) FILTER (silence > gap_ms) AS sessions
FROM s, (VALUES (2000::BIGINT), (3000), (10000), (60000), (300000), (1800000)) AS g(gap_ms) GROUP BY ALL
"""


# ----------------------------------------------------------- dedup, routing


def dedup_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per distinct level over all sensors, the latest arrival winning."""
    df = _readings(spark, base_dir).where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    latest = df.groupBy("vc").agg(F.max("seq").alias("seq"))
    return df.join(latest, ["vc", "seq"], "left_semi").select("vc", "seq", "id", "ts")


DEDUP_BY_LEVEL_SQL = """
SELECT vc, arg_max(seq, seq) AS seq, arg_max(id, seq) AS id, arg_max(ts, seq) AS ts
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY vc
"""


def dedup_redelivered_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove re-delivered readings, keeping the first arrival of each
    distinct (id, ts, vc); NULL levels compare equal."""
    df = _readings(spark, base_dir)
    return df.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq")).select("seq", "id", "ts", "vc")


DEDUP_REDELIVERED_READINGS_SQL = "SELECT min(seq) AS seq, id, ts, vc FROM sensor_readings GROUP BY id, ts, vc"


def route_by_level(df: DataFrame, threshold: int) -> DataFrame:
    """Tag each reading ``high`` (level above ``threshold``) or ``main``."""
    return df.withColumn("route", F.when(F.col("vc") > threshold, "high").otherwise("main"))


def side_outputs(tagged: DataFrame, tag: str = "route") -> dict[str, DataFrame]:
    """Split a tagged DataFrame into one output per tag value."""
    return {
        "main": tagged.where(F.col(tag) == "main"),
        "high": tagged.where(F.col(tag) == "high"),
    }


def threshold_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings tagged main or high (level above 5); ``side_outputs`` splits them."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return route_by_level(df, 5)


def threshold_side_output_outputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(readings up to level 5, readings above it)."""
    parts = side_outputs(threshold_side_output(spark, base_dir))
    return parts["main"], parts["high"]


THRESHOLD_SIDE_OUTPUT_SQL = """
SELECT seq, id, ts, vc, CASE WHEN vc > 5 THEN 'high' ELSE 'main' END AS route FROM sensor_readings
"""


def sensor_filter_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings of sensor_1 through a named view."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings_view")
    return spark.table("sensor_readings_view").where(F.col("id") == "sensor_1").select("id", "ts", "vc")


SENSOR_FILTER_PROJECT_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"


def broadcast_switch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each reading to branch 1, 2 or 3 by the latest control command
    at or before its time (exact '1' or '2'; anything else or none is 3)."""
    data = _readings(spark, base_dir).select("seq", "id", "ts")
    control = read_table(spark, base_dir, "switch_commands")
    res = latest_control(data, control, "ts", "ts", "seq", "value", "_cmd")
    branch = F.when(F.col("_cmd") == "1", 1).when(F.col("_cmd") == "2", 2).otherwise(3)
    return res.select("seq", "id", "ts", branch.cast("int").alias("branch"))


BROADCAST_SWITCH_SQL = """
SELECT r.seq, r.id, r.ts,
       CASE c.value WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END::INTEGER AS branch
FROM sensor_readings r
ASOF LEFT JOIN (SELECT ts, arg_max(value, seq) AS value FROM switch_commands GROUP BY ts) c ON r.ts >= c.ts
"""


# -------------------------------------------------------------- functions


def udf_string_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of each sensor name, by a function called by its registered name and inline."""
    name = udfs.register_name_length(spark, "name_length")
    length = F.coalesce(udfs.call(name, F.col("id")), udfs.name_length_inline(F.col("id")))
    return _readings(spark, base_dir).select("seq", "id", length.alias("id_len"))


UDF_STRING_LENGTH_SQL = "SELECT seq, id, length(id)::INTEGER AS id_len FROM sensor_readings"


def udtf_split_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading joined laterally to the pieces of its name cut at underscores."""
    name = udfs.register_split_pieces(spark, "split_pieces", "_")
    return spark.sql(
        f"SELECT r.seq, r.id, p.pos, p.word FROM {{r}} r, LATERAL {name}(r.id) p",
        r=_readings(spark, base_dir).select("seq", "id"),
    )


def udaf_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor by a registered aggregate returning a double."""
    name = udfs.register_mean(spark, "mean_of")
    return udfs.mean_by(_readings(spark, base_dir), KEY, "vc", "avg_vc", name)


UDAF_AVERAGE_SQL = "SELECT id, avg(vc)::DOUBLE AS avg_vc FROM sensor_readings GROUP BY id"


def udtaf_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its two highest levels labelled first and second."""
    name = udfs.register_top2(spark, "top_two")
    return udfs.top2_by(_readings(spark, base_dir), "id", "vc", name)


UDTAF_TOP2_SQL = """
WITH r AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rn
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, CASE rn WHEN 1 THEN 'first' ELSE 'second' END AS rank, vc FROM r WHERE rn <= 2
"""


# ------------------------------------------------------------ statistics


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and minute: readings, missing levels, min, max and mean level."""
    df = _readings(spark, base_dir)
    return df.groupBy("id", floor_to(F.col("ts"), 60_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("vc").isNull()).alias("null_cnt"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc"),
    )


SENSOR_WINDOW_STATS_SQL = """
SELECT id, ts - (ts % 60000) AS window_start, count(*) AS cnt, count(*) FILTER (WHERE vc IS NULL) AS null_cnt,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc)::DOUBLE AS avg_vc
FROM sensor_readings GROUP BY ALL
"""


def approx_sensor_level_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour, approximate median and 95th percentile of the level
    (mergeable quantile sketches; rank error about 1/1000 of the count)."""
    df = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    q = F.percentile_approx("vc", [0.5, 0.95], 1000)
    agg = df.groupBy("id", floor_to(F.col("ts"), 3_600_000).alias("hour_start")).agg(
        F.count("vc").alias("n"), q.alias("q")
    )
    return agg.select("id", "hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def over_rows_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, count and sum of levels over the previous and the current
    reading, in (second-precision event time, seq) order."""
    from tideflow.operators.scan import Agg, running

    df = _readings(spark, base_dir).select("seq", "id", "vc", F.floor(F.col("ts") / 1000).cast("bigint").alias("t_s"))
    res = running(df, KEY, ["t_s", "seq"], [Agg("_prev", "last", F.struct(F.col("vc").alias("v")), inclusive=False)])
    pv = F.col("_prev")["v"]
    cnt = F.col("vc").isNotNull().cast("bigint") + pv.isNotNull().cast("bigint")
    total = F.when(cnt > 0, F.coalesce(F.col("vc").cast("bigint"), F.lit(0)) + F.coalesce(pv.cast("bigint"), F.lit(0)))
    return res.select("seq", "id", F.timestamp_seconds("t_s").alias("t"), cnt.alias("cnt"), total.alias("vc_sum"))


OVER_ROWS_COUNT_SUM_SQL = """
SELECT seq, id, make_timestamp((ts // 1000) * 1000000) AS t,
       count(vc) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts // 1000, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


def computed_event_time(spark: SparkSession, base_dir: str, view: str = "sensor_events") -> DataFrame:
    """Readings with a computed second-precision event time ``t``, a 5 s
    watermark declared on it, registered as a named view."""
    df = _readings(spark, base_dir).withColumn("t", F.timestamp_seconds(F.floor(F.col("ts") / 1000)))
    df = df.withWatermark("t", "5 seconds")
    df.createOrReplaceTempView(view)
    return spark.table(view).select("seq", "id", "ts", "vc", "t")


COMPUTED_EVENT_TIME_SQL = """
SELECT seq, id, ts, vc, make_timestamp((ts // 1000) * 1000000) AS t FROM sensor_readings
"""
