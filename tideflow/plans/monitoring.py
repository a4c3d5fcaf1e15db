"""Jobs that watch the sensors themselves: feed health and unusual levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, running
from tideflow.sources.tables import read_table
from tideflow.sources.topics import utc_day


def sensor_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, re-deliveries, missing levels, the delay that 95 % of
    arrivals keep to, and the longest silence before a reading.

    Readings are counted per sensor and instant first, so silences and re-deliveries are
    found among these counts.  The delay is exact: a running count over the distinct
    delays of a day."""
    readings = read_table(spark, base_dir, "sensor_readings")
    day = utc_day(F.col("ts")).alias("day")
    instants = (
        readings.groupBy("id", "ts", "vc").agg(F.count("*").alias("copies"))
        .groupBy("id", "ts").agg(
            F.sum("copies").alias("readings"),
            F.sum(F.col("copies") - 1).alias("redelivered"),
            F.sum(F.when(F.col("vc").isNull(), F.col("copies")).otherwise(0)).alias("missing"),
        )
    )
    spaced = running(instants, ["id"], ["ts"], [Agg("before", "max", F.col("ts"), inclusive=False)])
    # Readings of one instant follow each other without a silence.
    silence = F.coalesce(F.col("ts") - F.col("before"), F.when(F.col("readings") > 1, 0))
    days = spaced.groupBy("id", day).agg(
        F.sum("readings").alias("readings"), F.sum("redelivered").alias("redelivered"), F.sum("missing").alias("missing"),
        F.max(silence).cast("bigint").alias("longest_silence_ms"),
    )
    arrived = readings.select("seq", "id", "ts").join(read_table(spark, base_dir, "sensor_arrivals"), "seq")
    delays = arrived.groupBy("id", day, (F.col("arrived_at") - F.col("ts")).alias("delay")).agg(F.count("*").alias("times"))
    totals = delays.groupBy(F.col("id").alias("_id"), F.col("day").alias("_day")).agg(F.sum("times").alias("total"))
    upto = running(delays, ["id", "day"], ["delay"], [Agg("upto", "sum", F.col("times"))])
    enough = upto.join(totals, (F.col("id") == F.col("_id")) & F.col("day").eqNullSafe(F.col("_day"))).where("upto * 100 >= total * 95")
    typical = enough.groupBy("_id", "_day").agg(F.min("delay").alias("p95_delay_ms"))
    return days.join(typical, (F.col("id") == F.col("_id")) & F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "id", "day", "readings", "redelivered", "missing", "p95_delay_ms", "longest_silence_ms"
    )


SENSOR_FEED_HEALTH_SQL = """
WITH r AS (
  SELECT id, ts, vc, CAST(make_timestamp(ts * 1000) AS DATE) AS day, arrived_at - ts AS delay,
         ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) AS silence,
         row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) > 1 AS again
  FROM sensor_readings LEFT JOIN sensor_arrivals USING (seq))
SELECT id, day, count(*) AS readings, count(*) FILTER (again) AS redelivered, count(*) FILTER (vc IS NULL) AS missing,
       quantile_disc(delay, 0.95) AS p95_delay_ms, max(silence) AS longest_silence_ms
FROM r GROUP BY id, day
"""


def sensor_level_anomalies(
    spark: SparkSession, base_dir: str, within: int = 3_600_000, deviations: int = 3, at_least: int = 10
) -> DataFrame:
    """Readings further than ``deviations`` standard deviations from the mean of their sensor's
    readings of the ``within`` milliseconds before.

    Number, sum and sum of squares of that range are differences of running totals at its
    two ends, so a busy sensor's long ranges cost no more than short ones.  The
    comparison is made in whole numbers, without rounding."""
    readings = read_table(spark, base_dir, "sensor_readings").where("vc IS NOT NULL")
    level = F.col("vc").cast("bigint")
    sums = ["n", "s", "q"]
    instants = readings.groupBy("id", "ts").agg(F.count("*").alias("n"), F.sum(level).alias("s"), F.sum(level * level).alias("q"))
    starts = instants.select("id", F.col("ts").alias("at"), (F.col("ts") - within).alias("t"), F.lit(0).alias("place"), *[F.lit(0).cast("bigint").alias(c) for c in sums])
    ends = instants.select("id", F.col("ts").alias("at"), F.col("ts").alias("t"), F.lit(1).alias("place"), *sums)
    totals = running(starts.unionByName(ends), ["id"], ["t", "place"], [Agg(f"{c}_upto", "sum", F.col(c)) for c in sums])
    inside = lambda c: F.sum(F.when(F.col("place") == 1, F.col(f"{c}_upto") - F.col(c)).otherwise(-F.col(f"{c}_upto")))
    baseline = totals.groupBy(F.col("id").alias("_id"), "at").agg(*[inside(c).alias(c) for c in sums]).where(F.col("n") >= at_least)
    n, s, q = (F.col(c).cast("decimal(38,0)") for c in sums)
    away = n * level - s
    found = readings.join(baseline, (F.col("id") == F.col("_id")) & (F.col("ts") == F.col("at"))).where(
        away * away > F.lit(deviations**2) * (n * q - s * s)
    )
    return found.select("seq", "id", "ts", "vc", F.col("n").alias("baseline_readings"), (F.col("s") / F.col("n")).alias("baseline_mean"))


SENSOR_LEVEL_ANOMALIES_SQL = """
WITH b AS (
  SELECT seq, id, ts, vc, count(*) OVER w AS n, sum(vc) OVER w AS s, sum(vc::BIGINT * vc) OVER w AS q
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
SELECT seq, id, ts, vc, n AS baseline_readings, s / n AS baseline_mean
FROM b WHERE n >= 10 AND (n * vc - s) * (n * vc - s) > 9 * (n * q - s * s)
"""
