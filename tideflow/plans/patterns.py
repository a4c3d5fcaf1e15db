"""Pattern jobs over sensor readings.

Per sensor id (exactly as stored), readings are ordered by (ts, seq); a
NULL level meets no condition.  Each match is one row: id, seqs (the
matched readings' seq in order), first_ts and last_ts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import patterns as p
from tideflow.sources.tables import read_table

KEY = ["id"]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings").select("seq", "id", "ts", "vc")


def _vc() -> Column:
    return F.col("vc")


def cep_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading at or above a high-water level of 140."""
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [_vc() >= 140])


def cep_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained conditions: (level >= 100 AND level < 110) OR level = 0."""
    cond = ((_vc() >= 100) & (_vc() < 110)) | (_vc() == 0)
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [cond])


def cep_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high level (120 or more) exactly twice, other readings skipped."""
    return p.relaxed_times(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 120, [2])


def cep_times_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high level (120 or more) two or three times, other readings skipped."""
    return p.relaxed_times(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 120, [2, 3])


def cep_times_or_more(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level of 130 or more, two or more times within 3 s."""
    return p.times_or_more_within(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 130, 2, 3000)


def cep_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level of 130 or more, two or more times within 3 s, ended by any
    reading below 100."""
    return p.times_or_more_within(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 130, 2, 3000, stop=_vc() < 100)


def cep_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high level (120 or more) twice in a row."""
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [_vc() >= 120, _vc() >= 120])


def cep_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level below 20 immediately followed by one above 40."""
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [_vc() < 20, _vc() > 40])


def cep_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level of 140 or more followed by the first later reading below 20."""
    return p.followed_by_first(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 140, _vc() < 20)


def cep_followed_by_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level of 140 or more followed by every later reading below 60 within 3 s."""
    return p.followed_by_any_within(_readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 140, _vc() < 60, 3000)


def cep_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """An optional pair of levels of 100 or more, then immediately a level
    from 80 to 99."""
    return p.optional_pair_then_next(
        _readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 100, (_vc() >= 80) & (_vc() <= 99)
    )


def cep_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group (level of 60 or more; next a level below 60) twice in a row."""
    a, b = _vc() >= 60, _vc() < 60
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [a, b, a, b])


def cep_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high level (120 or more) twice in a row, less than 3 s apart."""
    return p.strict_sequence(_readings(spark, base_dir), KEY, "ts", "seq", [_vc() >= 120, _vc() >= 120], within=3000)


def cep_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """A greedy loop of two or three readings at 100 or more (others
    skipped), then strictly the next reading with a level from 90 to 119.

    The next stage overlaps the loop's condition (100 to 119): while the
    loop holds fewer than three readings, such a reading joins the loop, so
    a two-reading loop only matches when the next reading is from 90 to 99.
    """
    return p.loop_then_next(
        _readings(spark, base_dir), KEY, "ts", "seq", _vc() >= 100, 2, 3, (_vc() >= 90) & (_vc() <= 119), greedy=True
    )


# Reference SQL (DuckDB) for the patterns that are fixed-length row windows.
_ORDERED = """
WITH r AS (
  SELECT id, seq, ts, vc,
         lead(seq, 1) OVER w AS s1, lead(vc, 1) OVER w AS v1, lead(ts, 1) OVER w AS t1,
         lead(seq, 2) OVER w AS s2, lead(vc, 2) OVER w AS v2, lead(ts, 2) OVER w AS t2,
         lead(seq, 3) OVER w AS s3, lead(vc, 3) OVER w AS v3, lead(ts, 3) OVER w AS t3
  FROM {src} WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
"""
_HIGH = "(SELECT * FROM sensor_readings WHERE vc >= {h})"

CEP_SINGLE_SQL = "SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings WHERE vc >= 140"
CEP_CONDITIONS_SQL = (
    "SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings "
    "WHERE (vc >= 100 AND vc < 110) OR vc = 0"
)
CEP_CONSECUTIVE_SQL = _ORDERED.format(src="sensor_readings") + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM r WHERE vc >= 120 AND v1 >= 120
"""
CEP_NEXT_SQL = _ORDERED.format(src="sensor_readings") + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM r WHERE vc < 20 AND v1 > 40
"""
CEP_WITHIN_SQL = _ORDERED.format(src="sensor_readings") + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM r WHERE vc >= 120 AND v1 >= 120 AND t1 - ts < 3000
"""
CEP_GROUP_SQL = _ORDERED.format(src="sensor_readings") + """
SELECT id, [seq, s1, s2, s3] AS seqs, ts AS first_ts, t3 AS last_ts FROM r
WHERE vc >= 60 AND v1 < 60 AND v2 >= 60 AND v3 < 60
"""
CEP_TIMES_SQL = _ORDERED.format(src=_HIGH.format(h=120)) + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM r WHERE s1 IS NOT NULL
"""
CEP_TIMES_RANGE_SQL = _ORDERED.format(src=_HIGH.format(h=120)) + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM r WHERE s1 IS NOT NULL
UNION ALL
SELECT id, [seq, s1, s2] AS seqs, ts AS first_ts, t2 AS last_ts FROM r WHERE s2 IS NOT NULL
"""
CEP_FOLLOWED_BY_ANY_SQL = """
SELECT a.id, [a.seq, b.seq] AS seqs, a.ts AS first_ts, b.ts AS last_ts
FROM sensor_readings a JOIN sensor_readings b
  ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 3000
WHERE a.vc >= 140 AND b.vc < 60
"""
CEP_FOLLOWED_BY_SQL = """
WITH a AS (SELECT id, seq, ts FROM sensor_readings WHERE vc >= 140),
     b AS (SELECT id, seq, ts FROM sensor_readings WHERE vc < 20),
     p AS (
       SELECT a.id, a.seq, a.ts, arg_min(b.seq, (b.ts, b.seq)) AS bs, min(b.ts) AS bt
       FROM a JOIN b ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))
       GROUP BY a.id, a.seq, a.ts)
SELECT id, [seq, bs] AS seqs, ts AS first_ts, bt AS last_ts FROM p
"""
CEP_OPTIONAL_SQL = """
WITH r AS (
  SELECT id, seq, ts, vc, lead(seq) OVER w AS ns, lead(ts) OVER w AS nt, lead(vc) OVER w AS nv
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
a AS (
  SELECT id, seq, ts, lead(seq) OVER w AS a2s, lead(ns) OVER w AS bs, lead(nt) OVER w AS bt, lead(nv) OVER w AS bv
  FROM r WHERE vc >= 100 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, [seq, a2s, bs] AS seqs, ts AS first_ts, bt AS last_ts FROM a WHERE bv BETWEEN 80 AND 99
UNION ALL
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings WHERE vc BETWEEN 80 AND 99
"""

_RUNS_SQL = """
WITH h AS (SELECT id, seq, ts FROM sensor_readings WHERE vc >= 130),
p AS (
  SELECT a.id, a.seq AS aseq, a.ts AS ats, b.seq AS bseq, b.ts AS bts
  FROM h a JOIN h b ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 3000)
SELECT p.id, list(h.seq ORDER BY h.ts, h.seq) AS seqs, min(p.ats) AS first_ts, min(p.bts) AS last_ts
FROM p JOIN h ON h.id = p.id
  AND (h.ts > p.ats OR (h.ts = p.ats AND h.seq >= p.aseq))
  AND (h.ts < p.bts OR (h.ts = p.bts AND h.seq <= p.bseq))
WHERE {extra}
GROUP BY p.id, p.aseq, p.bseq
"""
CEP_TIMES_OR_MORE_SQL = _RUNS_SQL.format(extra="true")
CEP_UNTIL_SQL = _RUNS_SQL.format(
    extra="""NOT EXISTS (
    SELECT 1 FROM sensor_readings s WHERE s.id = p.id AND s.vc < 100
      AND (s.ts > p.ats OR (s.ts = p.ats AND s.seq > p.aseq))
      AND (s.ts < p.bts OR (s.ts = p.bts AND s.seq < p.bseq)))"""
)
