"""Event time: the shared watermark, window assignment, lateness and sessions.

Batch semantics follow a per-row watermark: for each row, ``M`` is the
largest event time among all rows that arrived earlier (any key).  A
window ``[start, end)`` fires once ``M >= end + delay``; a row whose window
has fired but is still within ``end + delay + lateness`` is *late* (it is
counted and re-fires the window); later than that it is *dropped*.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, Chunking, group_totals, plan_chunks, running, running_in_parts, split_rows, spread

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_max_seen(df: DataFrame, arrival: str, time: Column | str, out: str = "max_seen") -> DataFrame:
    """Add ``out``: the largest ``time`` among rows with a smaller ``arrival``
    position, over all keys (NULL for the first row).

    This is an unkeyed prefix maximum; it is computed chunk-parallel, never
    in a single task.
    """
    t = F.col(time) if isinstance(time, str) else time
    return running(df, [], [arrival], [Agg(out, "max", t, inclusive=False)])


def watermark(max_seen: Column, delay: int) -> Column:
    """Watermark a row meets: ``M - delay - 1`` (NULL before any row)."""
    return max_seen - F.lit(delay) - F.lit(1)


def floor_to(t: Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``t``."""
    return t - F.pmod(t, F.lit(size))


def window_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of all windows ``[s, s + size)`` holding ``t`` with
    ``s`` a multiple of ``slide``."""
    last = floor_to(t, slide)
    first = floor_to(t - F.lit(size), slide) + F.lit(slide)
    return F.sequence(first, last, F.lit(slide).cast("bigint"))


def lateness_class(max_seen: Column, end: Column, delay: int, lateness: int) -> Column:
    return (
        F.when(max_seen.isNull() | (max_seen < end + F.lit(delay)), F.lit(ON_TIME))
        .when(max_seen < end + F.lit(delay + lateness), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def assign_windows(df: DataFrame, time: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (row, window holding it) with ``window_start`` and
    ``window_end``."""
    slide = slide or size
    if slide == size:
        start = floor_to(F.col(time), size)
        return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    return df.withColumn("window_start", F.explode(window_starts(F.col(time), size, slide))).withColumn(
        "window_end", F.col("window_start") + F.lit(size)
    )


def watermarked_windows(
    df: DataFrame,
    arrival: str,
    time: str,
    size: int,
    slide: int | None,
    delay: int,
    lateness: int = 0,
) -> DataFrame:
    """Rows paired with their windows and the lateness class of each pair.

    Adds ``max_seen``, ``window_start``, ``window_end`` and ``cls``.  A row
    in two sliding windows may be on time in one and dropped from the other.
    """
    seen = with_max_seen(df, arrival, time)
    paired = assign_windows(seen, time, size, slide)
    return paired.withColumn("cls", lateness_class(F.col("max_seen"), F.col("window_end"), delay, lateness))


def window_firings(classified: DataFrame, key: Sequence[str], arrival: str) -> DataFrame:
    """Firings of windows under allowed lateness.

    A window fires once with its on-time count (when the watermark passes,
    or at the end of the input), then once more for every late row, in
    arrival order, each time with the count so far.  Dropped rows never
    count.  All on-time rows of a window arrive before its first late row,
    so the firings follow from the on-time count and the rank of each late
    row.
    """
    key = list(key)
    wkey = key + ["window_start", "window_end"]
    on_time = classified.where(F.col("cls") == ON_TIME).groupBy(*wkey).agg(F.count(F.lit(1)).alias("_n0"))
    late = classified.where(F.col("cls") == LATE).withColumn(
        "_k", F.row_number().over(Window.partitionBy(*wkey).orderBy(arrival)).cast("bigint")
    )
    late = late.join(on_time, wkey, "left").select(
        *wkey,
        (F.col("_k") + F.when(F.col("_n0") > 0, 1).otherwise(0)).cast("int").alias("firing"),
        (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("_k")).alias("cnt"),
    )
    first = on_time.select(*wkey, F.lit(1).alias("firing"), F.col("_n0").alias("cnt"))
    return first.unionByName(late)


def sessions(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    gap: int,
    out: str = "session_start",
    chunking: Chunking | None = None,
) -> DataFrame:
    """Add ``out``: the start time of each row's session.

    Per key, rows sorted by (time, tie); a session starts at the first row
    and wherever time exceeds the previous row's time by more than ``gap``
    (rows exactly ``gap`` apart share a session).  Both steps are chunked
    scans, so a key that never pauses is still split across tasks.
    """
    found, _ = _sessions_in_parts(df, list(key), time, tie, gap, out, chunking or plan_chunks(df, time))
    return found.select(*df.columns, out)


def session_totals(
    df: DataFrame, key: Sequence[str], time: str, tie: str, gap: int, totals: Sequence[Agg], out: str = "session_start"
) -> DataFrame:
    """One row per session of ``sessions``: its key, its start ``out`` and its ``totals``."""
    chunking = plan_chunks(df, time)
    found, part = _sessions_in_parts(df, list(key), time, tie, gap, out, chunking)
    return group_totals(found, key, out, totals, part, chunking)


def _sessions_in_parts(
    df: DataFrame, key: list[str], time: str, tie: str, gap: int, out: str, chunking: Chunking
) -> tuple[DataFrame, list[str]]:
    """Rows with their session's start, and the columns that name their part of the scan (none if it is not split)."""
    # In (time, tie) order the previous row's time is the largest earlier
    # time, and the latest session start is the largest one so far.
    order = [time, tie]
    before = [Agg("_prev_t", "max", F.col(time), inclusive=False)]
    start = F.when(F.col("_prev_t").isNull() | (F.col(time) - F.col("_prev_t") > gap), F.col(time))
    latest = [Agg(out, "max", F.col("_start"))]
    if chunking.single:
        starts = running(df, key, order, before, chunking).withColumn("_start", start).drop("_prev_t")
        return running(starts, key, order, latest, chunking), []
    rows, part = split_rows(df, key, chunking)
    starts = running_in_parts(rows, spread(rows, part, chunking), part, order, before).withColumn("_start", start).drop("_prev_t")
    return running_in_parts(starts, starts, part, order, latest), part
