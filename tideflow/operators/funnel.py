"""Steps that follow each other per key, and events counted in a range before others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, running


def _same(left: DataFrame, keys: list[str]) -> Column:
    """Equal keys, null being equal to null; the other side's keys start with ``_``."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(f"_{k}")) for k in keys])


def chained_firsts(events: DataFrame, keys: list[str], time: str, steps: dict[str, Column]) -> DataFrame:
    """Per key the earliest time of each step that is not before the earliest time of the
    step before it.

    ``steps`` maps the name of each step, in order, to its condition.  Keys without the first
    step are left out; a step that is missing, or whose predecessor is, is null.  Every
    step is an aggregate of its own events alone, so a key of any size is combined before
    the shuffle.
    """
    found = None
    for name, condition in steps.items():
        own = events.where(condition).select(*keys, F.col(time).alias("_t"))
        if found is None:
            found = own.groupBy(*keys).agg(F.min("_t").alias(name))
        else:
            before = found.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(last).alias("_from")).where("_from IS NOT NULL")
            after = own.join(before, _same(own, keys)).where(F.col("_t") >= F.col("_from"))
            after = after.groupBy(*[f"_{k}" for k in keys]).agg(F.min("_t").alias(name))
            found = found.join(after, _same(found, keys), "left").select(*found.columns, name)
        last = name
    return found


def counted_before(
    rows: DataFrame, events: DataFrame, key: str, row_id: str, row_time: str, event_time: str, within: int, count: str, latest: str
) -> DataFrame:
    """For each row the number of its key's events from ``within`` before it up to its own
    time, and the latest of them; rows without any are left out.

    The number is the difference of two running counts, at both ends of the range, so no
    pairs of rows and events are formed.  ``row_id`` is unique.
    """
    mark = lambda df, time, place, sign: df.select(key, F.col(row_id).alias("_row"), time.alias("_t"), F.lit(place).alias("_place"), F.lit(sign).alias("_sign"))
    marks = mark(rows, F.col(row_time) - within, 0, -1).unionByName(mark(rows, F.col(row_time), 2, 1))
    happened = events.select(key, F.lit(None).cast(rows.schema[row_id].dataType).alias("_row"), F.col(event_time).alias("_t"), F.lit(1).alias("_place"), F.lit(0).alias("_sign"))
    event = F.when(F.col("_place") == 1, F.col("_t"))
    scanned = running(marks.unionByName(happened), [key], ["_t", "_place"], [Agg("_n", "count", event), Agg("_latest", "max", event)])
    ends = scanned.where("_sign != 0").groupBy("_row").agg(F.sum(F.col("_n") * F.col("_sign")).alias(count), F.max("_latest").alias(latest))
    return rows.join(ends.where(F.col(count) > 0), F.col(row_id) == F.col("_row")).drop("_row")
