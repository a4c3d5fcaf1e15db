"""Generated app-store marketing events.

Rows come from ``spark.range`` (batch) or the ``rate-micro-batch`` source
(stream); every field is an arithmetic hash of the row id and a seed, so
the same id always gives the same event and the work is spread over
partitions with no driver-side loop.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.session import configure

# Actions an app-store user can take.
BEHAVIORS = ("download", "install", "update", "uninstall")


def _pick(options: Sequence[str], h: Column) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.pmod(h, F.lit(len(options))) + 1).cast("int"))


def _fields(
    ids: Column, seed: int, users: int, channels: Sequence[str], start_ms: int, step_ms: int, ts: Column | None = None
) -> list[Column]:
    def h(salt: int) -> Column:
        # pmod of the hash is never negative, so no absolute value (which
        # would overflow on the smallest long) is needed
        return F.xxhash64(ids, F.lit(seed), F.lit(salt))

    return [
        ids.alias("seq"),
        F.pmod(h(1), F.lit(users)).alias("user_id"),
        _pick(BEHAVIORS, h(2)).alias("behavior"),
        _pick(channels, h(3)).alias("channel"),
        (ts if ts is not None else F.lit(start_ms) + ids * F.lit(step_ms) + F.pmod(h(4), F.lit(step_ms))).alias("ts"),
    ]


def marketing_events(
    spark: SparkSession,
    rows: int,
    channels: Sequence[str],
    users: int = 100_000,
    seed: int = 0,
    start_ms: int = 0,
    step_ms: int = 200,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` marketing events with columns seq, user_id, behavior,
    channel and ts (epoch ms, one event per ``step_ms`` on average)."""
    configure(spark)
    ids = spark.range(0, rows, 1, partitions).select(F.col("id"))
    return ids.select(*_fields(F.col("id"), seed, users, channels, start_ms, step_ms))


def marketing_event_stream(
    spark: SparkSession, rows_per_batch: int, channels: Sequence[str], users: int = 100_000, seed: int = 0
) -> DataFrame:
    """An endless stream of marketing events, ``rows_per_batch`` per micro-batch."""
    configure(spark)
    src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return src.select(*_fields(F.col("value"), seed, users, channels, 0, 1, ts=F.unix_millis(F.col("timestamp"))))
