"""Stateful alerts and timers over keyed, ordered rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, plan_chunks, running


def jump_alerts(df: DataFrame, key: Sequence[str], order: str, value: str, threshold: int) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous non-null value by
    more than ``threshold``; rows with NULL value are skipped entirely and a
    key's first row never alerts.  Adds ``prev_<value>``."""
    prev_name = f"prev_{value}"
    d = df.where(F.col(value).isNotNull())
    res = running(d, key, [order], [Agg(prev_name, "last", F.col(value), inclusive=False)])
    return res.where(F.abs(F.col(value) - F.col(prev_name)) > threshold)


MIN_LONG = -(2**63)


def rising_alarm_fold(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    value: str,
    hold: int,
    state: DataFrame | None = None,
    horizon: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rising-level alarms, continuing from saved per-key state.

    Per key, rows with a value are taken in (time, tie) order.  A rise
    (value above the previous one; a key's first row is a rise) sets a
    timer at ``time + hold`` unless one is pending; a row that does not
    rise cancels it.  A pending timer at T fires before the first row with
    time > T and after rows with time <= T.

    ``state`` (key columns, ``prev``, ``pending``, ``last_t``) carries a
    key's previous level and pending timer from rows folded earlier; it
    enters the fold as a virtual first row.  Timers still pending after a
    key's last row fire when ``horizon`` is None (end of input) or when
    they are at or before ``horizon``; otherwise they are returned in the
    new state.  Returns (alarms: key columns + ``alarm_ts``, new state, the
    per-segment fold both are derived from — persist it when both are
    used, so the fold runs once).

    A non-rise clears all state, so the rows split into independent
    segments (rises ended by one non-rise).  Each segment is folded with a
    JVM-side ``aggregate``; only the segment's own rows are gathered, so
    no group grows with a key's size.
    """
    key = list(key)
    d = df.where(F.col(value).isNotNull()).select(
        *key, F.col(time).cast("bigint").alias("_t"), F.col(tie).cast("bigint").alias("_o"),
        F.col(value).alias("_v"), F.lit(None).cast("boolean").alias("_force"),
    )
    if state is not None:
        virtual = state.select(
            *key,
            F.coalesce(F.col("pending") - F.lit(hold), F.col("last_t")).alias("_t"),
            F.lit(MIN_LONG).cast("bigint").alias("_o"),
            F.col("prev").cast(df.schema[value].dataType).alias("_v"),
            F.col("pending").isNotNull().alias("_force"),
        )
        d = d.unionByName(virtual)
    chunking = plan_chunks(d, "_t")
    prev = running(d, key, ["_t", "_o"], [Agg("_prev", "last", F.col("_v"), inclusive=False)], chunking)
    prev = prev.withColumn("_rise", F.coalesce(F.col("_force"), F.col("_prev").isNull() | (F.col("_v") > F.col("_prev"))))
    seg = running(
        prev.withColumn("_nonrise", (~F.col("_rise")).cast("int")),
        key,
        ["_t", "_o"],
        [Agg("_seg", "sum", F.col("_nonrise"), inclusive=False)],
        chunking,
    )
    groups = seg.groupBy(*key, F.coalesce(F.col("_seg"), F.lit(0)).alias("_seg")).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("_t").alias("t"), F.col("_o").alias("o"), F.col("_rise").alias("r"), F.col("_v").alias("v")))
        ).alias("_steps"),
    )
    init = F.struct(F.lit(None).cast("bigint").alias("pending"), F.array().cast("array<bigint>").alias("alarms"))

    def step(acc, x):
        fired = acc["pending"].isNotNull() & (x["t"] > acc["pending"])
        alarms = F.when(fired, F.array_append(acc["alarms"], acc["pending"])).otherwise(acc["alarms"])
        pending = F.when(fired, F.lit(None).cast("bigint")).otherwise(acc["pending"])
        pending = F.when(x["r"], F.coalesce(pending, x["t"] + F.lit(hold))).otherwise(F.lit(None).cast("bigint"))
        return F.struct(pending.alias("pending"), alarms.alias("alarms"))

    last = F.element_at("_steps", -1)
    folded = groups.select(
        *key, "_seg", last["v"].alias("_last_v"), last["t"].alias("_last_t"), F.aggregate("_steps", init, step).alias("_acc")
    )
    fire_now = F.col("_acc.pending").isNotNull()
    if horizon is not None:
        fire_now = fire_now & (F.col("_acc.pending") <= F.lit(horizon))
    folded = folded.select(
        *key,
        "_seg",
        "_last_v",
        "_last_t",
        F.when(fire_now, F.array_append("_acc.alarms", F.col("_acc.pending"))).otherwise(F.col("_acc.alarms")).alias("_alarms"),
        F.when(fire_now, F.lit(None).cast("bigint")).otherwise(F.col("_acc.pending")).alias("_pending"),
    )
    alarms = folded.select(*key, F.explode("_alarms").alias("alarm_ts"))
    new_state = folded.groupBy(*key).agg(
        F.max_by("_last_v", "_seg").alias("prev"),
        F.max_by("_pending", "_seg").alias("pending"),
        F.max("_last_t").alias("last_t"),
    )
    return alarms, new_state, folded


def rising_alarms(
    df: DataFrame, key: Sequence[str], time: str, tie: str, value: str, hold: int, out: str = "alarm_ts"
) -> DataFrame:
    """All rising-level alarms of a complete input (see ``rising_alarm_fold``);
    timers still pending after a key's last row fire."""
    alarms, _, _ = rising_alarm_fold(df, key, time, tie, value, hold)
    return alarms.withColumnRenamed("alarm_ts", out)


def event_timers(df: DataFrame, key: Sequence[str], time: str, delay: int, out: str = "fire_ts") -> DataFrame:
    """One fired timer per key and instant ``time + delay``; by the end of the
    input every registered timer has fired."""
    key = list(key)
    return df.select(*key, (F.col(time) + F.lit(delay)).alias(out)).distinct()
