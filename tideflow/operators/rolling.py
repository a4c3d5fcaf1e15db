"""Rolling keyed aggregates: one output row per input row, in arrival order.

Each function takes the key columns and an order column that is unique
within a key (the arrival position), and emits, for every row, the value
of the aggregate over the key's rows up to and including that row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, join_parts, of_split_keys, plan_chunks, running, split_rows


def running_sum(
    df: DataFrame, key: Sequence[str], order: str, value: str, out: str, carry_first: Sequence[str] = ()
) -> DataFrame:
    """Running sum of non-null ``value`` (NULL while there is none); columns in
    ``carry_first`` are replaced by their value in the key's first row."""
    aggs = [Agg(out, "sum", F.col(value))] + [Agg(f"_first_{c}", "first", F.col(c)) for c in carry_first]
    res = running(df, key, [order], aggs)
    for c in carry_first:
        res = res.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return res


def running_max(
    df: DataFrame, key: Sequence[str], order: str, value: str, out: str, carry_first: Sequence[str] = ()
) -> DataFrame:
    """Running maximum of ``value``; other columns may be kept from the first row."""
    aggs = [Agg(out, "max", F.col(value))] + [Agg(f"_first_{c}", "first", F.col(c)) for c in carry_first]
    res = running(df, key, [order], aggs)
    for c in carry_first:
        res = res.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return res


def running_max_by(
    df: DataFrame, key: Sequence[str], order: str, value: str, fields: Sequence[str], ties: str = "first", prefix: str = "best_"
) -> DataFrame:
    """The whole row holding the highest ``value`` so far.

    ``ties="first"`` keeps the earliest of equal maxima, ``"last"`` lets a
    later equal value take over.  Rows with NULL ``value`` never win.
    The winner is the maximum of a struct (value, tie-break, fields...),
    so the scan is an ordinary associative ``max``.
    """
    tie = -F.col(order) if ties == "first" else F.col(order)
    best = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(value).alias("_v"), tie.alias("_t"), *[F.col(f).alias(f) for f in fields]),
    )
    res = running(df, key, [order], [Agg("_best", "max", best)])
    return res.select(
        *[F.col(c) for c in df.columns], *[F.col("_best")[f].alias(prefix + f) for f in fields]
    )


def running_mean(df: DataFrame, key: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Running arithmetic mean of non-null ``value`` as a double."""
    res = running(df, key, [order], [Agg("_s", "sum", F.col(value)), Agg("_n", "count", F.col(value))])
    return res.withColumn(out, F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))).drop("_s", "_n")


def running_count(df: DataFrame, key: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Running row count (1, 2, 3, ...) per key."""
    return running(df, key, list(order), [Agg(out, "count", F.lit(1))])


def running_distinct(df: DataFrame, entity: str, order: str, out: str) -> DataFrame:
    """Exact number of distinct ``entity`` values among the rows so far (all rows,
    not per key).

    A row counts when it is its entity's first row (no earlier row of the
    entity: a chunked keyed count, safe for very active entities); the
    distinct count is then a global running sum of that flag.
    """
    chunking = plan_chunks(df, order)
    counted = running(df, [entity], [order], [Agg("_earlier", "count", F.lit(1), inclusive=False)], chunking)
    flagged = counted.withColumn("_is_first", (F.col("_earlier") == 0).cast("bigint"))
    res = running(flagged, [], [order], [Agg(out, "sum", F.col("_is_first"))], chunking)
    return res.drop("_earlier", "_is_first")


def retract_changelog(df: DataFrame, key: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Changelog of a running sum as retract/add rows.

    The first row of a key adds its sum; a later row that changes the sum
    (NULL differs from any number) retracts the old sum and adds the new;
    a row that leaves it unchanged emits nothing.  Output: the key, the
    order column, ``is_add`` and ``out``.
    """
    res = running(
        df,
        key,
        [order],
        [
            Agg("_now", "sum", F.col(value)),
            Agg("_before", "sum", F.col(value), inclusive=False),
            Agg("_earlier_rows", "count", F.lit(1), inclusive=False),
        ],
    )
    first = F.col("_earlier_rows") == 0
    changed = ~F.col("_now").eqNullSafe(F.col("_before"))
    rows = F.when(
        first, F.array(F.struct(F.lit(True).alias("is_add"), F.col("_now").alias(out)))
    ).when(
        changed,
        F.array(
            F.struct(F.lit(False).alias("is_add"), F.col("_before").alias(out)),
            F.struct(F.lit(True).alias("is_add"), F.col("_now").alias(out)),
        ),
    )
    exploded = res.where(first | changed).select(order, *key, F.explode(rows).alias("_r"))
    return exploded.select(order, *key, F.col("_r.is_add").alias("is_add"), F.col(f"_r.{out}").alias(out))


def _highest(df: DataFrame, scan: Window, value: Column, k: int, out: str, inclusive: bool = True) -> DataFrame:
    """Add the ``k`` highest values so far, descending.

    The highest is a running maximum.  What it turns away (the new value, or the
    maximum that the new value replaces) goes on to the next running maximum.
    """
    before = scan.rowsBetween(Window.unboundedPreceding, -1)
    frame = scan.rowsBetween(Window.unboundedPreceding, 0) if inclusive else before
    df = df.withColumn("_rest0", value)
    for i in range(k):
        rest = F.col(f"_rest{i}")
        df = df.withColumns({f"_top{i}": F.max(rest).over(frame), "_was": F.max(rest).over(before)})
        df = df.withColumn(f"_rest{i + 1}", F.when(rest.isNotNull() & F.col("_was").isNotNull(), F.least(rest, "_was")))
    tops = [f"_top{i}" for i in range(k)]
    return df.withColumn(out, F.filter(F.array(*tops), lambda x: x.isNotNull())).drop(
        "_was", *tops, *[f"_rest{i}" for i in range(k + 1)]
    )


def rolling_top_k(df: DataFrame, key: Sequence[str], order: str, value: str, k: int, out: str) -> DataFrame:
    """After each row, the key's ``k`` highest non-null values so far,
    descending, duplicates kept.

    Chunks of a hot key are scanned on their own; each row's values are then
    merged with the highest of the key's earlier chunks.
    """
    key = list(key)
    chunking = plan_chunks(df, order)
    if chunking.single:
        return _highest(df, Window.partitionBy(*key).orderBy(order), F.col(value), k, out).select(*key, order, out)
    d, part = split_rows(df, key, chunking)
    inside = _highest(d, Window.partitionBy(*part).orderBy(order), F.col(value), k, "_inside")
    of_chunks = of_split_keys(inside, part).groupBy(*part).agg(F.max_by("_inside", order).alias("_tops"))
    chunk_order = Window.partitionBy(*part[:-1]).orderBy(part[-1], "_pos")
    before = (
        _highest(of_chunks.select(*part, F.posexplode_outer("_tops").alias("_pos", "_v")), chunk_order, F.col("_v"), k, "_before", inclusive=False)
        .where(F.coalesce("_pos", F.lit(0)) == 0)
        .select(*part, "_before")
    )
    merged = F.when(F.col("_before").isNull(), F.col("_inside")).otherwise(
        F.slice(F.sort_array(F.concat("_before", "_inside"), asc=False), 1, k)
    )
    return join_parts(inside, before, part).select(*key, order, merged.alias(out))
