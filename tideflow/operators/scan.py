"""Ordered scans that stay parallel when one key holds most of the rows.

A running aggregate such as "sum of levels so far, per sensor, in arrival
order" is naturally written as ``Window.partitionBy(key).orderBy(seq)``.
That plan sends every row of a key to one task, and a hot key (one sensor
name shared by many devices) or an unkeyed scan (the shared watermark)
then runs on a single core.

The scans here cut the order column into chunks and split the work:

1. inside each (key, chunk) a window computes the running value;
2. a small table holds one total per (key, chunk) and an exclusive
   running value over the chunks of each key;
3. the two are combined row by row.

Every aggregate used here (sum, count, max, min, first and last non-null
value) is associative, so the result is exact whatever the chunking.  The
number of tasks follows the row count, so that what a task sorts does not
grow with the input.  The number of chunks is bounded (``MAX_CHUNKS``), which bounds the size of
the per-chunk table; when the data fits one chunk the plan is a plain
window.  Keys of ordinary size keep one chunk and have no part in steps 2
and 3, and step 3 joins on the columns the rows are already shuffled by.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1_000_000
MAX_CHUNKS = 1_000_000
MAX_SPLIT_KEYS = 100_000
ROWS_PER_TASK = 250_000
ROWS_PER_CHUNK_CONF = "tideflow.scan.rowsPerChunk"
#: Shares of the rows at which chunk widths change.  They lie closer towards the ends,
#: so that stray values there stretch the chunks of few other rows.
_SHARES = [0.0001, 0.001, 0.01, *[i / 16 for i in range(1, 16)], 0.99, 0.999, 0.9999]

_CHUNK = "_chunk"
_GROUP = "_group"
_WHOLE = -1  # the chunk of all rows whose key is not split


@dataclass(frozen=True)
class Chunking:
    """Chunks over an integer column that leads the row order.

    They are ``width`` wide; with ``bounds`` (rising, from the column's minimum
    to above its maximum) each range between two bounds holds equally many
    chunks instead, so that a few stray values do not stretch the others.
    ``rows`` is the input's row count and ``rows_per_chunk`` the size a
    chunk aims at; keys with no more rows than that are never split.
    """

    column: str
    origin: int
    width: int
    count: int
    rows: int = 0
    rows_per_chunk: int = ROWS_PER_CHUNK
    bounds: tuple[int, ...] = ()

    def expr(self) -> Column:
        # integral division; the column never lies below the origin (its minimum)
        value = f"CAST(`{self.column}` AS BIGINT)"
        if not self.bounds:
            return F.expr(f"({value} - {self.origin}) div {self.width}")
        each = self.count // (len(self.bounds) - 1)
        ranges = [
            f"{i * each} + ({value} - {low}) div {-(-(high - low) // each)}"
            for i, (low, high) in enumerate(zip(self.bounds, self.bounds[1:]))
        ]
        cases = " ".join(f"WHEN {value} < {high} THEN {chunk}" for high, chunk in zip(self.bounds[1:], ranges[:-1]))
        return F.expr(f"CASE {cases} ELSE {ranges[-1]} END" if cases else ranges[-1])

    @property
    def single(self) -> bool:
        return self.count <= 1


def plan_chunks(df: DataFrame, column: str, rows_per_chunk: int | None = None) -> Chunking:
    """Choose chunks for ``column`` from the data's range, size and quantiles.

    One small aggregate (min, max, count of one column) is run, and one for the
    quantiles if the rows do not fit one chunk; the chunk count grows with the
    row count up to about ``MAX_CHUNKS``.
    """
    if rows_per_chunk is None:
        conf = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
        rows_per_chunk = int(conf) if conf else ROWS_PER_CHUNK
    lo, hi, n = df.agg(F.min(column), F.max(column), F.count(F.lit(1))).first()
    if not n or lo is None:
        return Chunking(column, 0, 1, 1)
    lo, hi = int(math.floor(lo)), int(math.floor(hi))
    wanted = min(MAX_CHUNKS, max(1, -(-n // rows_per_chunk)))
    width = max(1, -(-(hi - lo + 1) // wanted))
    if wanted == 1:
        return Chunking(column, lo, width, 1, n, rows_per_chunk)
    cuts = df.agg(F.percentile_approx(F.col(column).cast("long"), _SHARES, 10_000)).first()[0]
    bounds = tuple(sorted({lo, hi + 1, *[c for c in cuts if lo < c <= hi]}))
    ranges = len(bounds) - 1
    return Chunking(column, lo, width, -(-wanted // ranges) * ranges, n, rows_per_chunk, bounds)


def with_chunks(df: DataFrame, by: Sequence[str], chunking: Chunking, name: str = _CHUNK) -> DataFrame:
    """Add the chunk id column.

    Unkeyed scans chunk every row.  Keyed scans chunk only the keys that
    hold more than ``rows_per_chunk`` rows; every other key keeps one chunk
    (-1), so its scan is a plain window.  The hot keys are found by a grouped
    count; a key must also hold a ``MAX_SPLIT_KEYS``-th of all rows, which
    bounds the broadcast table.
    """
    if not by:
        return df.withColumn(name, chunking.expr())
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > max(chunking.rows_per_chunk, chunking.rows // MAX_SPLIT_KEYS)).select(
        *[F.col(k).alias(f"_hot{i}") for i, k in enumerate(by)], F.lit(True).alias("_is_hot")
    )
    cond = None
    for i, k in enumerate(by):
        c = df[k].eqNullSafe(hot[f"_hot{i}"])
        cond = c if cond is None else cond & c
    flagged = df.join(F.broadcast(hot), cond, "left")
    chunk = F.when(F.col("_is_hot"), chunking.expr()).otherwise(F.lit(_WHOLE).cast("bigint"))
    return flagged.withColumn(name, chunk).drop("_is_hot", *[f"_hot{i}" for i in range(len(by))])


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` of ``expr`` over the rows so far.

    kind is one of ``sum``, ``count`` (non-null values), ``max``, ``min``,
    ``first`` and ``last`` (first / last non-null value in scan order).
    ``inclusive`` says whether the current row is part of its own frame.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def _window_value(a: Agg, frame: Window) -> Column:
    e = a.expr
    if a.kind == "sum":
        return F.sum(e).over(frame)
    if a.kind == "count":
        return F.count(e).over(frame)
    if a.kind == "max":
        return F.max(e).over(frame)
    if a.kind == "min":
        return F.min(e).over(frame)
    if a.kind == "first":
        return F.first(e, ignorenulls=True).over(frame)
    if a.kind == "last":
        return F.last(e, ignorenulls=True).over(frame)
    raise ValueError(f"unknown running aggregate {a.kind!r}")


def _chunk_total(a: Agg, order_key: Column, descending: bool) -> Column:
    e = a.expr
    if a.kind == "sum":
        return F.sum(e)
    if a.kind == "count":
        return F.count(e)
    if a.kind == "max":
        return F.max(e)
    if a.kind == "min":
        return F.min(e)
    key = F.when(e.isNotNull(), order_key)
    earliest = a.kind == "first"
    if descending:
        earliest = not earliest
    return F.min_by(e, key) if earliest else F.max_by(e, key)


def _prefix_of_totals(a: Agg, total: Column, frame: Window) -> Column:
    if a.kind in ("sum", "count"):
        return F.sum(total).over(frame)
    if a.kind == "max":
        return F.max(total).over(frame)
    if a.kind == "min":
        return F.min(total).over(frame)
    if a.kind == "first":
        return F.first(total, ignorenulls=True).over(frame)
    return F.last(total, ignorenulls=True).over(frame)


def _combine(a: Agg, before: Column, inside: Column) -> Column:
    if a.kind == "sum":
        return F.when(before.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
        )
    if a.kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if a.kind == "max":
        return F.greatest(before, inside)
    if a.kind == "min":
        return F.least(before, inside)
    if a.kind == "first":
        return F.coalesce(before, inside)
    return F.coalesce(inside, before)


def split_rows(df: DataFrame, by: Sequence[str], chunking: Chunking) -> tuple[DataFrame, list[str]]:
    """Rows with their chunk, and the columns that name a row's part of the scan.

    The key becomes one struct: structs with nulls in the same places are equal,
    so parts can be joined by plain equality, which reuses the scan's shuffle.
    """
    d = with_chunks(df, by, chunking)
    return (d.withColumn(_GROUP, F.struct(*by)), [_GROUP, _CHUNK]) if by else (d, [_CHUNK])


def spread(d: DataFrame, part: Sequence[str], chunking: Chunking) -> DataFrame:
    """Deal the parts of a scan to tasks of about ``ROWS_PER_TASK`` rows.

    Left to itself, Spark joins shuffle partitions by their compressed size, and a
    task may have to sort many times that in memory.
    """
    tasks = max(d.sparkSession.sparkContext.defaultParallelism, -(-chunking.rows // ROWS_PER_TASK))
    return d.repartition(tasks, *part)


def of_split_keys(d: DataFrame, part: Sequence[str]) -> DataFrame:
    """The rows of keys with several chunks; only these carry values over."""
    return d.where(~F.col(_CHUNK).eqNullSafe(_WHOLE)) if _GROUP in part else d


def join_parts(d: DataFrame, table: DataFrame, part: Sequence[str]) -> DataFrame:
    """Left-join a table with one row per part of the scan onto its rows."""
    # Without keys there is one row per chunk and at most about MAX_CHUNKS: a bounded table.
    return d.join(table if _GROUP in part else F.broadcast(table), list(part), "left")


def running(
    df: DataFrame,
    by: Iterable[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    chunking: Chunking | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the rows of the same ``by``
    group that precede each row in ``order`` (and the row itself when the
    aggregate is inclusive).

    ``order`` must identify rows within a group; its first column is the
    one chunked.  With ``descending`` the scan runs from the last row back,
    so ``last`` over the exclusive frame is the nearest later value.
    """
    by = list(by)
    if chunking is None:
        chunking = plan_chunks(df, order[0])
    ordering = _order(order, descending)
    if chunking.single:
        w = Window.partitionBy(*by).orderBy(*ordering)
        return df.select(
            "*",
            *[
                _window_value(a, w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)).alias(a.name)
                for a in aggs
            ],
        )
    d, part = split_rows(df, by, chunking)
    out = running_in_parts(d, spread(d, part, chunking), part, order, aggs, descending)
    return out.select(*[F.col(c) for c in df.columns], *[F.col(a.name) for a in aggs])


def running_in_parts(
    d: DataFrame, dealt: DataFrame, part: Sequence[str], order: Sequence[str], aggs: Sequence[Agg], descending: bool = False
) -> DataFrame:
    """``running`` over rows that have their part of the scan (``split_rows``).

    ``dealt`` holds the rows of ``d`` with each part in one task (``spread``).  So does
    the result, so a further scan over the same parts can take it as both.
    """
    w = Window.partitionBy(*part).orderBy(*_order(order, descending))
    inside = dealt.select(
        "*",
        *[
            _window_value(a, w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)).alias(f"_in_{a.name}")
            for a in aggs
        ],
    )
    # A single order column keeps min_by/max_by on primitive types, which
    # Spark aggregates with a hash table instead of sorting every row.
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    totals = of_split_keys(d, part).groupBy(*part).agg(*[_chunk_total(a, order_key, descending).alias(f"_tot_{a.name}") for a in aggs])
    pw = Window.partitionBy(*part[:-1]).orderBy(F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc())
    pw = pw.rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *part, *[_prefix_of_totals(a, F.col(f"_tot_{a.name}"), pw).alias(f"_pre_{a.name}") for a in aggs]
    )
    joined = join_parts(inside, before, part)
    return joined.select(
        *[F.col(c) for c in d.columns],
        *[_combine(a, F.col(f"_pre_{a.name}"), F.col(f"_in_{a.name}")).alias(a.name) for a in aggs],
    )


def group_totals(
    d: DataFrame, by: Sequence[str], within: str, totals: Sequence[Agg], part: Sequence[str], chunking: Chunking
) -> DataFrame:
    """One row per value of ``within`` in each ``by`` group, with its ``totals`` (sum, count, max or min).

    ``d`` is the result of a scan by ``by`` in parts.  Its rows are first added up where
    they are; what chunks share is then brought together in tasks of about
    ``ROWS_PER_TASK`` rows, so neither step holds more as the input grows.
    """
    keys = [*by, within]
    sums = [_chunk_total(a, F.lit(None), False).alias(a.name) for a in totals]
    if not part:
        return d.groupBy(*keys).agg(*sums)
    inside = d.groupBy(*part, within).agg(*sums)
    inside = inside.select(*[F.col(_GROUP)[k].alias(k) for k in by], within, *[a.name for a in totals])
    merged = [Agg(a.name, "sum" if a.kind == "count" else a.kind, F.col(a.name)) for a in totals]
    return spread(inside, keys, chunking).groupBy(*keys).agg(*[_chunk_total(a, F.lit(None), False).alias(a.name) for a in merged])


def following(
    df: DataFrame,
    by: Iterable[str],
    order: Sequence[str],
    row: Column,
    k: int,
    name: str,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Add ``name``: an array of ``row`` for the next ``k`` rows of the group
    in ``order`` (shorter near the group's end).

    Inside a chunk this is ``lead``; rows near a chunk's end take the first
    rows of the following chunks from a small per-chunk table.
    """
    by = list(by)
    if chunking is None:
        chunking = plan_chunks(df, order[0])
    if chunking.single:
        w = Window.partitionBy(*by).orderBy(*_order(order, False))
        leads = F.array(*[F.lead(row, i).over(w) for i in range(1, k + 1)])
        return df.withColumn(name, F.filter(leads, lambda x: x.isNotNull()))
    d, part = split_rows(df, by, chunking)
    w = Window.partitionBy(*part).orderBy(*_order(order, False))
    leads = F.array(*[F.lead(row, i).over(w) for i in range(1, k + 1)])
    d = d.withColumn("_row", row).withColumn("_rn", F.row_number().over(w)).withColumn(
        "_inside", F.filter(leads, lambda x: x.isNotNull())
    )
    heads = (
        of_split_keys(d, part)
        .where(F.col("_rn") <= k)
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_rn").alias("rn"), F.col("_row").alias("r")))).alias("_h"))
        .select(*part, F.transform("_h", lambda x: x["r"]).alias("_heads"))
    )
    hw = Window.partitionBy(*part[:-1]).orderBy(_CHUNK)
    empty = F.filter(F.col("_heads"), lambda x: F.lit(False))
    nxt = F.slice(F.flatten(F.array(*[F.coalesce(F.lead("_heads", i).over(hw), empty) for i in range(1, k + 1)])), 1, k)
    after = heads.select(*part, nxt.alias("_after"))
    joined = join_parts(d, after, part)
    result = F.slice(F.concat(F.col("_inside"), F.coalesce(F.col("_after"), F.filter(F.col("_inside"), lambda x: F.lit(False)))), 1, k)
    return joined.select(*[F.col(c) for c in df.columns], result.alias(name))
