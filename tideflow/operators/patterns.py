"""Pattern matching over ordered rows (complex event processing).

Patterns run per key over rows ordered by (time, tie).  Conditions are
boolean Spark columns evaluated on the current row; NULL counts as false.
Every row may start a match and all matches are reported, overlapping ones
included (no skip strategy).  A match is one output row: the key columns,
``seqs`` (the matched rows' tie/arrival ids in order), ``first_ts`` and
``last_ts``.

Contiguity:

* strict (``next``): the following stage takes the very next row;
* relaxed loops (``times``): non-matching rows between repetitions are
  skipped, matching rows never are;
* ``followed_by``: the first later row meeting the condition;
* ``followed_by_any``: every later row meeting the condition, bounded by
  ``within``.

Adjacency is computed with chunked ``lead`` scans, time-bounded pairs
with a bucketed self-join, so no key is ever gathered into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, Chunking, following, plan_chunks, running


def _flags(df: DataFrame, conds: dict[str, Column]) -> DataFrame:
    for name, c in conds.items():
        df = df.withColumn(name, F.coalesce(c, F.lit(False)))
    return df


def _row(time: str, tie: str, flags: Sequence[str] = ()) -> Column:
    return F.struct(F.col(time).alias("t"), F.col(tie).alias("s"), *[F.col(f).alias(f) for f in flags])


def _matches(df: DataFrame, key: Sequence[str], rows: Column) -> DataFrame:
    """Turn an array of matched row structs into the match columns."""
    return df.select(*key, rows.alias("_m")).select(
        *key,
        F.transform("_m", lambda r: r["s"]).alias("seqs"),
        F.get(F.col("_m"), 0)["t"].alias("first_ts"),
        F.element_at("_m", -1)["t"].alias("last_ts"),
    )


def strict_sequence(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    conds: Sequence[Column],
    within: int | None = None,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Stages that take adjacent rows: ``begin(c0).next(c1).next(c2)...``.

    With ``within``, the last row's time minus the first's must be less
    than it.  A single condition is a one-stage pattern (a filter).
    """
    key = list(key)
    if len(conds) == 1:
        # a plain filter (NULL is false), so the condition reaches the scan
        return _matches(df.where(conds[0]), key, F.array(_row(time, tie)))
    names = [f"_c{i}" for i in range(len(conds))]
    d = _flags(df, dict(zip(names, conds)))
    row = _row(time, tie, names)
    n = len(conds)
    d = following(d, key, [time, tie], row, n - 1, "_next", chunking)
    ok = F.col(names[0]) & (F.size("_next") == n - 1)
    for i in range(1, n):
        ok = ok & F.get(F.col("_next"), i - 1)[names[i]]
    rows = F.concat(F.array(row), F.col("_next"))
    m = d.where(ok)
    if within is not None:
        m = m.where(F.element_at(rows, -1)["t"] - F.col(time) < within)
    return _matches(m, key, rows)


def relaxed_times(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    cond: Column,
    counts: Sequence[int],
    within: int | None = None,
    chunking: Chunking | None = None,
) -> DataFrame:
    """``times(n)`` for each n in ``counts``: n successive matching rows of a
    key, non-matching rows between them skipped.  Every length is a match."""
    key = list(key)
    hits = df.where(cond)
    row = _row(time, tie)
    k = max(counts) - 1
    d = following(hits, key, [time, tie], row, k, "_next", chunking)
    out = None
    for n in counts:
        rows = F.concat(F.array(row), F.slice("_next", 1, n - 1)) if n > 1 else F.array(row)
        m = d.where(F.size("_next") >= n - 1)
        if within is not None:
            m = m.where(F.element_at(rows, -1)["t"] - F.col(time) < within)
        part = _matches(m, key, rows)
        out = part if out is None else out.unionByName(part)
    return out


def _bucketed_pairs(
    a: DataFrame, b: DataFrame, key: Sequence[str], within: int, inclusive: bool, same: Sequence[str] = ()
) -> DataFrame:
    """Pairs (a, b) of one key with b at or after a in (t, s) order and
    ``b.t - a.t < within``; an equi-join on (key, time bucket)."""
    key = list(key)

    def bucket(t):
        return F.expr(f"(`{t}` - pmod(`{t}`, {within})) div {within}")

    a2 = a.select(*key, *same, "t", "s", bucket("t").alias("_bucket"))
    b2 = b.select(
        *[F.col(k).alias(f"_b_{k}") for k in key],
        *[F.col(c).alias(f"_b_{c}") for c in same],
        F.col("t").alias("bt"),
        F.col("s").alias("bs"),
        F.explode(F.array(bucket("t"), bucket("t") - 1)).alias("_b_bucket"),
    )
    cond = a2["_bucket"] == b2["_b_bucket"]
    for k in key:
        cond = cond & (a2[k] == b2[f"_b_{k}"])
    for c in same:
        cond = cond & (a2[c] == b2[f"_b_{c}"])
    after = (b2["bt"] > a2["t"]) | ((b2["bt"] == a2["t"]) & ((b2["bs"] >= a2["s"]) if inclusive else (b2["bs"] > a2["s"])))
    cond = cond & after & (b2["bt"] - a2["t"] < within)
    return a2.join(b2, cond, "inner").select(*key, "t", "s", "bt", "bs")


def times_or_more_within(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    cond: Column,
    min_count: int,
    within: int,
    stop: Column | None = None,
) -> DataFrame:
    """``timesOrMore(n).within(d)`` with optional ``until(stop)``.

    Runs of at least ``min_count`` successive matching rows whose time span
    is less than ``within``; with ``stop``, no stop row may lie between the
    run's first and last row.  Every run is reported, so the runs starting
    at a row are the prefixes of the matching rows in its time bound.
    """
    key = list(key)
    d = df.where(cond).select(*key, F.col(time).alias("t"), F.col(tie).alias("s"), F.lit(True).alias("_h"))
    same: list[str] = []
    if stop is not None:
        d = df.where(cond | stop).select(
            *key,
            F.col(time).alias("t"),
            F.col(tie).alias("s"),
            F.coalesce(cond, F.lit(False)).alias("_h"),
            F.coalesce(stop, F.lit(False)).cast("int").alias("_stop"),
        )
        d = running(d, key, ["t", "s"], [Agg("_seg", "sum", F.col("_stop"))])
        same = ["_seg"]
    hits = d.where("_h")
    pairs = _bucketed_pairs(hits, hits, key, within, inclusive=True, same=same)
    runs = pairs.groupBy(*key, "t", "s").agg(
        F.array_sort(F.collect_list(F.struct(F.col("bt").alias("t"), F.col("bs").alias("s")))).alias("_run")
    )
    runs = runs.where(F.size("_run") >= min_count)
    # One row per length first, so that no row holds all prefixes of a run.
    lengths = runs.select(*key, "_run", F.explode(F.sequence(F.lit(min_count), F.size("_run"))).alias("_n"))
    return _matches(lengths.select(*key, F.slice("_run", F.lit(1), F.col("_n")).alias("_rows")), key, F.col("_rows"))


def followed_by_any_within(
    df: DataFrame, key: Sequence[str], time: str, tie: str, first: Column, then: Column, within: int
) -> DataFrame:
    """``begin(first).followedByAny(then).within(d)``: every pair of a
    ``first`` row and a later ``then`` row of the same key less than
    ``within`` apart."""
    key = list(key)

    def side(cond: Column) -> DataFrame:
        return df.where(cond).select(*key, F.col(time).alias("t"), F.col(tie).alias("s"))

    pairs = _bucketed_pairs(side(first), side(then), key, within, inclusive=False)
    rows = F.array(F.struct(F.col("t"), F.col("s")), F.struct(F.col("bt").alias("t"), F.col("bs").alias("s")))
    return _matches(pairs, key, rows)


def followed_by_first(df: DataFrame, key: Sequence[str], time: str, tie: str, first: Column, then: Column) -> DataFrame:
    """``begin(first).followedBy(then)``: each ``first`` row with the first
    later ``then`` row of its key; rows between are skipped."""
    key = list(key)
    d = _flags(df.where(first | then), {"_a": first, "_b": then})
    nxt = running(
        d,
        key,
        [time, tie],
        [Agg("_nb", "last", F.when(F.col("_b"), _row(time, tie)), inclusive=False)],
        descending=True,
    )
    m = nxt.where(F.col("_a") & F.col("_nb").isNotNull())
    return _matches(m, key, F.array(_row(time, tie), F.col("_nb")))


def optional_pair_then_next(
    df: DataFrame, key: Sequence[str], time: str, tie: str, pair: Column, then: Column
) -> DataFrame:
    """``begin(pair).times(2).optional().next(then)``: [a1, a2, b] with a1, a2
    successive ``pair`` rows and b the row right after a2; plus [b] for every
    ``then`` row (the optional stage absent)."""
    key = list(key)
    d = _flags(df, {"_a": pair, "_b": then})
    chunking = plan_chunks(d, time)
    d = following(d, key, [time, tie], _row(time, tie, ["_b"]), 1, "_n1", chunking)
    a_rows = d.where("_a").withColumn("_me", F.struct(F.col(time).alias("t"), F.col(tie).alias("s"), F.col("_n1").alias("n1")))
    a_rows = following(a_rows, key, [time, tie], F.col("_me"), 1, "_na", chunking)
    a2 = F.get(F.col("_na"), 0)
    b = F.get(a2["n1"], 0)
    full = a_rows.where((F.size("_na") == 1) & (F.size(a2["n1"]) == 1) & b["_b"])
    rows = F.array(
        _row(time, tie),
        F.struct(a2["t"].alias("t"), a2["s"].alias("s")),
        F.struct(b["t"].alias("t"), b["s"].alias("s")),
    )
    singles = _matches(d.where("_b"), key, F.array(_row(time, tie)))
    return _matches(full, key, rows).unionByName(singles)


def loop_then_next(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie: str,
    loop: Column,
    lo: int,
    hi: int,
    then: Column,
    greedy: bool = True,
) -> DataFrame:
    """``begin(loop).times(lo, hi)[.greedy()].next(then)``.

    The loop takes ``lo`` to ``hi`` successive ``loop`` rows (non-matching
    rows skipped); ``then`` must hold on the row right after the loop's last
    row.  Greedy: while the loop is not full, a row that also meets ``loop``
    is taken by the loop and cannot end it, so shorter loops only match
    when the next row fails ``loop``.
    """
    key = list(key)
    d = _flags(df, {"_l": loop, "_x": then})
    chunking = plan_chunks(d, time)
    d = following(d, key, [time, tie], _row(time, tie, ["_l", "_x"]), 1, "_n1", chunking)
    me = F.struct(F.col(time).alias("t"), F.col(tie).alias("s"), F.col("_n1").alias("n1"))
    lr = d.where("_l").withColumn("_me", me)
    lr = following(lr, key, [time, tie], F.col("_me"), hi - 1, "_nl", chunking)
    out = None
    for n in range(lo, hi + 1):
        members = F.concat(F.array(F.col("_me")), F.slice("_nl", 1, n - 1))
        last = F.element_at(members, -1)
        nxt = F.get(last["n1"], 0)
        ok = (F.size("_nl") >= n - 1) & (F.size(last["n1"]) == 1) & nxt["_x"]
        if greedy and n < hi:
            ok = ok & ~nxt["_l"]
        rows = F.concat(
            F.transform(members, lambda r: F.struct(r["t"].alias("t"), r["s"].alias("s"))),
            F.array(F.struct(nxt["t"].alias("t"), nxt["s"].alias("s"))),
        )
        part = _matches(lr.where(ok), key, rows)
        out = part if out is None else out.unionByName(part)
    return out
