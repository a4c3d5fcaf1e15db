"""Mixing document sources to target weights by entropy balancing.

Every source should supply a target number of words, and keep its own mix of
short and long documents.  So there is one word constraint for each source and
length band.  Among all rates that meet the constraints, those closest to 1 in
relative entropy are exponential in the document's length:
``rate = min(max_repeats, exp(tilt * length))``.  The tilts solve the convex
dual problem by Newton steps; each step is one aggregation over the counts of
documents by source and length.

Rates become whole copies: each document gets the whole part, and one more if a
fixed random number divided by the remaining part is under its source's
threshold, which is set so that the source's words come out at its target.  A
few documents taken once more or less close the gap that long ones leave.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.llm.frames import WORD_PATTERN, prepare, read_table, stored

_TOLERANCE = 1e-6
_BINS = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words by source, for ``sizes`` with columns source and source_size.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all.  No target exceeds ``max_repeats`` times its source; what is
    over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    # With sources in order of their limit per weight, those at their limit come first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    limited = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("level", (F.sum("source_size").over(everything) - limited) / sharing)
        .withColumn("level", F.max(F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), "limit").alias("target"))
    )


def _rate(tilt: str, length: str, max_repeats: int):
    return F.least(F.lit(float(max_repeats)), F.exp(F.col(tilt) * F.col(length)))


def _tilts(counts: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """The tilt of every source and length band, by safeguarded Newton steps on the
    logarithm of its words; ends when all are within a millionth of their target."""
    top = math.log(max_repeats)
    cells = (
        counts.groupBy("source", "band")
        .agg(F.sum(F.col("size") * F.col("n")).alias("words"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select(
            F.col("source").alias("of"), F.col("band").alias("in_band"), (F.col("target") / F.col("source_size") * F.col("words")).alias("wanted"),
            F.least(F.lit(top), F.log(F.col("target") / F.col("source_size"))).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(top).alias("high"),
            F.lit(1.0).alias("off"),
        )
    )
    cells = stored(cells, "tilts")
    while (cells.agg(F.max(F.abs("off"))).first()[0] or 0.0) > _TOLERANCE:
        rate = _rate("tilt", "length", max_repeats)
        words = F.col("size") * F.col("n") * rate
        step = (
            counts.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("in_band")))
            .groupBy("of", "in_band", "wanted", "tilt", "low", "high")
            .agg(F.sum(words).alias("got"), F.sum(F.when(rate < max_repeats, words * F.col("length")).otherwise(0.0)).alias("slope"))
            .withColumn("off", F.log(F.col("got") / F.col("wanted")))
            .withColumns({"low": F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))})
            .withColumn("newton", F.col("tilt") - F.col("off") * F.col("got") / F.nullif("slope", F.lit(0.0)))
            .withColumn("inside", (F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high")))
        )
        settled = (F.abs("off") <= _TOLERANCE) | (F.col("high") - F.col("low") < 1e-12)
        moved = F.when(F.col("inside"), F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        cells = stored(
            step.select("of", "in_band", "wanted", F.when(settled, F.col("tilt")).otherwise(moved).alias("tilt"), "low", "high", F.when(settled, 0.0).otherwise(F.col("off")).alias("off")),
            "tilts",
        )
    return cells.select("of", "in_band", "tilt")


def copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How many copies the mix takes of each row of ``docs``.

    Columns: doc_id, source, ``version`` (a hash of id and text), ``_size`` (words of
    the text, 0 for null), ``_source_size`` and ``_target`` (words its source has and
    should supply), ``_copies`` (0 to ``max_repeats``).  A null source is a source of its own.  Texts without words
    are taken once.  Repeated rows get the same number of copies, and every
    run takes the same documents.
    """
    prepare(docs.sparkSession)
    names = ["doc_id", "source", "version"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = stored(
        docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("version"), size.alias("_size")), "sized"
    )
    band = F.floor(F.log2(F.col("_size").cast("double")) * 2)  # two bands for each doubling
    sized = (
        sized.withColumn("_band", F.coalesce(band, F.lit(-1)))
        .withColumn("_length", F.col("_size") / F.pow(F.lit(2.0), F.col("_band") / 2))
        .withColumn("_draw", F.shiftrightunsigned("version", 11) / float(1 << 53))
    )
    counts = stored(
        sized.where("_size > 0")
        .groupBy("source", F.col("_band").alias("band"), F.col("_size").alias("size"), F.col("_length").alias("length"))
        .agg(F.count("*").alias("n")),
        "length-counts",
    )
    all_sources = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = stored(source_targets(all_sources, weights, max_repeats).withColumnRenamed("source", "of"), "targets")
    tilts = _tilts(counts, targets.where("source_size > 0"), max_repeats)

    rated = stored(
        sized.join(tilts, F.col("source").eqNullSafe(F.col("of")) & (F.col("_band") == F.col("in_band")), "left")
        .withColumn("_rate", F.coalesce(_rate("tilt", "_length", max_repeats), F.lit(1.0)))
        .withColumn("_whole", F.floor(F.col("_rate") + 1e-9))
        .withColumn("_rank", F.floor(F.least(F.lit(4.0), F.col("_draw") / F.greatest(F.col("_rate") - F.col("_whole"), F.lit(1e-9))) * _BINS))
        .drop("of", "in_band", "tilt"),
        "rates",
    )
    more = F.col("_rate") - F.col("_whole") > 1e-9
    ranks = (
        rated.groupBy("source", F.when(more, F.col("_rank")).otherwise(-1).alias("rank"))
        .agg(F.sum(F.col("_size") * F.col("_whole")).alias("taken"), F.sum(F.when(more, F.col("_size")).otherwise(0)).alias("more"))
        .withColumn("taken", F.sum("taken").over(Window.partitionBy("source")))
        .withColumn("before", F.sum("more").over(Window.partitionBy("source").orderBy("rank")) - F.col("more") / 2)
    )
    # Tables of a row per source are stored first: Spark then knows their size, and
    # shuffles the documents by source only if a table is too large to broadcast.
    thresholds = stored(
        ranks.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
        .agg(F.max(F.when(F.col("taken") + F.col("before") <= F.col("target"), F.col("rank"))).alias("_threshold")),
        "thresholds",
    )
    extra = F.when(more & (F.col("_rank") <= F.coalesce("_threshold", F.lit(-1))), 1).otherwise(0)
    chosen = rated.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).withColumn("_copies", F.col("_whole") + extra)
    chosen = stored(chosen.select(*names, "_size", "_draw", "_source_size", "_target", "_copies"), "rounded")
    chosen = stored(_closed(chosen, max_repeats, many=True), "rounded")
    return _closed(chosen, max_repeats, many=False).select(
        *names, "_size", "_source_size", "_target", F.col("_copies").cast("int").alias("_copies")
    )


def _closed(chosen: DataFrame, max_repeats: int, many: bool) -> DataFrame:
    """Close the gaps that long documents leave in small sources.

    Where a source is short of its target, some documents are taken once more, and
    once less where it is over: as many in random order as fit in the gap, or, if
    not ``many``, the one that brings the words closest.
    """
    gaps = stored(chosen.groupBy(F.col("source").alias("of")).agg((F.first("_target") - F.sum(F.col("_size") * F.col("_copies"))).alias("gap")), "gaps")
    left = F.abs(F.abs("gap") - F.col("_size"))
    fits = (F.col("_size") > 0) & (F.col("_size") <= F.abs("gap")) if many else left < F.abs("gap")
    can_change = F.when(F.col("gap") > 0, F.col("_copies") < max_repeats).otherwise(F.col("_copies") > 0) & fits
    rows = chosen.join(gaps, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("_free", can_change).drop("of")
    slice_ = F.floor(F.col("_draw") * _BINS)
    if many:
        upto = F.sum("words").over(Window.partitionBy("of", "gap").orderBy("slice"))
        changes = (
            rows.where("_free")
            .groupBy(F.col("source").alias("of"), "gap", slice_.alias("slice"))
            .agg(F.sum("_size").alias("words"))
            .withColumn("upto", upto)
            .groupBy("of")
            .agg(F.max(F.when(F.col("upto") <= F.abs("gap"), F.col("slice"))).alias("last"))
        )
        changed = slice_ <= F.col("last")
    else:
        changes = rows.where("_free").groupBy(F.col("source").alias("of")).agg(F.min(F.struct(left.alias("left"), F.col("_draw").alias("draw"))).alias("last"))
        changed = F.col("_draw") == F.col("last.draw")
    return (
        rows.join(stored(changes, "gap-changes"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("_copies", F.col("_copies") + F.when(F.col("_free") & changed, F.signum("gap").cast("int")).otherwise(0))
        .drop("of", "gap", "last", "_free")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it."""
    taken = copies(docs, weights, max_repeats).where("_copies > 0").select(F.col("version").alias("_taken"), "_copies").dropDuplicates(["_taken"])
    return (
        docs.join(taken, F.xxhash64("doc_id", "text") == F.col("_taken"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_taken", "_copies", "_copy")
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and what its source should supply."""
    return copies(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        F.col("_copies").alias("copies"),
    )
