"""Shards of equal bytes whose documents have similar metadata: a k-d tree.

All documents start in one node.  A node that is to become several shards is
split along the metadata dimension in which it is widest, at the weighted
median: the place that divides its bytes in proportion to the shards on either
side.  All nodes of one depth are split together, by histograms that Spark sums
up; documents in the histogram bin that holds the median are divided by a
fixed random number, which also splits any large group with the same metadata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, stored

_BINS = 4096
_ROWS_PER_RUN = 100_000


def _coordinate(column: str) -> Column:
    """A number that follows the order of a metadata column; null comes first."""
    if column == "_size":  # by its logarithm, so that one very long text leaves the others apart
        return F.log("_size")
    value = F.col(column).cast("double")
    return F.when(value.isNull() | F.isnan(value), -1.0).otherwise(value)


def _ranks(rows: DataFrame, column: str) -> DataFrame:
    """The place of each distinct text of ``column`` in their order, from 0."""
    texts = rows.select(F.col(column).alias("value")).where("value is not null").distinct()
    runs = stored(texts.repartitionByRange("value").withColumn("run", F.spark_partition_id()), "ordered-values")
    sizes = runs.groupBy(F.col("run").alias("of_run")).count()
    before = F.sum("count").over(Window.orderBy("of_run")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("run").orderBy("value"))
    ranked = runs.withColumn("place", place).join(sizes.withColumn("before", before), F.col("run") == F.col("of_run"))
    # Stored, so that Spark knows the size and shuffles the rows by value only if this is too large to broadcast.
    return stored(ranked.select("value", (F.col("before") + F.col("place") - 1).cast("double").alias("rank")), "value-ranks")


def _crossing(histogram: DataFrame, by: str, share: Column) -> DataFrame:
    """Per node the bin in which its bytes reach ``share``, and the bytes before it."""
    order = Window.partitionBy("node").orderBy(by)
    total = F.sum("bytes").over(Window.partitionBy("node"))
    return (
        histogram.withColumn("upto", F.sum("bytes").over(order))
        .withColumn("wanted", total * share)
        .where(F.col("upto") >= F.col("wanted"))
        .groupBy("node", "shards", "wanted")
        .agg(F.min(F.struct(by, (F.col("upto") - F.col("bytes")).alias("before"), "bytes")).alias("at"))
    )


def _split(rows: DataFrame, dims: list[str], widths: list[float]) -> DataFrame:
    """One row per node of over one shard: how to divide it."""
    inner = rows.where("shards > 1")
    spans = inner.groupBy("node").agg(*[F.min(d).alias(f"{d}_low") for d in dims], *[F.max(d).alias(f"{d}_high") for d in dims])
    widest = F.greatest(*[F.struct(((F.col(f"{d}_high") - F.col(f"{d}_low")) / w).alias("width"), F.lit(i).alias("dim")) for i, (d, w) in enumerate(zip(dims, widths))]) if len(dims) > 1 else None
    dim = widest["dim"] if widest is not None else F.lit(0)
    pick = lambda suffix, d: F.element_at(F.array(*[F.col(f"{x}{suffix}") for x in dims]), d + 1)
    plan = stored(
        spans.withColumn("dim", dim).select(F.col("node").alias("of"), "dim", pick("_low", F.col("dim")).alias("low"), pick("_high", F.col("dim")).alias("high")), "split-plan"
    )
    left_share = F.floor(F.col("shards") / 2) / F.col("shards")
    binned = inner.join(F.broadcast(plan), F.col("node") == F.col("of")).withColumn("bin", _bin(dims))
    cut = stored(_crossing(binned.groupBy("node", "shards", "bin").agg(F.sum("size").alias("bytes")), "bin", left_share), "cuts").select(
        F.col("node").alias("cut_node"), F.col("at.bin").alias("cut_bin"), (F.col("wanted") - F.col("at.before")).alias("missing"), F.col("at.bytes").alias("in_bin")
    )
    inside = binned.join(F.broadcast(cut), (F.col("node") == F.col("cut_node")) & (F.col("bin") == F.col("cut_bin")))
    draws = inside.groupBy("node", "shards", "missing", "in_bin", F.floor(F.col("draw") * _BINS).alias("slice")).agg(F.sum("size").alias("bytes"))
    upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("slice"))
    threshold = draws.withColumn("middle", upto - F.col("bytes") / 2).groupBy(F.col("node").alias("drawn")).agg(
        F.coalesce(F.max(F.when(F.col("middle") <= F.col("missing"), F.col("slice"))), F.lit(-1)).alias("slice")
    )
    return stored(
        plan.join(cut, F.col("of") == F.col("cut_node")).join(threshold, F.col("of") == F.col("drawn")).select("of", "dim", "low", "high", "cut_bin", "slice"), "splits"
    )


def _bin(dims: list[str]) -> Column:
    value = F.element_at(F.array(*dims), F.col("dim") + 1)
    return F.when(F.col("high") > F.col("low"), F.floor((value - F.col("low")) / (F.col("high") - F.col("low")) * (_BINS - 1))).otherwise(0)


def kd_shards(docs: DataFrame, metadata: tuple[str, ...] = ("source", "_size", "doc_id"), shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """The shard of each row of ``docs``, and its place there.

    Columns: doc_id, ``_size`` (UTF-8 bytes of the text, none for null, plus 8),
    ``_crc32`` of the text, ``_shard`` (from 0) and ``_slot`` (from 0 without gaps in
    each shard).  There are ``shards`` shards, or as many as bring each to about
    ``target_bytes``.  Splits travel by broadcast, one small row per shard.

    Null metadata comes first.  Equal rows may go to different shards only if
    their ids differ.  An empty table has no rows in any shard.
    """
    prepare(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        *dict.fromkeys(["doc_id", *(m for m in metadata if m != "_size")]), (F.octet_length(text) + 8).cast("long").alias("_size"), F.crc32(text).alias("_crc32"), F.xxhash64("doc_id", "text").alias("_draw")
    )
    kinds = dict(sized.dtypes)
    dims = [f"_dim{i}" for i in range(len(metadata))]
    rows = stored(sized, "sized-rows")
    for d, m in zip(dims, metadata):
        if kinds[m] == "string":
            ranks = _ranks(rows, m)
            rows = rows.join(ranks, F.col(m) == F.col("value"), "left").withColumn(d, F.coalesce("rank", F.lit(-1.0))).drop("value", "rank")
        else:
            rows = rows.withColumn(d, _coordinate(m))
    rows = stored(rows, "placed-in-space")
    whole = rows.agg(F.count("*").alias("n"), F.sum("_size").alias("bytes"), *[(F.max(d) - F.min(d)).alias(d) for d in dims]).first()
    count = shards or max(1, math.ceil((whole.bytes or 0) / target_bytes))

    rows = rows.withColumns({"node": F.lit(0), "shards": F.lit(count), "size": F.col("_size"), "draw": F.shiftrightunsigned("_draw", 11) / float(1 << 53)})
    for _ in range(math.ceil(math.log2(count)) if whole.n else 0):
        splits = _split(rows, dims, [whole[d] or 1.0 for d in dims])
        half = F.floor(F.col("shards") / 2).cast("int")
        bin_ = _bin(dims)
        left = (bin_ < F.col("cut_bin")) | ((bin_ == F.col("cut_bin")) & (F.floor(F.col("draw") * _BINS) <= F.col("slice")))
        rows = (
            rows.join(F.broadcast(splits), F.col("node") == F.col("of"), "left")
            .withColumn("left", F.when(F.col("of").isNull(), F.lit(None)).otherwise(left))
            .withColumns(
                {
                    "node": F.when(F.col("left").isNull() | F.col("left"), F.col("node")).otherwise(F.col("node") + half),
                    "shards": F.when(F.col("left").isNull(), F.col("shards")).when(F.col("left"), half).otherwise(F.col("shards") - half),
                }
            )
            .drop("of", "dim", "low", "high", "cut_bin", "slice", "left")
        )
    placed = stored(rows.select("doc_id", "_size", "_crc32", "draw", F.col("node").alias("_shard")), "placed-rows")
    return _numbered(placed, max(1, (whole.n or 0) // count // _ROWS_PER_RUN)).select("doc_id", "_size", "_crc32", "_shard", "_slot")


def _numbered(rows: DataFrame, runs: int) -> DataFrame:
    """Number each shard's rows; every shard is numbered in ``runs`` separate runs."""
    rows = rows.withColumn("_run", F.floor(F.col("draw") * runs))
    sizes = rows.groupBy(F.col("_shard").alias("in_shard"), F.col("_run").alias("in_run")).count()
    before = F.sum("count").over(Window.partitionBy("in_shard").orderBy("in_run")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("_shard", "_run").orderBy("draw", "doc_id"))
    return (
        rows.withColumn("_place", place)
        .join(sizes.withColumn("_before", before), (F.col("_shard") == F.col("in_shard")) & (F.col("_run") == F.col("in_run")))
        .withColumn("_slot", F.col("_before") + F.col("_place") - 1)
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return kd_shards(read_table(spark, base_dir, "documents"), shards=24).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_crc32").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("_shard").cast("int").alias("shard"),
        F.col("_slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
