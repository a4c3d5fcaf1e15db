"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.frames import stored


def _pairs(df: DataFrame) -> DataFrame:
    """Each link once, the larger node first."""
    return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low"))
    return _pairs(links.join(smallest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b")))


def _to_root(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = links.join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _pairs(moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for each
    linked node that is not itself the smallest of its component.

    ``links`` has long columns ``a`` and ``b``.  Each round writes its links to the
    shared folder; the rounds end when the links no longer change.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
    links = stored(_pairs(links), "links")
    before = None
    now = state(links)
    while now != before:
        links = stored(_to_root(_to_smallest(links)), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
