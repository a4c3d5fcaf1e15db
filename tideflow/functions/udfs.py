"""User-defined functions registered by name.

* ``register_name_length``: one value in, one out (SQL function, runs in
  the JVM and is inlined by the optimizer).
* ``register_split_pieces``: one value in, many rows out (SQL table
  function, usable with ``LATERAL``).
* ``register_mean``: many rows in, one value out.  Accumulation uses
  Spark's partial aggregation (sum and count per key and map task); the
  registered pandas aggregate merges those accumulators and returns the
  mean, so no group ever holds more than ``SALTS`` rows.
* ``register_top2``: many rows in, many out, a Python table function over
  a partitioned table argument; fed by a map-side top-k so its partitions
  stay small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

SALTS = 64


def name_length_inline(name: Column) -> Column:
    """Number of Unicode code points, for use inline without registration."""
    return F.char_length(name)


def register_name_length(spark: SparkSession, name: str = "name_length") -> str:
    """Number of Unicode code points of a string."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


def register_split_pieces(spark: SparkSession, name: str = "split_pieces", sep: str = "_") -> str:
    """Table function ``name(s)`` returning ``(pos int, word string)``: the
    pieces of ``s`` cut at ``sep`` with Java ``split`` semantics (trailing
    empty pieces dropped)."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
        RETURNS TABLE (pos INT, word STRING)
        RETURN SELECT p + 1 AS pos, w AS word FROM (
          SELECT posexplode(
            CASE WHEN s = '' THEN array('')
                 WHEN regexp_replace(s, '{sep}+\\\\z', '') = '' THEN CAST(array() AS array<string>)
                 ELSE split(regexp_replace(s, '{sep}+\\\\z', ''), '{sep}', -1) END) AS (p, w))
        """
    )
    return name


@pandas_udf(T.DoubleType())
def _merge_mean(sums: pd.Series, counts: pd.Series) -> float:
    n = counts.sum()
    return float(sums.sum()) / float(n) if n else None


def register_mean(spark: SparkSession, name: str = "mean_of") -> str:
    """Register the accumulator-merging mean under ``name``:
    ``name(sum, count)`` over partial (sum, count) rows."""
    spark.udf.register(name, _merge_mean)
    return name


def mean_by(df: DataFrame, key: list[str], value: str, out: str, fn: str = "mean_of") -> DataFrame:
    """Per key, the mean of non-null ``value`` as a double (NULL when none),
    through the registered aggregate ``fn``."""
    # one accumulator per key and map task (at most SALTS per key); the task
    # id is fixed for a task, so a re-run task rebuilds the same ones
    partial = df.groupBy(*key, F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("_salt")).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_cnt")
    )
    return partial.groupBy(*key).agg(F.call_function(fn, F.col("_sum"), F.col("_cnt")).alias(out))


@udtf(
    returnType=T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("rank", T.StringType()), T.StructField("vc", T.IntegerType())]
    )
)
class TopTwo:
    """Table aggregate over rows (key, vc): the two highest values of a
    partition, labelled ``first`` and ``second``; a tie at the top fills
    both."""

    def __init__(self):
        self.key = None
        self.top: list[int] = []

    def eval(self, row):
        self.key = row["key"]
        v = row["vc"]
        if v is not None:
            self.top = sorted(self.top + [v], reverse=True)[:2]

    def terminate(self):
        for label, v in zip(("first", "second"), self.top):
            yield self.key, label, v


def register_top2(spark: SparkSession, name: str = "top_two") -> str:
    spark.udtf.register(name, TopTwo)
    return name


def top2_by(df: DataFrame, key: str, value: str, fn: str = "top_two") -> DataFrame:
    """Per key, its two highest non-null ``value``s labelled first/second, via
    the registered table function over a table partitioned by key.

    The input is first cut to each key's two best rows with a ranked
    window; Spark limits each map partition before the shuffle, so the
    function sees at most two rows per key.
    """
    spark = df.sparkSession
    best = df.where(F.col(value).isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy(key).orderBy(F.col(value).desc()))
    ).where(F.col("_r") <= 2).select(F.col(key).cast("string").alias("key"), F.col(value).alias("vc"))
    return spark.sql(
        f"SELECT key AS {key}, rank, vc AS {value} FROM {fn}(TABLE({{t}}) PARTITION BY key)",
        t=best,
    )


def call(name: str, *cols: Column) -> Column:
    """Call a registered function by its name."""
    return F.call_function(name, *cols)
