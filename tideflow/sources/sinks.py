"""Sinks: delimited text folders, topic tables, catalog tables and keyed
(upsert) tables.

Every write goes to a location given by the caller; nothing here deletes
a path it did not create in the same call.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tideflow.operators.scan import Agg, running


def delimited_line(cols: list[Column], sep: str) -> Column:
    """Fields joined by ``sep`` as plain text (no quoting); NULL is empty."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a folder of text files."""
    lines.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_topic(messages: DataFrame, location: str, topic: str, options: dict | None = None) -> None:
    """Publish messages (``value`` and optional ``key``/``partition``) to a
    topic: to a broker when ``kafka.bootstrap.servers`` is given, else to a
    stored topic table at ``location`` in the broker's layout."""
    cols = messages.columns
    out = messages.select(
        (F.col("key") if "key" in cols else F.lit(None)).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(None)).cast("int").alias("partition"),
    )
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        out.write.format("kafka").options(**options).save()
    else:
        out.write.mode("append").parquet(location)


def stream_topic(messages: DataFrame, location: str | None, options: dict | None = None) -> DataStreamWriter:
    """A writer that appends a stream of messages (``key``, ``value``, ``topic``) to a
    broker when ``kafka.bootstrap.servers`` is given, else to a stored topic table."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        return messages.select("key", "value", "topic").writeStream.format("kafka").options(**options)
    return messages.writeStream.format("parquet").option("path", location)


def row_positions(df: DataFrame, order: str, out: str = "_pos") -> DataFrame:
    """Dense 0-based position of each row in ``order`` (unique), computed
    as a chunked running count rather than a single-partition window."""
    res = running(df, [], [order], [Agg(out, "count", F.lit(1))])
    return res.withColumn(out, F.col(out) - 1)


# ------------------------------------------------------------ keyed tables


def read_keyed(spark: SparkSession, path: str, key: list[str], order: list[str], schema: str) -> DataFrame:
    """The current content of a keyed table: per key, the row with the greatest ``order``."""
    try:
        merged = spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has been merged yet
        return spark.createDataFrame([], schema)
    return latest_rows(merged, key, order)


def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_r")).select("_r.*")


def merge_latest(
    spark: SparkSession, path: str, batch: DataFrame, key: list[str], order: list[str], schema: str
) -> DataFrame:
    """Upsert ``batch`` into the keyed table at ``path``: per key, the row
    with the greatest ``order`` wins, whether it is old or new.

    A merge writes only the batch's own latest rows and reads nothing; readers pick
    the winner of each key.  So merging the same batch again, also after a merge that
    failed half-way, changes nothing.
    """
    cols = [c.split()[0] for c in schema.split(", ")]
    latest_rows(batch.select(*cols), key, order).write.mode("append").parquet(path)
    return read_keyed(spark, path, key, order, schema)
