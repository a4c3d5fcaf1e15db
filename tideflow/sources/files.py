"""File sources: text files (one record per line) and delimited files
read as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideflow.session import configure


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as rows of one column ``line``."""
    configure(spark)
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_text(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files added to ``folder``, as a stream."""
    configure(spark)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ",", line_sep: str | None = None, strict: bool = True
) -> DataFrame:
    """A delimited file as a typed table with a declared schema.

    ``strict`` fails the read on a malformed record; otherwise malformed
    fields become NULL.
    """
    configure(spark)
    reader = spark.read.schema(schema).option("sep", sep).option("header", "false")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def register_delimited_table(spark: SparkSession, name: str, path: str, columns: str, sep: str = ",") -> DataFrame:
    """Declare a delimited file as a named table in SQL (``CREATE TABLE ...
    USING csv``) and return it."""
    configure(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS (path '{path}', sep '{sep}', header 'false')")
    return spark.table(name)
