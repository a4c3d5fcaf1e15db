"""Word counts over lines of text, cut at single spaces as Java's
``String.split(" ")`` does (see ``tideflow.functions.text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.text import java_split
from tideflow.operators.scan import Agg, running
from tideflow.sources.tables import read_table


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per kept piece: the line's columns plus ``pos`` (1-based) and ``word``."""
    return lines.select("*", F.posexplode(java_split(F.col(line), " ")).alias("_p", "word")).withColumn(
        "pos", (F.col("_p") + 1).cast("int")
    ).drop("_p")


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return words(lines.select(line), line).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def text_file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Count each word over the lines of text files at ``path``."""
    from tideflow.sources.files import read_text

    return count_words(read_text(spark, path))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count each word over all lines of the text table."""
    return count_words(read_table(spark, base_dir, "word_lines"))


def running_word_count(lines: DataFrame) -> DataFrame:
    """Per occurrence, in (line_no, pos) order, the word's count so far.

    A chunked scan over line numbers, so a very frequent word is counted
    in parallel rather than in one task."""
    occ = words(lines.select("line_no", "line")).select("line_no", "pos", "word")
    return running(occ, ["word"], ["line_no", "pos"], [Agg("cnt", "count", F.lit(1))]).select(
        "line_no", "pos", "word", "cnt"
    )


def streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word at each occurrence, over lines in line order."""
    return running_word_count(read_table(spark, base_dir, "word_lines"))


_PIECES_SQL = """
WITH p AS (
  SELECT line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM word_lines),
o AS (SELECT line_no, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS pos FROM p)
"""
BATCH_WORD_COUNT_SQL = _PIECES_SQL + "SELECT word, count(*) AS cnt FROM o GROUP BY word"
STREAMING_WORD_COUNT_SQL = _PIECES_SQL + """
SELECT line_no, pos::INTEGER AS pos, word, count(*) OVER (PARTITION BY word ORDER BY line_no, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM o
"""
