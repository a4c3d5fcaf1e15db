"""Raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, with
the columns of ``docs``; the last one returns the packed pieces.  ``base_dir`` holds
the tables, of which only the first stage reads one, the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, stored
from tideflow.llm.lines import drop_shared_lines
from tideflow.llm.mixing import mix
from tideflow.llm.packing import default_tokenizer, pack
from tideflow.llm.simhash import keep_one_each
from tideflow.llm.toxicity import score_toxicity, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    scored = score_toxicity(docs, docs, training_labels(spark, base_dir))
    return scored.where("_toxicity < 0.7").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    cut = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_one_each(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next reads it."""
    docs = read_table(prepare(spark), base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, base_dir), f"stage-{number}")
    return docs
