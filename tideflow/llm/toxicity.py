"""Toxicity scores from a weighted lexicon.

The lexicon holds beginnings of words.  Its weights are learned from labelled
documents: how much more often a beginning occurs in toxic texts than in others.
Only beginnings whose excess chance cannot explain are taken.

Texts are folded first: letters of other scripts that look Latin, and digits and
signs that stand for letters, become those letters.  An Aho-Corasick automaton
then finds all terms in one pass.  Terms inside an exception phrase do not
count.  The sum of weights, the text's length and the weight per word go into a
logistic model, fitted on the same labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import held_out, prepare, read_table, slices, stored, text_bytes
from tideflow.llm.rolling import window_hashes, word_hashes

#: Cyrillic, Greek and other letters that look like the Latin letters below them.
LOOK_ALIKES = ("аеорсхуіјѕԁһոαοερτυνικ", "aeopcxyijsdhnaoeptuvik")
#: Digits and signs that stand for the letters below them.
STAND_INS = ("0134578@$", "oieastbas")

#: Phrases in which a term is harmless.
EXCEPTIONS = ("clown fish", "idiot proof", "trash can", "trash bin", "pond scum", "stupid simple")

PREFIX_LENGTHS = range(4, 11)

_FOLD = {ord(a): b for pair in (LOOK_ALIKES, STAND_INS) for a, b in zip(*pair)}
_FOLD |= {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
_FOLD |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # characters without width
_OTHERS = re.compile(r"[\W\d_]+")


def fold(text: str) -> str:
    """Lower-case words with look-alikes resolved, each between single blanks."""
    return f" {_OTHERS.sub(' ', text.lower().translate(_FOLD)).strip()} "


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words, and the smallest hash of its three-word runs: texts
    that share it are mostly versions of one text."""
    for batch in slices(batches, "text"):
        texts = [fold(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
        hashes, owner, _ = window_hashes(*word_hashes([t.encode() for t in texts]), 3)
        smallest = np.full(len(texts), 2**64 - 1, dtype=np.uint64)
        np.minimum.at(smallest, owner, hashes)
        yield pa.RecordBatch.from_pydict(
            {
                "toxic": batch.column("toxic"),
                "version": pa.array(smallest.view(np.int64)),
                "words": pa.array([sorted(set(t.split())) for t in texts], pa.list_(pa.string())),
            }
        )


def learn_terms(labelled: DataFrame, min_excess: float = 20.0, max_terms: int = 20_000) -> dict[str, float]:
    """Weights of word beginnings, from ``labelled`` with text and toxic (1 or 0).

    A beginning is taken if the odds that its share in toxic texts is chance are
    below exp(-``min_excess``), roughly, and the ``max_terms`` surest of them are kept.
    """
    words = (
        labelled.select(F.col("toxic").cast("int").alias("toxic"), text_bytes().alias("text"))
        .mapInArrow(_words, "toxic int, version long, words array<string>")
        .dropDuplicates(["toxic", "version"])
        .select("toxic", F.explode("words").alias("word"))
    )
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    words = stored(words.groupBy("word").agg(toxic, clean), "labelled-words")
    totals = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}
    expected = totals.toxic / (totals.toxic + totals.clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Log-likelihood of the counts at their own share of toxic texts, over that at the common share.
    excess = F.col("toxic") * F.log(share / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (totals.clean / totals.toxic))
    starts = F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in PREFIX_LENGTHS])
    terms = (
        words.select(F.explode(F.array_compact(starts)).alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((share > expected) & (excess > min_excess))
        .select("term", weight.alias("weight"), excess.alias("excess"))
        .where("weight > 1")
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
    )
    return {row.term: row.weight for row in terms.collect()}


def automaton(terms: dict[str, float], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(f" {term}", (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase}", (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def measures(text: str, terms: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Logarithms of the text's summed weight and of its words, and the weight per word."""
    folded = fold(text)
    words = max(1, folded.count(" ") - 1)
    weights: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in terms.iter(folded) if len(terms) else ():
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    total = sum(w for start, w in weights.items() if not any(a <= start <= b for a, b in harmless))
    return float(np.log1p(total)), float(np.log(words)), float(np.log1p(total / (words + 10) * 100))


def _measured(docs: DataFrame, terms, exceptions: Sequence[str]) -> DataFrame:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = automaton(terms.value, exceptions)
        for batch in batches:
            yield pd.Series([measures(t.decode("utf-8", "replace"), search) for t in batch])

    return docs.withColumn("_measures", F.pandas_udf(run, "array<double>")(text_bytes()))


def _fit(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + ridge * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(docs: DataFrame, corpus: DataFrame, labels: DataFrame, sample: int = 20_000, exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """``docs`` with ``_toxicity``, from 0 to 1, learned from the texts of ``corpus``.

    ``labels`` has doc_id and toxic.  The model is fitted on at most ``sample``
    labelled documents, a fixed random choice; all documents are scored whole.
    Null texts are scored as empty ones.  Without labels of both kinds all scores
    are 0.
    """
    spark = prepare(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample)
    )
    texts = stored(corpus.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("toxic", "text"), "labelled-texts")
    terms = spark.sparkContext.broadcast(learn_terms(texts))
    score = F.lit(0.0)
    known = _measured(texts, terms, exceptions).select("toxic", "_measures").toPandas()  # three numbers for each sampled document
    if terms.value and known["toxic"].nunique() == 2:
        weights = _fit(np.array(known["_measures"].tolist()), known["toxic"].to_numpy(dtype=float)).tolist()
        linear = sum((F.col("_measures")[i] * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        score = 1 / (1 + F.exp(-linear))

    return _measured(docs, terms, exceptions).withColumn("_toxicity", score).drop("_measures")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_toxicity(docs, docs, training_labels(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_toxicity").alias("score"), (F.col("_toxicity") >= 0.7).cast("int").alias("predicted"))


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", "toxic")
