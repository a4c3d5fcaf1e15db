"""Quality scores from document statistics, with a kernel classifier.

Each text becomes a few statistics: lengths, shares of character kinds, and how
often words and lines repeat.  Random Fourier features turn them into inputs on
which a linear model acts like one with a Gaussian kernel.  Its ridge weights
solve the normal equations, which every partition sums up for its own rows and
Spark adds together, so all labelled rows count.  Isotonic regression on the
summed histogram of scores makes them probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import held_out, id_key, prepare, read_table, stored, text_bytes

FEATURES = 128
SCORE_BINS = 1000


def statistics(text: bytes) -> list[float]:
    """Numbers between 0 and about 10 that describe a text's form."""
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    total = max(1, len(text))
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n = max(1, len(words))
    letters = kinds[97:123].sum() + kinds[65:91].sum()
    counts = Counter(words)
    pure = sum(1 for w in counts if w.isalpha())
    return [
        np.log1p(len(text)) / 2,
        np.log1p(len(words)) / 2,
        np.log1p(len(text) / n),
        np.log1p(max(map(len, words), default=0)),
        kinds[65:91].sum() / max(1, letters) * 3,
        kinds[48:58].sum() / total * 10,
        kinds[128:].sum() / total * 3,
        (kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / total * 10,
        kinds[124] / total * 20,
        (kinds[33] + kinds[35] + kinds[36] + kinds[37] + kinds[38] + kinds[42]) / total * 10,
        (kinds[44] + kinds[46]) / total * 20,
        len(counts) / n * 3,
        max(counts.values(), default=0) / n * 5,
        sum(map(eq, words, words[1:])) / n * 5,
        pure / max(1, len(counts)) * 3,
        (1 - len(set(lines)) / max(1, len(lines))) * 3,
        np.log1p(n / max(1, len(lines))) / 2,
    ]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[float(x) for x in statistics(t)] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "stats": pa.array(rows, pa.list_(pa.float64()))})


def fourier_features(stats: np.ndarray, width: float) -> np.ndarray:
    """Random Fourier features for a Gaussian kernel of ``width``, and a constant."""
    draw = np.random.default_rng(stats.shape[1])
    waves = draw.standard_normal((stats.shape[1], FEATURES - 1)) / width
    return np.column_stack([np.cos(stats @ waves + draw.random(FEATURES - 1) * 2 * np.pi), np.ones(len(stats))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _equations(width: float):
    """This partition's part of the normal equations, a row per feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            if batch.num_rows:
                inputs = fourier_features(_matrix(batch.column("stats")), width)
                total += inputs.T @ np.column_stack([inputs, np.asarray(batch.column("label"))])
        if total.any():
            yield pa.RecordBatch.from_pydict({"feature": pa.array(range(FEATURES), pa.int32()), "sums": pa.array(total.tolist())})

    return run


def isotonic(wins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising shares closest to ``wins / counts``; gaps take the share before them."""
    blocks: list[list[float]] = []
    for won, n in zip(wins, counts):
        blocks.append([won, n, 1])
        while len(blocks) > 1 and blocks[-1][0] * blocks[-2][1] <= blocks[-2][0] * blocks[-1][1]:
            won, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + won, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.concatenate([np.full(size, won / n if n else 0.0) for won, n, size in blocks])


def _scores(weights: np.ndarray, width: float, shares: np.ndarray | None):
    """Raw scores as bins, or calibrated ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = fourier_features(_matrix(batch.column("stats")), width) @ weights
                bins = np.clip((raw * SCORE_BINS).astype(np.int64), 0, SCORE_BINS - 1)
                score = bins.astype(float) if shares is None else shares[bins]
                rest = [c for c in batch.schema.names if c != "stats"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(score)], [*rest, "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, ridge: float = 0.01, width: float = 12.0) -> DataFrame:
    """doc_id and score, from 0 to 1, for each row of ``docs``.

    ``labels`` has doc_id and label (1 for good); rows without a label do not
    count.  Texts with equal statistics, such as copies, count once.  Without any
    labels all scores are 0.5.  Null texts are scored as empty ones.
    """
    prepare(docs.sparkSession)
    described = stored(docs.select("doc_id", text_bytes().alias("text")).mapInArrow(_described, "doc_id long, stats array<double>"), "statistics")
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("labelled"), "label")
    training = stored(
        described.join(known, F.col("doc_id") == F.col("labelled")).groupBy("stats").agg(F.avg("label").alias("label")), "training-rows"
    )
    sums = (
        training.mapInArrow(_equations(width), "feature int, sums array<double>")
        .select("feature", F.posexplode("sums").alias("other", "value"))
        .groupBy("feature", "other")
        .agg(F.sum("value").alias("value"))
        .toPandas()  # FEATURES by FEATURES + 1 numbers
    )
    if sums.empty:
        return described.select("doc_id", F.lit(0.5).alias("score"))
    equations = np.zeros((FEATURES, FEATURES + 1))
    equations[sums.feature, sums.other] = sums.value
    rows = equations[-1, -2]  # the constant's square, summed up
    weights = np.linalg.solve(equations[:, :-1] + ridge * rows * np.eye(FEATURES) / FEATURES, equations[:, -1])
    bins = training.mapInArrow(_scores(weights, width, None), "label double, score double").groupBy("score").agg(F.sum("label").alias("won"), F.count("*").alias("n")).toPandas()
    won, n = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    won[bins.score.astype(int)], n[bins.score.astype(int)] = bins.won, bins.n
    return described.mapInArrow(_scores(weights, width, isotonic(won, n)), "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
