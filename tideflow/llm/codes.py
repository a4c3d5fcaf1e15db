"""Compression of vectors to one byte for each of their parts.

Vectors become whole numbers and are cut into equal parts; every part position has
a codebook, refined in rounds of assigning parts to their nearest entries and
averaging.  Tasks add up the parts of each entry, so only these sums, a fixed number
of them, come to the driver.

The nearest entry is found by equal-average search.  Entries are sorted by the sum
of their components.  From the part's own sum the search goes outward on both sides.
As the squared gap between two sums, over the number of components, never exceeds
the squared distance, it ends where this strictly exceeds the best distance so far.
All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, stored

#: Components up to this size have sums and squared distances within 64 bits.
_SMALL = 1 << 24
#: Sums travel as this many digits of so many bits, which Spark can add up without overflow.
_DIGITS, _BITS = 5, 40


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, as 64-bit numbers or, if large, Python's own."""
    scaled = np.floor(np.asarray(vectors, dtype=np.longdouble) * scale)
    if np.abs(scaled).max(initial=0) < _SMALL:
        return scaled.astype(np.int64)
    return np.vectorize(int, otypes=[object])(scaled)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry, the lower index on ties."""
    width = parts.shape[1]
    entry_sums = codebook.sum(axis=1)
    order = np.argsort(entry_sums, kind="stable")
    entry_sums, entries = entry_sums[order], codebook[order]
    sums = parts.sum(axis=1)
    start = np.searchsorted(entry_sums, sums)
    first = np.minimum(start, len(order) - 1)
    best = ((parts - entries[first]) ** 2).sum(axis=1)
    index = order[first]
    for step in range(len(order)):
        going = False
        for side in (start + step, start - 1 - step):
            rows = np.flatnonzero((side >= 0) & (side < len(order)))
            rows = rows[(entry_sums[side[rows]] - sums[rows]) ** 2 <= best[rows] * width]
            if not len(rows):
                continue
            going = True
            at = side[rows]
            distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
            best[rows[closer]], index[rows[closer]] = distance[closer], order[at[closer]]
        if not going:
            break
    return index, best


def _matrix(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    return whole_numbers(np.asarray(batch.column("embedding").flatten()).reshape(batch.num_rows, -1), scale)


def _sums(codebooks: np.ndarray, scale: int):
    """For every entry the number of a task's parts nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = codebooks.shape
        counts = np.zeros((parts, size), dtype=np.int64)
        totals = np.zeros((parts, size, width), dtype=object)
        for batch in batches:
            vectors = _matrix(batch, scale).reshape(batch.num_rows, parts, width)
            for part in range(parts):
                index, _ = nearest(vectors[:, part], codebooks[part])
                added = np.zeros((size, width), dtype=vectors.dtype)
                np.add.at(added, index, vectors[:, part])
                counts[part] += np.bincount(index, minlength=size)
                totals[part] += added
        for part, entry in zip(*np.nonzero(counts)):
            digits = [[(int(x) >> (_BITS * d)) & ((1 << _BITS) - 1) if d < _DIGITS - 1 else int(x) >> (_BITS * d) for d in range(_DIGITS)] for x in totals[part, entry]]
            rows = [(int(part), int(entry), at, int(counts[part, entry]), *d) for at, d in enumerate(digits)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "entry", "at", "count", *[f"d{i}" for i in range(_DIGITS)]])

    return run


def _assign(codebooks: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = codebooks.shape
        for batch in batches:
            vectors = _matrix(batch, scale).reshape(batch.num_rows, parts, width)
            found = [nearest(vectors[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            errors = [int(e) for e in sum(f[1].astype(object) for f in found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array([e if e < 1 << 63 else None for e in errors], pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    return run


def usable(embedding: str = "embedding") -> Column:
    """Vectors with components, all of them finite numbers."""
    return (F.size(embedding) > 0) & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error and codebooks_sha256.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.  ``code`` has two
    hex digits for each part, ``error`` is the squared distance to the coded vector,
    ``label_error`` its sum over equal labels (nulls together); both are null beyond 64
    bits.  Codebooks start as the parts of the vectors with the ``entries`` smallest
    ids (at most 256); equal ids go by their components.

    Left out: vectors that are null or empty or hold a null or a number that is not
    finite, and vectors of another size than that of the smallest id.  Repeated rows
    count and return each on their own.  The size must be a multiple of ``parts``.
    """
    prepare(vectors.sparkSession)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").where(usable())
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("vec_id", F.size("embedding").alias("size")).first()
    size = first["size"] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components do not make {parts} equal parts")
    kept = kept.where(F.size("embedding") == size)
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    if not start:
        start = [([0.0] * size,)]
    codebooks = whole_numbers(np.array([r[0] for r in start]), scale).reshape(len(start), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _refined(kept, codebooks, scale)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    label = dict(vectors.dtypes)["label"]
    coded = stored(kept.mapInArrow(_assign(codebooks, scale), f"vec_id long, label {label}, code string, error long"), "vector-codes")
    totals = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def _refined(kept: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks with each used entry replaced by the mean of its parts, rounded down."""
    digits = [f"d{i}" for i in range(_DIGITS)]
    schema = "part long, entry long, at long, count long, " + ", ".join(f"{d} long" for d in digits)
    sums = kept.select("embedding").mapInArrow(_sums(codebooks, scale), schema).groupBy("part", "entry", "at").agg(*[F.sum(c).alias(c) for c in ("count", *digits)])
    new = codebooks.astype(object)
    for row in sums.collect():  # one for each component of the codebooks
        new[row.part, row.entry, row.at] = sum(row[d] << (_BITS * i) for i, d in enumerate(digits)) // row["count"]
    return new.astype(np.int64) if max(map(abs, new.reshape(-1))) < _SMALL else new


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the compression loses."""
    return compress(read_table(spark, base_dir, "embeddings"))
