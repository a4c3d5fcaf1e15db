"""Removal of lines that many documents share.

A line's key is the line without blanks at both ends and with A-Z in lower
case.  Keys long enough and found in enough documents lose all their lines
except those of the document with the largest id.

1. Every line is hashed once (128 bits); the hashes are kept in a stored table.
2. Two Bloom filters mark the keys seen once and the keys seen again.  Hashes
   are dealt to filter parts by their leading bits, so each part is built whole
   by one task and the second filter is their concatenation.
3. Only lines that the second filter suspects are shuffled, for the exact
   number of documents and the choice of the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import BLANKS, id_key, prepare, read_table, stored, text_bytes

_STRIP = BLANKS.encode()
_PROBES = 4


def _key(line: bytes) -> bytes:
    return line.strip(_STRIP).lower()  # lower() of bytes changes A-Z alone


def _line_digests(min_chars: int):
    """Each document's distinct long lines as 16-byte digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                keys = {k for k in map(_key, text.split(b"\n")) if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars}
                found.append([xxhash.xxh3_128_digest(k) for k in keys])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "keys": pa.array(found, pa.list_(pa.binary()))})

    return run


def _part(hashes: np.ndarray, part_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - part_bits)).astype(np.int64)


def _packed_by_part(part_bits: int):
    """The leading half of every digest, packed by filter part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").flatten().to_pylist()), dtype=np.uint64)[::2]
            if len(keys):
                keys = np.sort(keys)
                groups = np.split(keys, np.flatnonzero(np.diff(_part(keys, part_bits))) + 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([int(_part(g[:1], part_bits)[0]) for g in groups], pa.int32()),
                        "hashes": pa.array([g.tobytes() for g in groups], pa.binary()),
                    }
                )

    return run


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of a filter part that stand for each hash, one row for each probe."""
    step = (hashes >> np.uint64(7)) | np.uint64(1)
    return np.stack([((hashes + np.uint64(i) * step) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits) for i in range(_PROBES)])


def _seen_again(bits: int):
    """The second filter's part: keys that were in the first one already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, again = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "marks": pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())})

        for batch in batches:
            for name, blob in zip(batch.column("part").to_pylist(), batch.column("hashes").to_pylist()):
                if name != part:
                    if part is not None:
                        yield done()
                    part, once, again = name, np.zeros(1 << bits, dtype=bool), np.zeros(1 << bits, dtype=bool)
                hashes = np.frombuffer(blob, dtype=np.uint64)
                unique, times = np.unique(hashes, return_counts=True)
                places = _places(unique, bits)
                again[places[:, (times > 1) | once[places].all(axis=0)]] = True
                once[places] = True
        if part is not None:
            yield done()

    return run


def _suspected(filter_data, part_bits: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(filter_data.value, dtype=np.uint8).reshape(1 << part_bits, -1)
        for batch in batches:
            lists = batch.column("keys")
            counts = np.diff(np.asarray(lists.offsets))
            keys = lists.flatten()
            if len(keys):
                hashes = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint64)[::2]
                part = _part(hashes, part_bits)
                places = _places(hashes, bits).astype(np.int64)
                hit = np.logical_and.reduce([(marks[part, p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1 for p in places])
                ids = np.repeat(batch.column("id").to_numpy(), counts)
                yield pa.RecordBatch.from_pydict({"key": keys.filter(pa.array(hit)), "id": pa.array(ids[hit], pa.int64())})

    return run


def _without(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, keys in zip(text, dropped):
        lines = (whole or b"").split(b"\n")
        gone = set(keys) if keys is not None else ()
        kept = [x for x in lines if not gone or xxhash.xxh3_128_digest(_key(x)) not in gone]
        rows.append((None if whole is None else b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 27) -> DataFrame:
    """Drop long lines found in ``min_docs`` documents or more, but for one document's.

    Returns ``docs`` with its text cut and two more columns, ``_n_lines`` (before
    dropping) and ``_n_dropped``.  Other columns pass through.  Each filter
    takes at most 2 ** ``filter_bits`` bits (27: 16 MB); a fuller one suspects
    more lines, and the exact count clears them.

    A null text stays null and counts as one empty line.  The document that
    keeps a line keeps each of its copies.  Rows sharing a doc_id count as one
    document; a null doc_id comes before all others.
    """
    spark = prepare(docs.sparkSession)
    digests = stored(
        docs.select(id_key().alias("id"), text_bytes().alias("text")).mapInArrow(_line_digests(min_chars), "id long, keys array<binary>"),
        "line-digests",
    )
    n_keys = digests.select(F.sum(F.size("keys"))).first()[0] or 0
    total_bits = min(filter_bits, max(16, int(n_keys * 16).bit_length()))
    part_bits = max(0, min(8, total_bits - 18))
    bits = total_bits - part_bits
    parts = (
        digests.select("keys")
        .mapInArrow(_packed_by_part(part_bits), "part int, hashes binary")
        .repartition(1 << part_bits, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_seen_again(bits), "part int, marks binary")
    )
    marks = np.zeros((1 << part_bits, (1 << bits) // 8), dtype=np.uint8)
    for row in parts.collect():
        marks[row.part] = np.frombuffer(row.marks, dtype=np.uint8)
    filter_data = spark.sparkContext.broadcast(marks.tobytes())

    suspects = digests.mapInArrow(_suspected(filter_data, part_bits, bits), "key binary, id long").distinct()
    shared = (
        suspects.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select(F.col("key").alias("shared_key"), "keeper")
    )
    dropped = (
        suspects.join(shared, (F.col("key") == F.col("shared_key")) & (F.col("id") != F.col("keeper")))
        .groupBy(F.col("id").alias("_dropped_id"))
        .agg(F.collect_list("key").alias("_dropped_keys"))
    )
    without = F.pandas_udf(_without, "struct<text: string, n_lines: long, n_dropped: long>")
    cut = without(F.col("text").cast("binary"), F.col("_dropped_keys"))
    return (
        docs.withColumn("_line_id", id_key())
        .join(dropped, F.col("_line_id") == F.col("_dropped_id"), "left")
        .withColumn("_cut", cut)
        .withColumns({"text": F.col("_cut.text"), "_n_lines": F.col("_cut.n_lines"), "_n_dropped": F.col("_cut.n_dropped")})
        .drop("_line_id", "_dropped_id", "_dropped_keys", "_cut")
    )


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its lines, how many of them many documents share, and the text left."""
    cut = drop_shared_lines(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
