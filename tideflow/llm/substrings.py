"""Removal of word passages that already occurred earlier in the corpus.

A window is ``width`` consecutive words of one document.  A window is repeated
when the same words also start earlier: in a document with a smaller id, or
further up in the same document.  Every word covered by a repeated window goes.

1. Each task hashes all windows of its texts with a rolling hash and sends
   only their slots in a wide table, two bytes each.  Slots hit twice make up
   a filter of bounded size.
2. Windows that pass the filter are counted in Spark by their full hash and a second
   hash of their text; each pair of hashes keeps its first occurrence.
3. A document loses the words of all its filtered windows that are not such a
   first occurrence; neighbouring windows merge into one removed interval.

The filter only saves traffic: a window let through for nothing is its own
first occurrence and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import id_key, prepare, read_table, slices, text_bytes
from tideflow.llm.rolling import window_hashes, word_hashes

#: Slots of the counting table that one reducer holds at a time.
SHARD_BITS = 24


def _slots(bits: int, width: int):
    """Per shard, the slots of all windows: sorted, as two-byte distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def flush() -> pa.RecordBatch:
            slots = np.sort(np.concatenate(kept))
            shards = slots >> np.uint64(SHARD_BITS)
            cuts = np.flatnonzero(np.diff(shards)) + 1
            names, blobs = [], []
            for part in np.split(slots, cuts):
                low = (part & np.uint64((1 << SHARD_BITS) - 1)).astype(np.int64)
                steps = np.diff(low, prepend=0)
                # A distance over two bytes becomes steps over slots that nothing hit;
                # they count as hit once, which lets a few more windows through.
                over = steps // 65535
                wide = np.repeat(np.where(over > 0, 65535, 0), over)
                if len(wide):
                    at = np.repeat(np.arange(len(steps)), over)
                    steps = np.insert(steps % 65535, at, wide)
                names.append(int(part[0] >> np.uint64(SHARD_BITS)))
                blobs.append(steps.astype(np.uint16).tobytes())
            return pa.RecordBatch.from_pydict({"shard": pa.array(names, pa.int32()), "slots": pa.array(blobs, pa.binary())})

        for batch in slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text").to_pylist())
            hashes, _, _ = window_hashes(words, bounds, width)
            kept.append(hashes >> np.uint64(64 - bits))
            size += len(hashes)
            if size > 1 << 22:
                yield flush()
                kept, size = [], 0
        if size:
            yield flush()

    return run


def _twice(filter_bits: int, bits: int):
    """Per shard, the part of the filter with every slot that was hit twice."""
    span = 1 << SHARD_BITS
    fold = bits - filter_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, once, twice = None, None, None

        def part() -> pa.RecordBatch:
            marks = np.packbits(twice.reshape(-1, 1 << fold).any(axis=1), bitorder="little")
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "marks": pa.array([marks.tobytes()], pa.binary())})

        for batch in batches:
            for name, blob in zip(batch.column("shard").to_pylist(), batch.column("slots").to_pylist()):
                if name != shard:
                    if shard is not None:
                        yield part()
                    shard, once, twice = name, np.zeros(span, dtype=bool), np.zeros(span, dtype=bool)
                slots = np.cumsum(np.frombuffer(blob, dtype=np.uint16), dtype=np.int64)
                twice[slots[once[slots]]] = True
                twice[slots[1:][slots[1:] == slots[:-1]]] = True
                once[slots] = True
        if shard is not None:
            yield part()

    return run


def _passes(marks: np.ndarray, filter_bits: int, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - filter_bits)
    return (marks[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _text_checks(texts: list[bytes], text: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """32 bits from the words of each window themselves, unrelated to their rolling hash.

    Windows come text by text; ``start`` is their first word."""
    found: list[int] = []
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    for row in np.unique(text).tolist():
        own = start[cuts[row] : cuts[row + 1]]
        pieces = texts[row].split()
        plain = b" ".join(pieces)
        places = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        found += [xxhash.xxh3_64_intdigest(plain[a:b]) & 0xFFFFFFFF for a, b in zip(places[own].tolist(), (places[own + width] - 1).tolist())]
    return np.array(found, dtype=np.uint32).view(np.int32)


def _suspects(filter_data, filter_bits: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(filter_data.value, dtype=np.uint8)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            words, bounds = word_hashes(texts)
            hashes, text, start = window_hashes(words, bounds, width)
            hit = _passes(marks, filter_bits, hashes)
            check = _text_checks(texts, text[hit], start[hit], width)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict(
                {"hash": hashes[hit].view(np.int64), "check": check, "id": ids[text[hit]].astype(np.int64), "start": start[hit].astype(np.int32)}
            )

    return run


def _cut(filter_data, filter_bits: int, width: int):
    """The words left of each text, and how many there were and went."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(filter_data.value, dtype=np.uint8)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            words, bounds = word_hashes(texts)
            hashes, text, start = window_hashes(words, bounds, width)
            repeated = _passes(marks, filter_bits, hashes)
            place = np.cumsum(np.maximum(np.diff(bounds) - width + 1, 0)) - np.maximum(np.diff(bounds) - width + 1, 0)
            for row, first in enumerate(batch.column("firsts")):
                if first.is_valid:
                    repeated[place[row] + np.asarray(first.values, dtype=np.int64)] = False
            # +1 where a removed window begins, -1 behind its end: inside is above 0
            begin = bounds[:-1][text[repeated]] + start[repeated]
            depth = np.cumsum(np.bincount(begin, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(begin + width, minlength=len(words) + 1)[: len(words) + 1])
            gone = depth[:-1] > 0
            lost = np.add.reduceat(np.append(gone, 0), bounds[:-1]) * (np.diff(bounds) > 0) if len(texts) else np.zeros(0)
            kept, spans = [], []
            for row, whole in enumerate(texts):
                pieces = whole.split()
                edges = []
                if lost[row]:
                    inside = gone[bounds[row] : bounds[row + 1]]
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))).tolist()
                    pieces = [w for w, out in zip(pieces, inside.tolist()) if not out]
                kept.append(b" ".join(pieces).decode("utf-8", "replace"))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            columns = [c for c in batch.schema.names if c not in ("text", "firsts")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in columns),
                    pa.array(kept, pa.string()),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(lost.astype(np.int64), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                [*columns, "kept_text", "n_words", "n_removed", "removed"],
            )

    return run


def remove_repeats(docs: DataFrame, width: int = 20, max_filter_bits: int = 28) -> DataFrame:
    """Drop every word covered by a ``width``-word window that occurred earlier.

    Returns doc_id, kept_text (kept words joined by one blank), n_words,
    n_removed and removed: the intervals [start, end) of removed words.
    ``max_filter_bits`` bounds the broadcast filter (28: 32 MB); a fuller filter
    costs traffic, never results.

    Null and empty texts have no words.  Rows sharing a doc_id count as one
    document, so passages repeated only between them stay.  A null doc_id
    comes before all others.  Windows are compared by 96 bits of two
    unrelated hashes.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(id_key().alias("id"), text_bytes().alias("text"))
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    # About 32 slots for each word, one word in six bytes; the filter has an eighth of them.
    bits = min(max(SHARD_BITS, int(size * 32 // 6).bit_length()), SHARD_BITS + 12)
    filter_bits = max(bits - SHARD_BITS + 3, min(max_filter_bits, bits - 3))
    shards = 1 << (bits - SHARD_BITS)
    parts = (
        texts.select("text")
        .mapInArrow(_slots(bits, width), "shard int, slots binary")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_twice(filter_bits, bits), "shard int, marks binary")
    )
    marks = np.zeros((shards, (1 << filter_bits) // 8 // shards), dtype=np.uint8)
    for row in parts.collect():
        marks[row.shard] = np.frombuffer(row.marks, dtype=np.uint8)
    filter_data = spark.sparkContext.broadcast(marks.tobytes())

    firsts = (
        texts.mapInArrow(_suspects(filter_data, filter_bits, width), "hash long, check int, id long, start int")
        .groupBy("hash", "check")
        .agg(F.min(F.struct("id", "start")).alias("first"))
        .groupBy(F.col("first.id").alias("first_id"))
        .agg(F.collect_list("first.start").alias("firsts"))
    )
    return (
        docs.select("doc_id", id_key().alias("id"), text_bytes().alias("text"))
        .join(firsts, F.col("id") == F.col("first_id"), "left")
        .select("doc_id", "text", "firsts")
        .mapInArrow(
            _cut(filter_data, filter_bits, width),
            "doc_id long, kept_text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>",
        )
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words repeated 20-word passages cost it and what is left."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
