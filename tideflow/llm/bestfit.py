"""Packing of documents, whole where they fit, into as few sequences as possible.

1. Every document is tokenized and cut into pieces of the sequence length; its first
   piece may be shorter.  Full pieces are sequences of their own.
2. Each task packs groups of short pieces: largest first, each where it fits best.
3. A local search then works on the sequences with room left.  It moves a piece, or
   exchanges one or two pieces of an emptier sequence for one of a fuller sequence,
   always so that the sum of squared fills rises, until sequences run empty.
4. Pieces of sequences that still have room meet those of other tasks and are packed
   again, as long as this shrinks their number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, stored, text_bytes
from tideflow.llm.tokens import byte_tokenizer, tokenizer_file

_CUT = "doc_id long, piece int, start long, length long, ids_crc32 long, number long, ids binary"


def _cut(definition, length: int, end_id: int, with_ids: bool):
    """Each document's pieces, the first one taking what is left over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        end = end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 36
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                ids += end
                start, stop, piece = 0, (len(ids) // 4 - 1) % length + 1, 0
                while start < len(ids) // 4:
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), number, part if with_ids else None))
                    start, stop, piece, number = stop, stop + length, piece + 1, number + 1
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _CUT.split(", ")])

    return run


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each piece, taking the largest first and each time the fullest bin with room."""
    bins = np.empty(len(sizes), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r tokens
    count = 0
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        fitting = rooms >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = length, count, count + 1
        bins[at] = chosen
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def improve(sizes: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Empty bins by exchanges that raise the sum of squared fills; full bins stay as they are.

    Ends when no bin can give anything away, or when no packing could be smaller.
    """
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // length)
    used = int((fill > 0).sum())
    loose = np.flatnonzero(fill[bins] < length)
    piece_size, piece_bin = sizes[loose], bins[loose]
    # Bin b also offers a piece of size 0: getting something for nothing is a move.
    partner_size = np.concatenate([piece_size, np.zeros(len(fill), np.int64)])
    partner_bin = np.concatenate([piece_bin, np.arange(len(fill))])
    changed = True
    while changed and used > fewest:
        changed = False
        for giver in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[giver] < length:
                own = np.flatnonzero(partner_bin[: len(loose)] == giver)
                left, right = np.triu_indices(len(own), 1)
                offers = np.concatenate([partner_size[own], partner_size[own[left]] + partner_size[own[right]]])
                order = np.argsort(offers, kind="stable")
                most = partner_size + length - fill[partner_bin]
                at = np.searchsorted(offers[order], most, side="right") - 1
                shift = np.where(at >= 0, offers[order][at], 0) - partner_size
                gain = shift * (fill[partner_bin] + shift - fill[giver])
                gain[(shift <= 0) | (partner_bin == giver) | (fill[partner_bin] == 0)] = 0
                best = int(gain.argmax())
                if gain[best] <= 0:
                    break
                offer = int(order[at[best]])
                given = [own[offer]] if offer < len(own) else [own[left[offer - len(own)]], own[right[offer - len(own)]]]
                taker = partner_bin[best]
                fill[taker] += shift[best]
                fill[giver] -= shift[best]
                partner_bin[given] = taker
                if best < len(loose):
                    partner_bin[best] = giver
                changed = True
                if fill[giver] == 0:
                    used -= 1
            if used <= fewest:
                break
    bins = bins.copy()
    bins[loose] = partner_bin[: len(loose)]
    return bins


def _fill(length: int, group: int):
    """Pack the pieces of a task, in groups of a bounded size."""

    def solve(pieces: pa.Table) -> pa.RecordBatch:
        sizes = pieces.column("length").to_numpy()
        bins = improve(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        lengths = np.diff(np.append(starts, len(order)))
        before = np.cumsum(sizes[order]) - sizes[order]
        total = np.add.reduceat(sizes[order], starts)
        numbers = pieces.column("number").to_numpy()[order]
        placed = pieces.take(order).combine_chunks().to_batches()[0]
        added = {
            "sequence_id": np.repeat(numbers[starts], lengths),  # a sequence is named after one of its pieces
            "offset": before - np.repeat(before[starts], lengths),
            "open": np.repeat(total < length, lengths),
        }
        return pa.RecordBatch.from_arrays([*placed.columns, *map(pa.array, added.values())], [*placed.schema.names, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group - count)
                held.append(part)
                count += part.num_rows
                batch = batch.slice(part.num_rows)
                if count == group:
                    yield solve(pa.Table.from_batches(held))
                    held, count = [], 0
        if count:
            yield solve(pa.Table.from_batches(held))

    return run


def pack_whole(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, group: int = 20_000, with_ids: bool = False) -> DataFrame:
    """Put all documents into few sequences of at most ``length`` tokens.

    Only documents longer than that are cut.  Returns a row for each piece: doc_id,
    piece (from 0), start (the document's tokens before it), length, ids_crc32 (of
    its ids as little-endian 32-bit numbers), sequence_id, offset in the sequence, and
    ``ids`` as packed 32-bit numbers if ``with_ids``.  ``end_id`` closes every document.

    ``tokenizer_path`` is the definition of a byte-level tokenizer.  A null or empty
    text is ``end_id`` alone.  Repeated rows are packed each on their own.  Sequence ids
    are unique, not consecutive.  A task packs about ``group`` pieces at a time.
    """
    spark = prepare(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:  # a few MB; the workers need no such file
        definition = spark.sparkContext.broadcast(file.read())
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(_cut(definition, length, end_id, with_ids), _CUT),
        "cut-documents",
    )
    result = pieces.where(F.col("length") == length).withColumns({"sequence_id": F.col("number"), "offset": F.lit(0).cast("long")})
    loose = pieces.where(F.col("length") < length)
    left = loose.count()
    while left:
        groups = -(-left // group)
        dealt = loose.repartition(groups, "number")
        placed = stored(dealt.mapInArrow(_fill(length, 2 * group), f"{_CUT}, sequence_id long, offset long, open boolean"), "filled-sequences")
        again = placed.where("open").select(pieces.columns)
        count = again.count()
        if groups == 1 or 2 * count > left:  # all had met, or another pass would change little
            result = result.unionByName(placed.drop("open"))
            break
        result = result.unionByName(placed.where("not open").drop("open"))
        loose, left = again, count
    return result.drop("number", *([] if with_ids else ["ids"]))


def documents_in_few_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 1,024 tokens."""
    return pack_whole(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
