"""Packing of tokenized documents into fixed-length training sequences.

Bounded-space online packing: every task keeps a fixed number of open windows.
A document goes whole into the window where it fits best.  When it fits none
and all windows are open, its head fills up the fullest one, which is emitted,
and the rest goes on.  At the end of a task the open windows are poured
together, which leaves one that is not full; those of all tasks are merged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, stored, text_bytes
from tideflow.llm.tokens import tokenizer_file, word_tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, open boolean, ids binary"


@dataclass
class Window:
    sequence: int
    used: int = 0
    pieces: list = field(default_factory=list)


class Packer:
    """Packs documents one after the other; ``full`` holds the pieces of finished windows."""

    def __init__(self, length: int, windows: int, first_sequence: int = 0):
        self.length, self.windows, self.next = length, windows, first_sequence
        self.open: list[Window] = []
        self.full: list[tuple] = []

    def _put(self, window: Window, doc: tuple, start: int, ids: bytes) -> None:
        n = len(ids) // 4
        window.pieces.append((doc, start, ids, window.used))
        window.used += n
        if window.used == self.length:
            self.open.remove(window)
            self._emit(window, False)

    def _emit(self, window: Window, is_open: bool) -> None:
        for (doc_id, doc_tokens), start, ids, offset in window.pieces:
            self.full.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, window.sequence, offset, is_open, ids))

    def add(self, doc_id, ids: bytes) -> None:
        self._place((doc_id, len(ids) // 4), 0, ids, self.windows)

    def _place(self, doc: tuple, start: int, ids: bytes, windows: int) -> None:
        while ids:
            n = len(ids) // 4
            room = [self.length - w.used for w in self.open]
            best = min((r for r in room if r >= n), default=None)
            if best is None and len(self.open) < windows:
                self.open.append(Window(self.next))
                self.next += 1
                window, best = self.open[-1], self.length
            else:
                best = min(room) if best is None else best
                window = self.open[room.index(best)]
            head = ids[: 4 * best]
            self._put(window, doc, start, head)
            start, ids = start + len(head) // 4, ids[len(head) :]

    def finish(self) -> None:
        """Pour the emptiest windows into the others until one at most is not full."""
        while len(self.open) > 1:
            source = min(self.open, key=lambda w: w.used)
            self.open.remove(source)
            for doc, start, ids, _ in source.pieces:
                self._place(doc, start, ids, max(1, len(self.open)))
        for window in self.open:
            self._emit(window, True)
        self.open = []


def _pack(definition, length: int, end_id: int, windows: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(length, windows, TaskContext.get().partitionId() << 32)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.full)) or [()] * 9
            packer.full = []
            kinds = [pa.int64()] * 7 + [pa.bool_(), pa.binary()]
            if not with_ids:
                columns[8] = [None] * len(columns[0])
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                packer.add(doc_id, ids + end)
            yield rows()
        packer.finish()
        yield rows()

    return run


def _merge(length: int):
    """Put the unfinished windows of many tasks together, largest first, each where it fits best."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bins: list[list[int]] = []
        out = []
        for sequence, used in rows.sort_values(["used", "sequence_id"], ascending=[False, True])[["sequence_id", "used"]].itertuples(index=False):
            fits = [b for b in bins if length - b[1] >= used]
            target = max(fits, key=lambda b: b[1]) if fits else [sequence, 0]
            if not fits:
                bins.append(target)
            out.append((sequence, target[0], target[1]))
            target[1] += used
        return pd.DataFrame(out, columns=["old_sequence", "new_sequence", "shift"])

    return run


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, windows: int = 16, with_ids: bool = False) -> DataFrame:
    """Cut and place all documents in sequences of at most ``length`` tokens.

    Returns a row for each piece: doc_id, start (the document's tokens before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens (with ``end_id``, which closes every document), sequence_id, offset in
    the sequence, and ``ids`` as packed 32-bit numbers if ``with_ids``.

    A null or empty text is ``end_id`` alone.  Repeated rows are packed each on
    their own.  Sequence ids are unique, not consecutive.
    """
    spark = prepare(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:  # a few MB; the workers need no such file
        definition = spark.sparkContext.broadcast(file.read())
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
            _pack(definition, length, end_id, windows, with_ids), PIECES
        ),
        "pieces",
    )
    unfinished = pieces.where("open").groupBy("sequence_id").agg(F.sum("length").alias("used"))
    merged = (  # one window from each task; those of a thousand tasks are merged together
        unfinished.groupBy(F.shiftright("sequence_id", 42).alias("tasks")).applyInPandas(_merge(length), "old_sequence long, new_sequence long, shift long")
    )
    moved = (
        pieces.where("open")
        .join(merged, F.col("sequence_id") == F.col("old_sequence"))
        .withColumns({"sequence_id": F.col("new_sequence"), "offset": F.col("offset") + F.col("shift")})
    )
    return pieces.where("not open").unionByName(moved.select(pieces.columns)).drop("open", *([] if with_ids else ["ids"]))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences."""
    return pack(read_table(spark, base_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return tokenizer_file("word_bpe_49k.json")
