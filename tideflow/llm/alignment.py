"""Alignment of the tokens that two tokenizers make of the same text.

1. Both tokenizers end a token before every single blank between two words, so each
   word is aligned by itself, once for all its occurrences in a worker process.
2. Inside a word the shared cuts, byte offsets where tokens of both end, are found by
   divide and conquer: take one near the middle, then go on in both halves.  What
   has no cut inside is a group.
3. Documents are dealt to blocks of a bounded number of links (overlapping pairs of
   tokens).  Every block lists its different id pairs, with the number of its
   documents that hold each; these lists add up to corpus-wide counts.
4. Each block gets back the counts of its own pairs, and sums them for its documents.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.llm.frames import prepare, read_table, slices, stored, text_bytes
from tideflow.llm.tokens import ByteLevelIds, Remembered, byte_vocabulary, split_words, tokenizer_file

_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "cells array<int>, repeats array<int>, pairs array<long>, docs array<int>"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _cut_near_middle(a: list[int], b: list[int], i: int, k: int, j: int, m: int, low: int) -> tuple[int, int] | None:
    """Where tokens i to k of a and j to m of b share an end before their last, nearest to the middle."""
    middle = (low + a[k - 1]) // 2
    right = bisect_left(a, middle, i, k - 1)
    left = right - 1
    while left >= i or right < k - 1:
        if right >= k - 1 or (left >= i and middle - a[left] <= a[right] - middle):
            at, left = left, left - 1
        else:
            at, right = right, right + 1
        other = bisect_left(b, a[at], j, m - 1)
        if other < m - 1 and b[other] == a[at]:
            return at + 1, other + 1
    return None


def groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two token sequences into the smallest groups that cover the same bytes.

    ``a`` and ``b`` are the tokens' rising end offsets, the last ones equal.  A group is
    (first, end) in a and (first, end) in b.
    """
    if len(a) == 1 or len(b) == 1:
        return [(0, len(a), 0, len(b))]
    found, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        i, k, j, m = waiting.pop()
        cut = _cut_near_middle(a, b, i, k, j, m, a[i - 1] if i else 0) if k - i > 1 and m - j > 1 else None
        if cut:
            waiting += [(cut[0], k, cut[1], m), (i, cut[0], j, cut[1])]
        else:
            found.append((i, k, j, m))
    return found


def overlaps(a: list[int], b: list[int], group: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """The pairs of tokens in a group that have bytes in common."""
    i, k, j, m = group
    if k - i == 1 or m - j == 1:
        return [(x, y) for x in range(i, k) for y in range(j, m)]
    found = []
    while i < k and j < m:
        found.append((i, j))
        end_a, end_b = a[i], b[j]
        i += end_a <= end_b
        j += end_b <= end_a
    return found


class Aligner:
    """Aligns texts by words; remembers the words."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._ids = ByteLevelIds(definition, special_as_text=True)
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._bytes_a = byte_vocabulary(definition)
        names = [(i, self._pieces.id_to_piece(i)) for i in range(self._pieces.get_piece_size())]
        self._bytes_b = [bytes([int(n[3:5], 16)]) if self._pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        self._words = Remembered(self._align)

    def _align(self, words: list[str]) -> Iterator[tuple[str, bytes, bytes]]:
        """For each word behind a blank: its groups in writing, its links, and how many tokens and groups."""
        spaced = [" " + w for w in words]
        for text, ids_a, ids_b in zip(spaced, self._ids(spaced), self._pieces.encode(words, num_threads=1)):
            tokens_a, tokens_b = [self._bytes_a[i] for i in ids_a], [self._bytes_b[i] for i in ids_b]
            if not b"".join(tokens_a) == b"".join(tokens_b) == text.encode():
                yield "", b"", _counts(0, 0, 0, 1)
                continue
            a, b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
            found = groups(a, b)
            names_a, names_b = [*map(str, ids_a)], [*map(str, ids_b)]
            written = ";".join([",".join(names_a[i:k]) + "|" + ",".join(names_b[j:m]) for i, k, j, m in found])
            links = [ids_a[x] << 32 | ids_b[y] for g in found for x, y in overlaps(a, b, g)]
            yield written, struct.pack(f"<{len(links)}q", *links), _counts(len(a), len(b), len(found), 0)

    def align(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """For each text: token and group counts, hash of the written groups, and links."""
        split = [split_words(t.decode("utf-8", "replace")) if t else [] for t in texts]
        known = self._words.values(split)
        for words in split:
            if words:
                written, links, counts = zip(*map(known.__getitem__, words))
                counts = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 4).sum(axis=0)
                if not counts[3]:
                    yield counts, hashlib.sha256(";".join(written).encode()).hexdigest(), np.frombuffer(b"".join(links), np.int64)
                    continue
            yield np.zeros(4, np.int64), "", np.zeros(0, np.int64)


def _counts(*numbers: int) -> bytes:
    return struct.pack("<4q", *numbers)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for a worker process, shared by all its tasks."""
    return Aligner(definition, model)


def _blocks(definition, model, most_links: int):
    """A row for each document, with its different links as positions in the block's
    pair list, and one row for that list."""

    def block(number: int, docs: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(links) for *_, links in docs])
        pairs, place = np.unique(np.concatenate([links for *_, links in docs]), return_inverse=True)
        cells, repeats = np.unique(np.repeat(np.arange(len(docs)), sizes) * max(len(pairs), 1) + place, return_counts=True)
        doc, cells = np.divmod(cells, max(len(pairs), 1))
        starts = np.append(np.searchsorted(doc, np.arange(len(docs))), [len(cells), len(cells)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(v.astype(np.int32))) for v in (cells, repeats)]
        one = lambda values: pa.array([None] * len(docs) + [values], pa.list_(pa.from_numpy_dtype(values.dtype)))
        columns = [
            pa.array([number] * (len(docs) + 1)),
            *[pa.array([*values, None], kind) for values, kind in zip(zip(*[(d, *c[:3].tolist(), h) for d, c, h, _ in docs]), [pa.int64()] * 4 + [pa.string()])],
            *lists,
            one(pairs),
            one(np.bincount(cells, minlength=len(pairs)).astype(np.int32)),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        number = TaskContext.get().partitionId() << 32
        held, links = [], 0
        for batch in slices(batches, "text"):
            for doc_id, aligned in zip(batch.column("doc_id").to_pylist(), aligner.align(batch.column("text").to_pylist())):
                held.append((doc_id, *aligned))
                links += len(aligned[2])
            if links >= most_links:
                yield block(number, held)
                number, held, links = number + 1, [], 0
        if held:
            yield block(number, held)

    return run


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up, for the documents of one block, the counts of the pairs they link."""
    count, best = np.zeros((2, counts.num_rows), np.int64)
    place = counts.column("place").to_numpy()
    count[place] = counts.column("count").to_numpy()
    best[place] = counts.column("best").to_numpy()
    docs = docs.combine_chunks()
    cells = docs.column("cells").combine_chunks()
    ends = np.append(0, np.cumsum(np.diff(cells.offsets.to_numpy())))
    place = cells.flatten().to_numpy()
    repeats = docs.column("repeats").combine_chunks().flatten().to_numpy().astype(np.int64)
    total = lambda values: np.diff(np.append(0, np.cumsum(values))[ends])
    sums = {"n_links": total(repeats), "n_best": total(repeats * best[place]), "count_sum": total(repeats * count[place])}
    names = [c.split()[0] for c in _RESULT.split(", ")]
    return pa.table({n: pa.array(sums[n]) if n in sums else docs.column(n) for n in names})


def align_tokens(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, block_links: int = 1 << 20) -> DataFrame:
    """How the tokens of two tokenizers match, in one row per document.

    A is a byte-level tokenizer that gets a blank before the text, B a piece tokenizer
    that adds it itself.  A link is a pair of an A and a B token with bytes in common.
    Columns: doc_id, the numbers of tokens (n_a, n_b), groups (n_groups) and links
    (n_links), groups_sha256 (of all groups in writing, as ``a1,a2|b1;a3|b2``), count_sum
    (for each link, in how many documents of the corpus its two ids are linked) and
    n_best (links whose ids are linked in more documents than, or as many as, the A id
    and any other B id).

    Null and empty texts, and those that one of the tokenizers changes, have no tokens:
    zeros and an empty hash.  Repeated rows count each on their own.
    """
    spark = prepare(docs.sparkSession)
    with open(byte_tokenizer_path, encoding="utf-8") as file:  # under 2 MB, as is the model
        definition = spark.sparkContext.broadcast(file.read())
    with open(piece_model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    aligned = stored(texts.mapInArrow(_blocks(definition, model, block_links), _ALIGNED), "aligned-documents")
    listed = aligned.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "pair"))
    listed = listed.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.docs").alias("docs"))
    counts = listed.groupBy(F.col("pair").alias("counted")).agg(F.sum("docs").alias("count"))
    same_a = Window.partitionBy(F.shiftright("counted", 32))  # at most one row for each B id
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(same_a)).cast("int"))
    counted = listed.join(counts, F.col("pair") == F.col("counted")).select(F.col("block").alias("of_block"), "place", "count", "best")
    rows = aligned.where("pairs IS NULL").drop("pairs", "docs")
    return rows.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(_summed, _RESULT)


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, as a byte-level and a piece tokenizer cut them."""
    return align_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
