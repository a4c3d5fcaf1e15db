"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

1. Each text gets a 64-bit fingerprint: a bit is set if it is set in over half
   of the hashes of the text's word shingles.
2. Equal fingerprints become one node.  Two fingerprints at most
   ``max_bits`` apart agree in full on some ``4 - max_bits`` of four 16-bit
   blocks, so nodes are dealt by every such choice of blocks, and each deal
   leaves small groups.
3. The rest of the fingerprints in a group is a binary trie.  It is joined with
   itself: pairs of trie nodes go down together, each step that takes different
   branches adds a differing bit, and a pair is dropped once it has too many.
4. Linked nodes form components.  A group reports one link for each linked
   fingerprint, to the smallest document it reaches there, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.components import components
from tideflow.llm.frames import id_key, prepare, read_table, stored, text_bytes

BLOCKS = 4
_HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number; 0 without words."""
    words = text.lower().split()  # both treat ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, _HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-shingle] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _HASH_SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "print": pa.array(prints.view(np.int64))})

    return run


def trie_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``values`` whose numbers differ in at most ``budget`` bits.

    Each range [start, end) of ``values`` is sorted, holds distinct ``bits``-bit
    numbers and is a trie of its own: a node is a run of numbers with a common
    prefix.  All pairs of nodes of one depth are taken one step down at a time.
    """
    a0, a1, b0, b1 = starts, ends, starts, ends
    errors = np.zeros(len(starts), dtype=np.int8)
    for bit in range(bits - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node paired with itself takes the mixed step once
        steps = [
            (a0, a_mid, b0, b_mid, errors, None),
            (a_mid, a1, b_mid, b1, errors, None),
            (a0, a_mid, b_mid, b1, errors + 1, None),
            (a_mid, a1, b0, b_mid, errors + 1, other),
        ]
        kept = []
        for x0, x1, y0, y1, e, only in steps:
            keep = (x1 > x0) & (y1 > y0) & (e <= budget) & ((x0 != y0) | (x1 - x0 > 1))
            if only is not None:
                keep &= only
            kept.append([c[keep] for c in (x0, x1, y0, y1, e)])
        a0, a1, b0, b1, errors = (np.concatenate(c) for c in zip(*kept))
    return a0, b0


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest label that links (a, b) lead to."""
    labels = labels.copy()
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        if (labels == before).all():
            break
    return labels


def _links(budget: int):
    """Links inside each group of one deal; a group may span several batches."""
    low_mask = np.uint64((1 << 16 * budget) - 1)

    def solve(deal: np.ndarray, value: np.ndarray, rep: np.ndarray) -> pa.RecordBatch:
        group = value >> np.uint64(16 * budget)
        edges = np.flatnonzero((np.diff(group) != 0) | (np.diff(deal) != 0)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(value)]))
        many = ends - starts > 1
        a, b = trie_pairs(value & low_mask, starts[many], ends[many], 16 * budget, budget)
        roots = smallest_reachable(len(rep), a, b, rep)
        moved = roots != rep
        return pa.RecordBatch.from_pydict({"a": pa.array(rep[moved]), "b": pa.array(roots[moved])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([batch.column(c).to_numpy() for c in ("deal", "value", "rep")])
            deal, value, rep = (np.concatenate(c) for c in zip(*held))
            group = value.view(np.uint64) >> np.uint64(16 * budget)
            open_from = int(np.flatnonzero((group != group[-1]) | (deal != deal[-1]))[-1]) + 1 if (group[0], deal[0]) != (group[-1], deal[-1]) else 0
            if open_from > 0:
                yield solve(deal[:open_from], value[:open_from].view(np.uint64), rep[:open_from])
                held = [[c[open_from:] for c in (deal, value, rep)]]
        if held:
            deal, value, rep = (np.concatenate(c) for c in zip(*held))
            yield solve(deal, value.view(np.uint64), rep)

    return run


def _dealt(value: str, shared: tuple[int, ...]):
    """The fingerprint with its ``shared`` blocks moved to the front."""
    order = [*shared, *(i for i in range(BLOCKS) if i not in shared)]
    out = F.lit(0).cast("long")
    for place, block in enumerate(order):
        part = F.shiftrightunsigned(F.col(value), 16 * block).bitwiseAND(F.lit(0xFFFF).cast("long"))
        out = out.bitwiseOR(F.shiftleft(part, 16 * (BLOCKS - 1 - place)))
    return out


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, ``print`` (64 bits as a signed long) and component_id,
    the smallest doc_id it is linked to through fingerprints at most ``max_bits`` (1 to 3) apart.

    Null, empty and blank texts share fingerprint 0 and are linked like others.
    Rows sharing a doc_id may be linked through it.  A null doc_id can be linked,
    but names a component only if no document in it has an id.
    """
    if not 1 <= max_bits < BLOCKS:
        raise ValueError("max_bits must be 1, 2 or 3")
    prepare(docs.sparkSession)
    prints = stored(
        docs.select(F.col("doc_id").cast("long").alias("id"), text_bytes().alias("text")).mapInArrow(_fingerprints(shingle), "id long, print long"),
        "fingerprints",
    )
    # Documents without an id count as the largest, so that any real id names the group.
    last = F.lit(2**63 - 1).cast("long")
    nodes = stored(prints.groupBy("print").agg(F.min(F.coalesce("id", last)).alias("rep")), "fingerprint-nodes")
    deals = [
        F.struct(F.lit(n).cast("int").alias("deal"), _dealt("print", shared).alias("value"))
        for n, shared in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits))
    ]
    dealt = nodes.select("rep", F.inline(F.array(*deals)))
    links = (
        dealt.withColumn("group", F.shiftrightunsigned("value", 16 * max_bits))
        .repartition("deal", "group")
        .sortWithinPartitions("deal", "group", F.col("value").bitwiseXOR(F.lit(-(2**63))))
        .select("deal", "value", "rep")
        .mapInArrow(_links(max_bits), "a long, b long")
    )
    found = components(links)
    named = nodes.join(found, F.col("rep") == F.col("node"), "left").select(
        F.col("print").alias("node_print"), F.coalesce("component", "rep").alias("component")
    )
    return prints.join(named, F.col("print") == F.col("node_print")).select(
        F.col("id").alias("doc_id"), "print", F.when(F.col("component") != last, F.col("component")).alias("component_id")
    )


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates.

    Of rows sharing that doc_id all stay; documents without an id stay too.
    """
    found = near_duplicates(docs, shingle, max_bits)
    extra = found.where("doc_id != component_id").select(id_key().alias("_copy_id")).distinct()
    return docs.join(extra, id_key() == F.col("_copy_id"), "left_anti")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicates."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
