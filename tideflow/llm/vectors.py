"""Near-duplicate vectors by p-stable hashing with exact cosine checks.

1. Vectors are scaled to length 1 and projected on random Gaussian directions.
   Each of several tables takes some of the projections, cut into steps of
   ``step``; near vectors share all steps of at least one table.
2. Vectors meet in buckets: same label, same table, same steps.  A bucket over
   ``block`` vectors is cut into blocks and every pair of blocks is a task of
   its own, so no bucket has to fit in one task.
3. Inside a bucket cosines are exact.  A pair counts in the first table that
   brings it together, so each vector's links are counted once.
4. Buckets report counts and one link per vector, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.components import components
from tideflow.llm.frames import prepare, read_table, stored
from tideflow.llm.simhash import smallest_reachable

TABLES, STEPS = 24, 8


def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and offsets for vectors of ``size`` numbers, the same everywhere."""
    draw = np.random.default_rng(size)
    return draw.standard_normal((size, TABLES * STEPS)), draw.random(TABLES * STEPS)


def bucket_keys(units: np.ndarray, step: float) -> np.ndarray:
    """For each vector of length 1 its bucket in every table, as 64-bit numbers."""
    directions, offsets = _directions(units.shape[1])
    cells = np.floor(units @ directions / step + offsets).astype(np.int64).view(np.uint64).reshape(len(units), TABLES, STEPS)
    keys = np.zeros((len(units), TABLES), dtype=np.uint64)
    for i in range(STEPS):
        keys = (keys ^ cells[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1, in double precision."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(step: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("embedding").offsets))
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(_units(same.column("embedding")), step)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*same.columns, lists], [*same.schema.names, "keys"])

    return run


def _blocks_linked(step: float, cosine: float):
    """Links inside one bucket, or between two of its blocks."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        table, own, first, second = (rows.column(c).to_numpy() for c in ("table", "own", "first", "second"))
        ids = rows.column("vec_id").to_numpy()
        units = _units(rows.column("embedding").combine_chunks())
        left = np.flatnonzero(own == first)
        right = np.flatnonzero(own == second)
        keys = bucket_keys(units, step)[:, : table[0]]
        counts, a, b = np.zeros(len(ids), dtype=np.int64), [], []
        for start in range(0, len(left), 512):
            part = left[start : start + 512]
            x, y = np.nonzero(units[part] @ units[right].T >= cosine)
            x, y = part[x], right[y]
            if first[0] == second[0]:
                x, y = x[x < y], y[x < y]
            for at in range(0, len(x), 1 << 18):
                p, q = x[at : at + (1 << 18)], y[at : at + (1 << 18)]
                new = ~(keys[p] == keys[q]).any(axis=1)
                counts += np.bincount(p[new], minlength=len(ids)) + np.bincount(q[new], minlength=len(ids))
                a.append(p)
                b.append(q)
        a, b = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (a, b))
        roots = smallest_reachable(len(ids), a, b, ids)
        linked = (counts > 0) | (roots != ids)
        return pa.RecordBatch.from_pydict({"vec_id": pa.array(ids[linked]), "links": pa.array(counts[linked]), "root": pa.array(roots[linked])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(rows: pa.Table, last: bool) -> Iterator[pa.Table]:
            names = np.stack([rows.column(c).to_numpy() for c in ("bucket", "first", "second")])
            cuts = [0, *(np.flatnonzero((np.diff(names, axis=1) != 0).any(axis=0)) + 1).tolist(), rows.num_rows]
            for start, end in zip(cuts[: len(cuts) - 1 - (not last)], cuts[1:]):
                if end - start > 1:
                    yield rows.slice(start, end - start)
            held[:] = [] if last else rows.slice(cuts[-2]).to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield from map(solve, groups(pa.Table.from_batches(held), False))
        if held:
            yield from map(solve, groups(pa.Table.from_batches(held), True))

    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, step: float = 2.0, block: int = 4096) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.  Vectors link
    if their labels are equal and their cosine is at least ``cosine``.  At 0.93
    a pair is missed with odds under 1 in 1,000, closer pairs far less often.

    Without links, and a component of their own: vectors that are null or empty,
    all zero, or hold a null or a number that is not finite, and all with a null
    label or vec_id.  Vectors of different sizes never link.  Rows sharing a vec_id
    share their links.
    """
    prepare(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    # Vectors travel as they came: float numbers stay half the size.
    narrow = dict(vectors.dtypes)["embedding"] == "array<float>"
    usable = usable.withColumn("embedding", F.col("embedding").cast("array<float>" if narrow else "array<double>"))
    kind = "float" if narrow else "double"
    label = dict(vectors.dtypes)["label"]
    hashed = usable.mapInArrow(_hashed(step), f"vec_id long, embedding array<{kind}>, label {label}, keys array<long>")
    dealt = stored(hashed, "vector-keys").select(
        "vec_id", "embedding", "label", F.size("embedding").alias("size"), F.posexplode("keys").alias("table", "key")
    ).withColumn("bucket", F.xxhash64("label", "size", "table", "key"))
    sizes = dealt.groupBy("bucket").count().where("count > 1").select(
        F.col("bucket").alias("full_bucket"), F.ceil(F.col("count") / block).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pairs = (
        dealt.join(sizes, F.col("bucket") == F.col("full_bucket"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
        .select("bucket", "table", "own", "first", "second", "vec_id", "embedding")
    )
    found = stored(
        pairs.repartition("bucket", "first", "second")
        .sortWithinPartitions("bucket", "first", "second")
        .mapInArrow(_blocks_linked(step, cosine), "vec_id long, links long, root long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("vec_id").alias("counted")).agg(F.sum("links").alias("links"))
    members = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        vectors.select("vec_id")
        .join(counts, F.col("vec_id") == F.col("counted"), "left")
        .join(members, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has, and which one stands for its group."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.93)
