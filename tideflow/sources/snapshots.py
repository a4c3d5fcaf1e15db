"""Batch-keyed snapshots for jobs that keep their own state.

Spark replays a micro-batch with the same input after a failure.  A job
that keeps state outside Spark's state store therefore stores every
piece of state and output under the id of the batch that produced it:

* ``state/<name>/b<batch>-<phase>-<uuid>``: state after that batch;
* ``out/<name>/b<batch>-<phase>-<uuid>``: rows emitted by that batch.

A folder counts only once a row naming it has been appended to the
``commits`` table, after the folder was fully written; a write that
failed half-way is never read.  A step may commit all its folders with
one append (``begin`` ... ``commit``), so its state and output appear
together.  A batch reads the newest committed state
from an earlier batch, so a replay computes the same result, and readers
take one committed folder per (batch, phase), so a replay that wrote
twice is not counted twice.  Phase 1 marks the end-of-input flush that
follows the last batch.  It counts only while no newer batch exists: later
batches start from the state before the flush, and readers skip its rows.
No folder is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS_SCHEMA = "kind string, name string, batch bigint, phase int, dir string"


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: list[tuple] | None = None
        self._known: list[tuple] | None = None

    def begin(self) -> None:
        """Collect the commits of the following writes until ``commit``, so
        that a step's state and output become visible together."""
        self._pending = []

    def commit(self) -> None:
        rows, self._pending = self._pending or [], None
        if rows:
            known = self._commits()
            commits = self.spark.createDataFrame(rows, _COMMITS_SCHEMA)
            commits.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
            known.extend(rows)

    def _commits(self) -> list[tuple]:
        """All commit rows; read once, then kept up to date by ``commit``
        (a job run is the only writer of its folder)."""
        if self._known is None:
            try:
                commits = self.spark.read.schema(_COMMITS_SCHEMA).parquet(f"{self.root}/commits")
                self._known = [tuple(r) for r in commits.collect()]
            except AnalysisException:
                self._known = []
        return self._known

    def _committed(self, kind: str, name: str) -> dict[tuple[int, int], str]:
        found: dict[tuple[int, int], str] = {}
        for k, n, batch, phase, folder in sorted(self._commits(), key=lambda r: r[4]):
            if k == kind and n == name:
                found.setdefault((batch, phase), folder)
        return found

    def _write(self, kind: str, name: str, batch: int, phase: int, df: DataFrame) -> None:
        folder = f"{self.root}/{kind}/{name}/b{batch:012d}-{phase}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if self._pending is not None:
            self._pending.append((kind, name, batch, phase, folder))
        else:
            self.begin()
            self._pending.append((kind, name, batch, phase, folder))
            self.commit()

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def state_before(self, name: str, batch: int, phase: int, schema: str) -> DataFrame:
        """The newest committed state of a batch before (batch, phase), never of a flush."""
        found = {k: v for k, v in self._committed("state", name).items() if k[1] == 0 and k < (batch, phase)}
        if not found:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(found[max(found)])

    def has_state(self, name: str, batch: int, phase: int) -> bool:
        return (batch, phase) in self._committed("state", name)

    def last_state_id(self, name: str) -> tuple[int, int] | None:
        found = self._committed("state", name)
        return max(found) if found else None

    def write_state(self, name: str, batch: int, phase: int, df: DataFrame) -> None:
        self._write("state", name, batch, phase, df)

    def emit(self, name: str, batch: int, phase: int, df: DataFrame) -> None:
        self._write("out", name, batch, phase, df)

    def has_output(self, name: str, batch: int, phase: int) -> bool:
        return (batch, phase) in self._committed("out", name)

    def output(self, name: str, schema: str) -> DataFrame:
        """All rows emitted under ``name``, one copy per (batch, phase); those of
        a flush only if no newer batch followed it."""
        found = self._committed("out", name)
        if not found:
            return self._empty(schema)
        last = max(batch for batch, _ in found)
        found = {k: v for k, v in found.items() if k[1] == 0 or k[0] == last}
        return self.spark.read.schema(schema).parquet(*[found[k] for k in sorted(found)])

    def stream(self, name: str, schema: str) -> DataFrame:
        """The rows emitted under ``name`` so far as a stream, one copy per batch."""
        folders = [folder.rsplit("/", 1)[1] for folder in self._committed("out", name).values()]
        rows = self.spark.readStream.schema(schema).parquet(f"{self.root}/out/{name}/*")
        return rows.where(F.element_at(F.split("_metadata.file_path", "/"), -2).isin(folders))
