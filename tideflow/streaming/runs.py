"""Running streaming queries over the input available now."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideflow.session import run_dir

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, large_state_session: SparkSession | None) -> StreamingQuery:
    """Start a query, with its state in RocksDB if a session is given."""
    spark = large_state_session
    if spark is None:
        return writer.start()
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def run_until(writer: DataStreamWriter, checkpoint: str, spark: SparkSession, done: Callable[[], bool]) -> None:
    """Run a query with wall-clock timers until a batch finds no input and ``done`` holds."""
    q = _start(writer.option("checkpointLocation", checkpoint).trigger(processingTime="1 second"), spark)
    try:
        seen = None
        while not q.awaitTermination(1):
            last = q.lastProgress
            if last and last.batchId != seen and last.numInputRows == 0:
                seen = last.batchId
                if done():
                    break
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def run_available(
    writer: DataStreamWriter,
    checkpoint: str,
    large_state_session: SparkSession | None = None,
) -> None:
    """Run a streaming query over all input available now, then stop.

    With ``large_state_session`` the query keeps its state in RocksDB (on
    local disk, not the executor heap), for state that grows with the
    data.  The provider is fixed when the query first starts and recorded
    in its checkpoint.
    """
    q = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), large_state_session)
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def job_root(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)
