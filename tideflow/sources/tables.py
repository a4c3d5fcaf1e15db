"""Declared schemas of the event tables and a loader that applies them.

Schemas are fixed when a job is built and never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideflow.session import configure

SCHEMAS = {
    # Water-level readings: arrival position, sensor name, event time (ms), level.
    "sensor_readings": "seq bigint, id string, ts bigint, vc int",
    # When each reading came in, in epoch ms, under the reading's seq.
    "sensor_arrivals": "seq bigint, arrived_at bigint",
    # Broker records in the broker's own layout.
    "sensor_messages": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
    "word_lines": "line_no bigint, line string",
    # Shop click log; ts in epoch seconds.
    "user_behavior": (
        "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"
    ),
    # App-store marketing actions; ts in epoch ms.
    "app_marketing": "seq bigint, user_id bigint, behavior string, channel string, ts bigint",
    # Order lifecycle; event_time in epoch seconds.
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint",
    # Payment receipts; event_time in epoch seconds.
    "receipts": "tx_id string, pay_channel string, event_time bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
    # Control stream; ts in epoch ms.
    "switch_commands": "seq bigint, ts bigint, value string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    configure(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, with its declared schema.

    The table may be a folder of parts or a single file, in any store.  Spark streams
    a single file only if a pattern leads to it, so the path is given as one.
    """
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
