"""Command-line entry point: run one named job and write its result.

    python -m tideflow.cli JOB --input DIR --output DIR [--work DIR] [--all-outputs DIR]
    python -m tideflow.cli ingest --format json|csv --topic-location DIR --table DIR \
        --quarantine DIR --progress DIR [--kafka-servers HOSTS --kafka-topic NAME]
    python -m tideflow.cli copy --sensor NAME --target-topic NAME --progress DIR \
        (--topic-location DIR --target-location DIR | --kafka-servers HOSTS) [--kafka-topic NAME]

``--input`` holds the event tables (``<name>.parquet``), or text files
for ``text_file_word_count``; the result is written as Parquet to
``--output``.  Jobs with several outputs (main and side outputs such as
passed-through readings and alarms, or counts and dropped rows) write
each of them to ``--all-outputs``/``output<i>`` when given.  Streaming jobs keep
their checkpoints, state and sink tables under ``--work`` (default: a new
folder under ``spark.checkpoint.dir``); running them again with the same
``--work`` resumes where they stopped.  ``ingest`` validates a sensor
topic into a table by day plus a quarantine table, exactly once.  ``copy`` copies
one sensor's CSV messages to another topic.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tideflow.plans import clicks, monitoring, orders, patterns, sensors, text, topics, windows
from tideflow.session import configure
from tideflow.streaming import jobs as stream_jobs
from tideflow.streaming import orders as order_streams
from tideflow.streaming import sensors as sensor_streams

MODULES = [sensors, monitoring, windows, patterns, clicks, orders, text, topics, stream_jobs, sensor_streams]
STREAMING = {
    "table_group_sum",
    "stream_channel_behavior_count",
    "stream_unique_visitors",
    "sensor_csv_ingest",
    "sensor_json_ingest",
    "sensor_filter_copy",
    "dedup_redelivered_readings",
    "streaming_word_count",
    "stream_rising_alarm",
    "stream_topic_hourly_levels",
}
ORDER_STREAMING = {"stream_reconcile_orders"}
SENSOR_STREAMING = {
    "stream_sensor_monitor",
    "stream_late_corrected_counts",
    "stream_sensor_window_counts",
    "stream_sliding_counts",
    "stream_session_counts",
    "stream_high_level_alerts",
    "stream_broadcast_switch",
    "proctime_timer",
}


def find_job(name: str):
    if name in STREAMING:
        return getattr(stream_jobs, name)
    if name in SENSOR_STREAMING:
        return getattr(sensor_streams, name)
    if name in ORDER_STREAMING:
        return getattr(order_streams, name)
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "base_dir"], ["spark", "path"]):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def find_outputs(name: str):
    for mod in MODULES:
        fn = getattr(mod, f"{name}_outputs", None)
        if callable(fn):
            return fn
    return None


def ingest(argv: list[str]) -> None:
    from tideflow.sources.topics import read_topic

    ap = argparse.ArgumentParser(prog="tideflow.cli ingest")
    ap.add_argument("--format", choices=["json", "csv"], required=True)
    ap.add_argument("--topic-location", default=None)
    ap.add_argument("--kafka-servers", default=None)
    ap.add_argument("--kafka-topic", default=None)
    ap.add_argument("--table", required=True)
    ap.add_argument("--quarantine", required=True)
    ap.add_argument("--progress", required=True)
    args = ap.parse_args(argv)
    spark = configure(SparkSession.builder.appName("tideflow-ingest").getOrCreate())
    topic = stream_jobs.JSON_TOPIC if args.format == "json" else stream_jobs.CSV_TOPIC
    options = {}
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.kafka_topic or topic}
    messages = read_topic(spark, args.topic_location, options, stream=True)
    stream_jobs.ingest_topic(messages, args.kafka_topic or topic, args.format, args.table, args.quarantine, args.progress)


def copy(argv: list[str]) -> None:
    from tideflow.sources.topics import read_topic

    ap = argparse.ArgumentParser(prog="tideflow.cli copy")
    for name in ("--sensor", "--target-topic", "--progress"):
        ap.add_argument(name, required=True)
    for name in ("--topic-location", "--target-location", "--kafka-servers"):
        ap.add_argument(name, default=None)
    ap.add_argument("--kafka-topic", default=stream_jobs.CSV_TOPIC)
    args = ap.parse_args(argv)
    if not args.kafka_servers and not (args.topic_location and args.target_location):
        ap.error("give --kafka-servers, or both --topic-location and --target-location")
    spark = configure(SparkSession.builder.appName("tideflow-copy").getOrCreate())
    broker = {"kafka.bootstrap.servers": args.kafka_servers} if args.kafka_servers else {}
    source = broker | {"subscribe": args.kafka_topic} if broker else {}
    messages = read_topic(spark, args.topic_location, source, stream=True)
    stream_jobs.copy_sensor(messages, args.kafka_topic, args.sensor, args.target_topic, args.progress, args.target_location, broker)


def main(argv: list[str] | None = None) -> None:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "ingest":
        ingest(argv[1:])
        return
    if argv and argv[0] == "copy":
        copy(argv[1:])
        return
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--all-outputs", default=None)
    ap.add_argument("--work", default=None)
    ap.add_argument("--files-per-batch", type=int, default=None)
    args = ap.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"tideflow-{args.job}").getOrCreate())
    fn = find_job(args.job)
    outputs = find_outputs(args.job)
    if args.all_outputs and (outputs is None or args.job in STREAMING | SENSOR_STREAMING | ORDER_STREAMING):
        raise SystemExit(f"job {args.job!r} has one output; drop --all-outputs")
    if args.job in STREAMING | SENSOR_STREAMING | ORDER_STREAMING:
        result = fn(spark, args.input, out_dir=args.work, files_per_batch=args.files_per_batch)
    elif outputs is not None and args.all_outputs:
        for i, part in enumerate(outputs(spark, args.input)):
            part.write.mode("errorifexists").parquet(f"{args.all_outputs}/output{i}")
        result = fn(spark, args.input)
    else:
        result = fn(spark, args.input)
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
