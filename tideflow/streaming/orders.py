"""Streaming jobs over orders and payment receipts.

Both tables are read as streams with a watermark each; Spark lets the slower one set
the time.  What waits for a partner is kept per transaction in Spark's state store and
leaves it once its time has passed, so state follows the rate of payments, not their
total.  An entry that arrives even later is not lost: its transaction is reported again,
and ``reconciled`` joins the reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.window import Window

from tideflow.operators.joins import reconcile
from tideflow.plans.orders import pay_entries, receipt_entries
from tideflow.sources.tables import stream_table
from tideflow.streaming.keyed import held, portable, written
from tideflow.streaming.runs import job_root, run_available

ENTRY = "order_id bigint, pay_channel string, at bigint"
REPORT = "entry string, report string, tx_id string, order_id bigint, pay_time bigint, pay_channel string, receipt_time bigint, status string"


_Report = Row(*[c.split()[0] for c in REPORT.split(", ")])


class TransactionEntries(StatefulProcessor):
    """The payments and the receipt of one transaction, until ``within`` seconds after the latest.

    Of repeated payments of an order, and of repeated receipts, the earliest is kept.
    """

    def __init__(self, within: int):
        self._within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._entries = handle.getListState("entries", ENTRY)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        earliest: dict = {}
        for order_id, channel, at in [*self._entries.get(), *((r.order_id, r.pay_channel, r.event_time) for r in rows)]:
            # Receipts, which name no order, share one place; ties go to the smaller channel.
            earliest[order_id] = min(earliest.get(order_id, (at, channel)), (at, channel), key=lambda e: (e[0], e[1] or ""))
        self._entries.put([(order_id, channel, at) for order_id, (at, channel) in earliest.items()])
        self._handle.registerTimer(self._due(earliest.values()))
        return iter([])

    def _due(self, times) -> int:
        return (max(t[0] for t in times) + self._within) * 1000

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        entries = [tuple(e) for e in self._entries.get()]
        if not entries or self._due([(e[2],) for e in entries]) > expiredTimerInfo.getExpiryTimeInMs():
            return  # reported already, or a later entry has a timer of its own
        self._entries.clear()
        report, tx_id = uuid.uuid4().hex, key[0][2:] if key[0].startswith("t:") else ""
        receipt = next(((at, channel) for order_id, channel, at in entries if order_id is None), None)
        matched = False
        for order_id, _, at in entries:
            if order_id is not None:
                near = receipt is not None and abs(receipt[0] - at) <= self._within
                matched |= near
                yield _Report(key[0], report, tx_id, order_id, at, receipt[1] if near else None, receipt[0] if near else None, "matched" if near else "order_only")
        if receipt and not matched:
            yield _Report(key[0], report, tx_id, None, None, receipt[1], receipt[0], "receipt_only")

    def close(self) -> None:
        pass


def _entry_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None, disorder: int) -> DataFrame:
    """Payments and receipts of both streams under the name of their transaction; those
    without one get names of their own, so that they neither match nor meet in one task."""

    def timed(table: str) -> DataFrame:
        rows = stream_table(spark, base_dir, table, files_per_batch)
        return rows.withColumn("time", F.timestamp_seconds("event_time")).withWatermark("time", f"{disorder} seconds")

    named = F.concat(F.lit("t:"), "tx_id")
    pays = timed("order_events").where("event_type = 'pay'").select(
        F.when(F.col("tx_id") != "", named).otherwise(F.concat(F.lit("p:"), F.col("order_id").cast("string"))).alias("entry"),
        "order_id", F.lit(None).cast("string").alias("pay_channel"), "event_time",
    )
    receipts = timed("receipts").select(
        F.when(F.col("tx_id") != "", named).otherwise(F.concat_ws(":", F.lit("r"), "event_time", "pay_channel")).alias("entry"),
        F.lit(None).cast("bigint").alias("order_id"), "pay_channel", "event_time",
    )
    # The time column is left out here: Spark would drop the rows behind the watermark by it.
    return pays.unionByName(receipts)


def reconciled(spark: SparkSession, out_dir: str, within: int = 300) -> DataFrame:
    """The result of the reconciliation job in ``out_dir`` over all that it has read.

    Transactions reported once stand as they were written.  Those reported again, as an
    entry came after the first report, and those still waiting are matched here."""
    waiting = held(spark, out_dir, "entries", "entry", ENTRY).select(
        "entry",
        F.lit("").alias("report"),
        F.when(F.col("entry").startswith("t:"), F.expr("substr(entry, 3)")).otherwise("").alias("tx_id"),
        "order_id",
        F.when(F.col("order_id").isNotNull(), F.col("at")).alias("pay_time"),
        "pay_channel",
        F.when(F.col("order_id").isNull(), F.col("at")).alias("receipt_time"),
        F.lit(None).cast("string").alias("status"),
    )
    entry = Window.partitionBy("entry")
    first, last = F.min("report").over(entry), F.max("report").over(entry)
    rows = written(spark, out_dir, REPORT).unionByName(waiting).withColumn("final", (first == last) & (first != ""))
    open_rows = rows.where("NOT final")
    pays = pay_entries(open_rows.where("order_id IS NOT NULL").select("order_id", "tx_id", F.lit("pay").alias("event_type"), F.col("pay_time").alias("event_time")))
    receipts = receipt_entries(open_rows.where("receipt_time IS NOT NULL").select("tx_id", "pay_channel", F.col("receipt_time").alias("event_time")))
    return rows.where("final").select("tx_id", "order_id", "pay_time", "pay_channel", "receipt_time", "status").unionByName(
        reconcile(pays, receipts, within=within)
    )


def stream_reconcile_orders(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    within: int = 300,
    disorder: int = 3600,
) -> DataFrame:
    """Match payments to receipts on transaction id within ``within`` seconds, from two
    streams, reporting a transaction once both streams are ``disorder`` past its time.

    The returned table is right for entries of any lateness; a longer ``disorder`` keeps
    more in state and reports fewer transactions twice."""
    root = job_root(spark, "reconcile", out_dir)
    entries = _entry_stream(spark, base_dir, files_per_batch, disorder)
    reports = entries.groupBy("entry").transformWithState(portable(TransactionEntries(within)), REPORT, "append", "eventtime")
    run_available(reports.writeStream.format("parquet").option("path", f"{root}/table"), f"{root}/checkpoint", large_state_session=spark)
    return reconciled(spark, root, within)


STREAM_RECONCILE_ORDERS_SQL = """
WITH p AS (SELECT order_id, tx_id, min(event_time) AS pay_time FROM order_events WHERE event_type = 'pay' GROUP BY ALL),
r AS (
  SELECT tx_id, min(event_time) AS receipt_time, arg_min(pay_channel, (event_time, pay_channel)) AS pay_channel
  FROM receipts WHERE tx_id <> '' GROUP BY tx_id
  UNION ALL
  SELECT DISTINCT tx_id, event_time AS receipt_time, pay_channel FROM receipts WHERE tx_id = ''),
p2 AS (SELECT *, CASE WHEN tx_id <> '' THEN tx_id END AS k FROM p),
r2 AS (SELECT *, CASE WHEN tx_id <> '' THEN tx_id END AS k FROM r)
SELECT coalesce(p2.tx_id, r2.tx_id) AS tx_id, p2.order_id, p2.pay_time, r2.pay_channel, r2.receipt_time,
       CASE WHEN p2.order_id IS NOT NULL AND r2.tx_id IS NOT NULL THEN 'matched'
            WHEN r2.tx_id IS NULL THEN 'order_only' ELSE 'receipt_only' END AS status
FROM p2 FULL OUTER JOIN r2 ON p2.k = r2.k AND abs(r2.receipt_time - p2.pay_time) <= 300
"""
