"""Order, payment and login jobs: reconciliation, timeouts, login alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import patterns
from tideflow.operators.funnel import counted_before
from tideflow.operators.joins import reconcile
from tideflow.sources.tables import read_table


def pay_entries(order_events: DataFrame) -> DataFrame:
    """One entry per distinct (order_id, tx_id) of 'pay' rows, at its first time."""
    pays = order_events.where(F.col("event_type") == "pay")
    return pays.groupBy("order_id", "tx_id").agg(F.min("event_time").alias("pay_time"))


def receipt_entries(receipts: DataFrame) -> DataFrame:
    """One entry per non-empty tx_id (first time, channel of the earliest
    receipt, ties to the smallest channel) and one per distinct receipt row
    with an empty tx_id."""
    named = receipts.where(F.col("tx_id") != "").groupBy("tx_id").agg(
        F.min("event_time").alias("receipt_time"),
        F.min_by("pay_channel", F.struct("event_time", "pay_channel")).alias("pay_channel"),
    )
    empty = receipts.where(F.col("tx_id") == "").distinct().select(
        "tx_id", F.col("event_time").alias("receipt_time"), "pay_channel"
    )
    return named.unionByName(empty)


def order_receipt_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts matched on transaction id: matched, order only
    or receipt only."""
    pays = pay_entries(read_table(spark, base_dir, "order_events"))
    recs = receipt_entries(read_table(spark, base_dir, "receipts"))
    return reconcile(pays, recs)


ORDER_RECEIPT_RECONCILIATION_SQL = """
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
FROM p2 FULL OUTER JOIN r2 ON p2.k = r2.k
"""


def order_timeout_outputs(spark: SparkSession, base_dir: str, limit: int = 900) -> tuple[DataFrame, DataFrame]:
    """(paid in time, timed out): orders with a create row, split by whether
    they were paid within ``limit`` seconds of creation."""
    ev = read_table(spark, base_dir, "order_events")
    per_order = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("pay_time"),
    ).where(F.col("create_time").isNotNull())
    late = F.col("pay_time").isNull() | (F.col("pay_time") - F.col("create_time") > limit)
    return per_order.where(~late), per_order.where(late)


def order_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders created but not paid within 15 minutes."""
    return order_timeout_outputs(spark, base_dir)[1].select("order_id", "create_time", "pay_time")


ORDER_TIMEOUT_SQL = """
WITH o AS (
  SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS create_time,
         min(event_time) FILTER (WHERE event_type = 'pay') AS pay_time
  FROM order_events GROUP BY order_id)
SELECT order_id, create_time, pay_time FROM o
WHERE create_time IS NOT NULL AND (pay_time IS NULL OR pay_time - create_time > 900)
"""


def login_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two adjacent failed login attempts of one user less than 2 s apart."""
    ev = read_table(spark, base_dir, "login_events")
    attempts = ev.groupBy("user_id", "ip", "event_type", "event_time").agg(F.min("seq").alias("seq"))
    fail = F.col("event_type") == "fail"
    m = patterns.strict_sequence(attempts, ["user_id"], "event_time", "seq", [fail, fail], within=2)
    return m.select(
        "user_id",
        F.get(F.col("seqs"), 0).alias("first_seq"),
        F.get(F.col("seqs"), 1).alias("second_seq"),
        F.col("first_ts").alias("first_time"),
        F.col("last_ts").alias("second_time"),
    )


LOGIN_FAILURE_ALERTS_SQL = """
WITH a AS (SELECT user_id, ip, event_type, event_time, min(seq) AS seq FROM login_events GROUP BY ALL),
r AS (SELECT *, lead(seq) OVER w AS s2, lead(event_type) OVER w AS e2, lead(event_time) OVER w AS t2
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
SELECT user_id, seq AS first_seq, s2 AS second_seq, event_time AS first_time, t2 AS second_time
FROM r WHERE event_type = 'fail' AND e2 = 'fail' AND t2 - event_time < 2
"""


def purchases_after_login_alerts(spark: SparkSession, base_dir: str, within: int = 1800) -> DataFrame:
    """Purchases on an account up to half an hour after a burst of failed logins, with the
    number of such alerts in that time and the latest one's."""
    bought = read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == "buy")
    purchases = bought.groupBy("user_id", "item_id", "category_id", "ts").agg(F.min("seq").alias("seq")).drop("category_id")
    alerts = login_failure_alerts(spark, base_dir)
    found = counted_before(purchases, alerts, "user_id", "seq", "ts", "second_time", within, "alerts", "last_alert")
    return found.select("seq", "user_id", "item_id", "ts", "alerts", "last_alert")


PURCHASES_AFTER_LOGIN_ALERTS_SQL = f"""
WITH alert AS ({LOGIN_FAILURE_ALERTS_SQL}),
b AS (SELECT min(seq) AS seq, user_id, item_id, category_id, ts FROM user_behavior WHERE behavior = 'buy' GROUP BY ALL)
SELECT b.seq, b.user_id, item_id, ts, count(*) AS alerts, max(second_time) AS last_alert
FROM b JOIN alert ON b.user_id = alert.user_id AND second_time BETWEEN ts - 1800 AND ts GROUP BY ALL
"""
