"""Two-input operators: as-of control lookup, reconciliation, anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.scan import Agg, running


def latest_control(
    data: DataFrame,
    control: DataFrame,
    data_time: str,
    control_time: str,
    control_order: str,
    control_value: str,
    out: str,
) -> DataFrame:
    """Attach to each data row the value of the latest control row at or
    before its time (ties: the larger ``control_order``), NULL if none.

    Both streams are merged into one ordered scan, split by time, that carries
    the last control value forward; either may be of any size.
    """
    held = F.struct(F.col(control_value).alias("v"))  # tells a NULL value from no control row
    tagged_control = control.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in data.schema.fields],
        F.col(control_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(control_order).cast("bigint").alias("_o"),
        held.alias("_v"),
    )
    tagged_data = data.select(
        "*",
        F.col(data_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_o"),
        F.lit(None).cast(tagged_control.schema["_v"].dataType).alias("_v"),
    )
    merged = tagged_data.unionByName(tagged_control)
    # Data rows tied on (_t, _kind) carry no value, so their relative order
    # does not change the value carried forward.
    scanned = running(merged, [], ["_t", "_kind", "_o"], [Agg("_last", "last", F.col("_v"))])
    return scanned.where(F.col("_kind") == 1).select(*data.columns, F.col("_last")["v"].alias(out))


def reconcile(pay: DataFrame, receipts: DataFrame, within: int | None = None) -> DataFrame:
    """Full outer match of pay entries and receipt entries on a non-empty
    ``tx_id``; with ``within``, only pairs at most that far apart in time
    match.  ``status`` is ``matched``, ``order_only`` or ``receipt_only``.

    ``pay``: tx_id, order_id, pay_time.  ``receipts``: tx_id, pay_channel,
    receipt_time.  Empty or NULL ids never match.
    """
    # Entries without an id get keys of their own that match nothing; a
    # shared NULL key would send all of them to a single task.
    p = pay.withColumn(
        "_pk",
        F.when(F.col("tx_id") != "", F.concat(F.lit("t:"), F.col("tx_id"))).otherwise(
            F.concat_ws(":", F.lit("p"), F.col("order_id").cast("string"), F.col("pay_time").cast("string"))
        ),
    )
    r = receipts.withColumnRenamed("tx_id", "r_tx_id").withColumn(
        "_rk",
        F.when(F.col("r_tx_id") != "", F.concat(F.lit("t:"), F.col("r_tx_id"))).otherwise(
            F.concat_ws(":", F.lit("r"), F.col("pay_channel"), F.col("receipt_time").cast("string"))
        ),
    )
    cond = p["_pk"] == r["_rk"]
    if within is not None:
        cond = cond & (F.abs(r["receipt_time"] - p["pay_time"]) <= within)
    j = p.join(r, cond, "full_outer")
    status = (
        F.when(F.col("order_id").isNotNull() & F.col("r_tx_id").isNotNull(), "matched")
        .when(F.col("r_tx_id").isNull(), "order_only")
        .otherwise("receipt_only")
    )
    return j.select(
        F.coalesce(F.col("tx_id"), F.col("r_tx_id")).alias("tx_id"),
        "order_id",
        "pay_time",
        "pay_channel",
        "receipt_time",
        status.alias("status"),
    )
