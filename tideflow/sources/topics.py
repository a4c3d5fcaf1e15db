"""Message topics: parsing sensor messages and encoding rows as messages.

Topic rows have the broker's layout (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  A live
broker is read with ``format("kafka")``; a stored topic (a table in that
layout) is read as files.  Parsing is strict: every message is either a
typed row or quarantined, never silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sources.tables import SCHEMAS

INT_RE = r"^-?[0-9]+\z"
#: The usual form of a JSON reading: three fields in a fixed order, without escapes or blanks between them.
PLAIN_READING = r'^\{"id":"([^"\\\x00-\x1f]+)","ts":(-?(?:0|[1-9][0-9]{0,17})),"vc":(-?(?:0|[1-9][0-9]{0,8})|null)\}\z'
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _fits_int(text: Column) -> Column:
    as_long = text.try_cast("bigint")
    return as_long.isNotNull() & (as_long >= INT_MIN) & (as_long <= INT_MAX)


def parse_csv_value(value: Column) -> Column:
    """Parse ``id,ts,vc`` text strictly.

    Exactly three comma-separated fields; a field wrapped in double quotes
    loses them; id non-empty; ts and vc decimal integers (optional minus,
    no spaces, no fraction) fitting bigint and int.  Returns a struct
    (ok, id, ts, vc); ``ok`` is false for a malformed message.
    """
    text = value.cast("string")
    parts = F.split(F.coalesce(text, F.lit("")), ",", -1)

    def unquote(c: Column) -> Column:
        return F.when(c.rlike(r'(?s)^".*"\z') & (F.length(c) >= 2), c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)

    three = F.size(parts) == 3
    pid = unquote(F.get(parts, 0))
    pts = unquote(F.get(parts, 1))
    pvc = unquote(F.get(parts, 2))
    ts_ok = pts.rlike(INT_RE) & pts.try_cast("bigint").isNotNull()
    vc_ok = pvc.rlike(INT_RE) & _fits_int(pvc)
    ok = text.isNotNull() & three & (F.length(pid) > 0) & ts_ok & vc_ok
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, pid).alias("id"),
        F.when(ok, pts.try_cast("bigint")).alias("ts"),
        F.when(ok, pvc.try_cast("bigint").cast("int")).alias("vc"),
    )


def parse_json_value(value: Column) -> Column:
    """Parse a JSON sensor message strictly.

    One JSON object; ``id`` a non-empty string; ``ts`` a JSON integer
    fitting bigint; ``vc`` a JSON integer fitting int, null or absent.
    Key order, white space and other fields do not matter.  Uses Spark's
    variant type, which keeps each field's JSON type, so ``"37"`` and
    ``37.0`` are told apart from ``37``.  Of a repeated field the last one counts.
    Most messages have one plain form, which a pattern reads faster.

    The parser stops behind the first complete value.  So the message is parsed
    as the first of two array elements; the second is its own hash, which is
    only found there if nothing else follows the object.
    """
    text = value.cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    usual = F.struct(
        F.lit(True).alias("ok"),
        F.regexp_extract(text, PLAIN_READING, 1).alias("id"),
        F.regexp_extract(text, PLAIN_READING, 2).try_cast("bigint").alias("ts"),
        F.regexp_extract(text, PLAIN_READING, 3).try_cast("int").alias("vc"),
    )
    # The one-element array binds the parsed pair, so each message is parsed once.
    return F.when(text.rlike(PLAIN_READING), usual).otherwise(F.transform(F.array(F.struct(pair.alias("pair"), F.md5(text).alias("hash"))), _json_reading)[0])


def _json_reading(bound: Column) -> Column:
    v = F.try_variant_get(bound["pair"], "$[0]", "variant")
    alone = F.try_variant_get(bound["pair"], "$[1]", "string") == bound["hash"]
    top = F.schema_of_variant(v)
    id_v = F.try_variant_get(v, "$.id", "string")
    id_t = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    ts_t = F.schema_of_variant(F.try_variant_get(v, "$.ts", "variant"))
    vc_var = F.try_variant_get(v, "$.vc", "variant")
    vc_t = F.schema_of_variant(vc_var)
    ts_val = F.try_variant_get(v, "$.ts", "bigint")
    vc_val = F.try_variant_get(v, "$.vc", "bigint")
    is_obj = top.startswith("OBJECT")
    id_ok = (id_t == "STRING") & (F.length(id_v) > 0)
    ts_ok = (ts_t == "BIGINT") & ts_val.isNotNull()
    vc_absent = vc_var.isNull()
    vc_null = vc_t == "VOID"
    vc_int = (vc_t == "BIGINT") & vc_val.between(INT_MIN, INT_MAX)
    ok = v.isNotNull() & alone & is_obj & id_ok & ts_ok & (vc_absent | vc_null | vc_int)
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, id_v).alias("id"),
        F.when(ok, ts_val).alias("ts"),
        F.when(ok & vc_int, vc_val.cast("int")).alias("vc"),
    )


def parse_topic(messages: DataFrame, topic: str, fmt: str) -> DataFrame:
    """Messages of one topic with a ``parsed`` struct (ok, id, ts, vc)."""
    parser = parse_json_value if fmt == "json" else parse_csv_value
    return messages.where(F.col("topic") == topic).withColumn("parsed", parser(F.col("value")))


def utc_day(ts: Column) -> Column:
    """The UTC day of epoch milliseconds, null outside the years 1 to 9999."""
    days = F.floor(ts / F.lit(86_400_000)).try_cast("int")
    return F.when(days.between(-719_162, 2_932_896), F.date_add(F.lit("1970-01-01").cast("date"), days))


def typed_readings(parsed: DataFrame) -> DataFrame:
    """Well-formed messages as typed rows with their position and UTC day."""
    return parsed.where("parsed.ok").select(
        "partition",
        "offset",
        F.col("parsed.id").alias("id"),
        F.col("parsed.ts").alias("ts"),
        F.col("parsed.vc").alias("vc"),
        utc_day(F.col("parsed.ts")).alias("event_date"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed messages with their position and raw value."""
    return parsed.where(~F.col("parsed.ok")).select("topic", "partition", "offset", "value")


def json_value(id_col: Column, ts: Column, vc: Column) -> Column:
    """Compact JSON ``{"id":..,"ts":..,"vc":..}`` with a NULL level as null."""
    return F.to_json(
        F.struct(id_col.alias("id"), ts.alias("ts"), vc.alias("vc")), {"ignoreNullFields": "false"}
    )


def csv_value(cols: list[Column]) -> Column:
    """One CSV line: fields holding a comma, quote or line break are quoted
    with inner quotes doubled; NULL is an empty field; spaces kept."""

    def field(c: Column) -> Column:
        s = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(s.rlike('[,"\\r\\n]'), quoted).otherwise(s), F.lit(""))

    return F.concat_ws(",", *[field(c) for c in cols])


def spread_partitions(order: Column, partitions: int) -> Column:
    """Round-robin partition numbers: counts differ by at most one when
    ``order`` values are consecutive ranks."""
    return F.pmod(order, F.lit(partitions)).cast("int")


def read_topic(spark: SparkSession, location: str, options: dict | None = None, stream: bool = False) -> DataFrame:
    """Read a topic: from a broker when ``kafka.bootstrap.servers`` is given,
    otherwise from a stored topic table at ``location``."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        options.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**options).load()
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(SCHEMAS["sensor_messages"])
    if stream and options.get("maxFilesPerTrigger"):
        reader = reader.option("maxFilesPerTrigger", options["maxFilesPerTrigger"])
    return reader.parquet(location)
