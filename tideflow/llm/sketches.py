"""Document fingerprints that tell how much of a text another version shares.

A text is taken as the set of its paragraph pieces: lines, long ones cut every
32 words.  Each piece has a 64-bit digest.  A fingerprint is an invertible
Bloom lookup table: every digest is added to one cell of each of three tables,
and a cell keeps how many digests it holds, their XOR, and the XOR of a check
value.

Two tables subtract cell by cell; what both texts share cancels out.  A cell
left with a single digest gives it away; taking that digest out of its other
cells uncovers more.  If cells remain in the end, the tables were too small for
the difference, and only those pairs are tried again with larger ones.  The
fingerprint that is returned has the smallest tables; pairs are compared with
tables of the same kind that fit their number of pieces.

Everything runs as DataFrame operations; cells are rows, and all rows of a pair
stay in one partition from the first aggregation to the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.llm.frames import NULL_ID, id_key, prepare, read_table, stored

#: Up to 32 words of one line; unspaced runs count as a word every 64 characters.
PIECE = r"(?:[^\x20\x09-\x0D]{1,64}+[\x20\t]*+){1,32}+"
TABLES = 3
SMALLEST = 4
LARGER = 4
ROUNDS = 8


def piece_digests(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)))


def _places(digest: Column, size: Column) -> Column:
    """64 bits of which each table takes 21 to choose the digest's cell."""
    return F.xxhash64(digest, size)


def _cell(places: Column, table: int | Column, size: Column) -> Column:
    """The cell in one table of ``size`` cells (a power of two)."""
    shifted = F.call_function("shiftrightunsigned", places, F.lit(table) * 21 if isinstance(table, int) else table * 21)
    return shifted.bitwiseAND((size - 1).cast("long")).cast("int")


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def fingerprint(digests: Column) -> Column:
    """The smallest table as text: per cell two digits of count, 16 of digests, 4 of checks."""
    size, none = F.lit(SMALLEST), F.lit(0).cast("long")
    known = F.transform(digests, lambda d: F.struct(d.alias("key"), _places(d, size).alias("places"), _check(d).alias("check")))

    def cell(all_known: Column, place: Column) -> Column:
        own = F.filter(all_known, lambda d: _cell(d["places"], F.floor(place / SMALLEST).cast("int"), size) == place % SMALLEST)
        total = F.aggregate(
            own,
            F.struct(F.lit(0).alias("n"), none.alias("key"), none.alias("check")),
            lambda x, d: F.struct((x["n"] + 1).alias("n"), x["key"].bitwiseXOR(d["key"]).alias("key"), x["check"].bitwiseXOR(d["check"]).alias("check")),
            lambda x: F.concat(F.lpad(F.hex(x["n"] % 256), 2, "0"), F.lpad(F.hex(x["key"]), 16, "0"), F.lpad(F.hex(x["check"].bitwiseAND(F.lit(0xFFFF).cast("long"))), 4, "0")),
        )
        return total

    places = F.sequence(F.lit(0), F.lit(TABLES * SMALLEST - 1))
    # The one-element array holds what is known of the digests, computed once for all cells.
    cells = F.transform(F.array(known), lambda k: F.array_join(F.transform(places, lambda place: cell(k, place)), ""))
    return F.lower(cells[0])


def _peel(cells: DataFrame, keys: list[str], table: int) -> DataFrame:
    """Take the digests that stand alone in a cell of ``table`` out of all tables.

    A digest has one cell in each table, so none is found twice.  What was found
    is counted in rows of table -1.
    """
    alone = (F.col("table") == table) & (F.abs("n") == 1) & (_check(F.col("key")) == F.col("check"))
    row = lambda t, slot, n, key, check: F.struct(
        F.lit(t).cast("int").alias("table"), slot.alias("slot"), n.cast("long").alias("n"), key.alias("key"), check.alias("check")
    )
    none = F.lit(0).cast("long")
    found = [row(-1, F.lit(0), F.lit(1), none, none)] + [
        row(t, _cell(_places(F.col("key"), F.col("size")), t, F.col("size")), -F.col("n"), F.col("key"), F.col("check"))
        for t in range(TABLES)
        if t != table
    ]
    same = F.struct("table", "slot", "n", "key", "check")
    moved = cells.select(*keys, F.inline(F.when(alone, F.array(*found)).otherwise(F.array(same))))
    return _summed(moved, keys)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.groupBy(*keys, "table", "slot")
        .agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
        .where("n != 0 or key != 0 or check != 0")
    )


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """How many digests of ``a`` and ``b`` are in one of the two only, as ``differing``.

    ``pairs`` has the columns ``keys`` (unique, not null) and the digest arrays ``a``
    and ``b``, without repeats.
    """
    largest = F.greatest(F.lit(SMALLEST), F.size("a") + F.size("b"))
    left = pairs.withColumn("size", F.pow(F.lit(2.0), F.ceil(F.log2(largest))).cast("int"))
    keys, done = [*keys, "size"], []
    while True:
        digests = left.repartition(*keys).select(*keys, F.size("a").alias("of_a"), F.posexplode(F.concat("a", "b")).alias("place", "key"))
        sign = F.when(F.col("place") < F.col("of_a"), 1).otherwise(-1)
        digests = digests.select(*keys, sign.alias("n"), "key", _check(F.col("key")).alias("check"), _places(F.col("key"), F.col("size")).alias("places"))
        slots = F.posexplode(F.array(*[_cell(F.col("places"), t, F.col("size")) for t in range(TABLES)])).alias("table", "slot")
        cells = _summed(digests.select(*keys, "n", "key", "check", slots), keys)
        for turn in range(ROUNDS):
            cells = _peel(cells, keys, turn % TABLES)
        counted = stored(
            cells.groupBy(*keys).agg(
                F.sum(F.when(F.col("table") == -1, F.col("n")).otherwise(0)).alias("differing"), F.max("table").alias("unsolved")
            ),
            "differences",
        )
        done.append(counted.where("unsolved = -1"))
        failed = counted.where("unsolved > -1").select(*keys)
        if failed.isEmpty():
            break
        left = left.join(failed, keys, "left_semi").withColumn("size", F.col("size") * LARGER)
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _neighbours(texts: DataFrame) -> DataFrame:
    """For every distinct (id, version): which one it follows in descending order, the
    first following the last, and half the length of that one."""
    ids = texts.select("id", "version", F.char_length("text").alias("n")).distinct()
    ids = stored(ids.repartitionByRange("id", "version").withColumn("run", F.spark_partition_id()), "ordered-ids")
    me = F.struct("id", "version", "n")
    ends = stored(ids.groupBy("run").agg(F.min(me).alias("lowest")), "run-ends")
    # The first of a run follows the lowest of the next run up; the highest run's first follows the lowest of all.
    above = F.lead("lowest").over(Window.orderBy("run"))
    bottom = F.min("lowest").over(Window.partitionBy())
    ends = ends.select(F.col("run").alias("end_run"), F.coalesce(above, bottom).alias("outside"))
    inside = F.lead(me).over(Window.partitionBy("run").orderBy("id", "version"))
    return (
        ids.withColumn("inside", inside)
        .join(ends, F.col("run") == F.col("end_run"))
        .withColumn("before", F.coalesce("inside", "outside"))
        .select(
            F.col("id").alias("of_id"), F.col("version").alias("of_version"), F.col("before.id").alias("to_id"), F.col("before.version").alias("to_version"),
            F.floor(F.col("before.n") / 2).cast("int").alias("take"),
        )
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    In the edited version the second half of the text (rounded down) is replaced by
    as much of the start of the next document, in descending order of doc_id; the
    document after the last is the first.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: the share of paragraph pieces in common with the
    edited version and with the next document, 1 for equal texts.

    Null texts count as empty; texts without pieces are alike.  Repeated rows get
    equal results and count once as a neighbour.  A null doc_id comes last.
    """
    prepare(docs.sparkSession)
    texts = docs.select(id_key().alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    # Both uses below read the same columns, so the texts are shuffled once.
    dealt = texts.withColumn("digests", piece_digests(F.col("text"))).repartition("id", "version")
    after = (
        dealt.join(_neighbours(texts), (F.col("id") == F.col("of_id")) & (F.col("version") == F.col("of_version")))
        .select("to_id", "to_version", F.expr("substring(text, 1, take)").alias("start"), F.col("digests").alias("next_digests"))
        .dropDuplicates(["to_id", "to_version"])
    )
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.col("start"))
    compared = stored(
        dealt.join(after, (F.col("id") == F.col("to_id")) & (F.col("version") == F.col("to_version")))
        .select("id", "version", n.cast("long").alias("n_chars"), "digests", "next_digests", edited.alias("edited"))
        .select("id", "version", "n_chars", "digests", "next_digests", F.sha2("edited", 256).alias("edited_sha256"), piece_digests(F.col("edited")).alias("edited_digests")),
        "compared",
    )
    pairs = compared.dropDuplicates(["id", "version"]).select(
        "id", "version", F.col("digests").alias("a"), F.inline(F.array(
            F.struct(F.lit(0).alias("other"), F.col("edited_digests").alias("b")), F.struct(F.lit(1).alias("other"), F.col("next_digests").alias("b"))
        ))
    )
    found = differences(pairs, ["id", "version", "other"])
    apart = found.groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version")).agg(
        *[F.max(F.when(F.col("other") == i, F.col("differing"))).alias(name) for i, name in enumerate(("from_edited", "from_next"))]
    )

    def alike(other: str, differing: str) -> Column:
        both = F.size("digests") + F.size(other)
        return F.when(both == 0, 1.0).otherwise((both - F.coalesce(differing, F.lit(0))) / (both + F.coalesce(differing, F.lit(0))))

    return compared.join(apart, (F.col("id") == F.col("of_id")) & (F.col("version") == F.col("of_version")), "left").select(
        F.when(F.col("id") != NULL_ID, F.col("id")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("digests")).alias("fingerprint"),
        fingerprint(F.col("edited_digests")).alias("edited_fingerprint"),
        alike("edited_digests", "from_edited").alias("near_edited"),
        alike("next_digests", "from_next").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and the next document."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
