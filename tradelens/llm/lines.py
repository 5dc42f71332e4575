"""Removal of lines that already occur earlier in the corpus, word for word or nearly.

Lines are compared as words between single spaces, in lower case. Equal lines
are found by their hash. A line of ``MIN_WORDS`` words or more is also dropped
if an earlier one differs by a single inserted, deleted or replaced word.

Two such lines turn equal when the word that differs is taken out, so every
line is filed under all its variants with one word missing, as hashes, and
lines under the same hash meet. To file only lines that can have a partner,
a first pass compares half lines: one edit leaves the first or the last half
of the words alone. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared import read_table, stored

MIN_WORDS = 8
#: Which half of a line another line shares.
FIRST, LAST = 1, 2


def _id() -> Column:
    """The document's id; rows without one get large ones by their texts, so they are told apart."""
    return F.coalesce(F.col("row.doc_id").cast("bigint"), F.xxhash64(F.lit(3), "row.text").bitwiseOR(2**62).bitwiseAND(2**63 - 1)).alias("id")


def _tie() -> Column:
    """Tells rows that share an id apart by their texts."""
    return F.coalesce(F.xxhash64("row.text").bitwiseAND(0xFFFF), F.lit(0)).cast("int").alias("tie")


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct, so no column of ``docs`` clashes with a working column."""
    return docs.select(F.struct("*").alias("row")).select("row", _id(), _tie())


def _words(line: Column) -> Column:
    return F.split(F.lower(line), " ")


def _lines(rows: DataFrame, min_words: int) -> DataFrame:
    """Place and hashes of every line that is not blank, with hashes of its halves if it is long enough.

    Of two lines one edit apart, the shorter with m words, the first or the
    last m // 2 words agree. A line of even length may be either of the two.
    """
    w, m = F.col("w"), F.size("w")
    # The last bit of a half's hash tells which half it is.
    half = lambda size: [F.xxhash64(F.slice(w, 1, size), size).bitwiseAND(-2), F.xxhash64(F.slice(w, -size, size), size).bitwiseOR(1)]
    a, b = (m / 2).cast("int"), ((m - 1) / 2).cast("int")
    return (rows.select("id", "tie", F.posexplode(F.split("row.text", "\n")).alias("n", "line"))
            .where(F.trim(F.translate("line", "\t\r\v\f", "    ")) != "").select("id", "tie", "n", _words(F.col("line")).alias("w"))
            .select(F.struct("id", "tie", "n").alias("place"), F.xxhash64("w").alias("h"), F.xxhash64(F.lit(7), "w").alias("g"),
                    F.when(m >= min_words, F.array_distinct(F.array(*half(a), *half(b)))).alias("halves")))


def _running(x: Column, m: Column) -> Column:
    """XOR of the first 1, 2, ... of ``m`` numbers, by adding ever larger shifts of the array to itself."""
    shifts = F.transform(F.sequence(F.lit(0), F.length(F.bin(m - 1)) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))
    shifted = lambda s, k: F.concat(F.array_repeat(F.lit(0).cast("bigint"), k), F.slice(s, F.lit(1), F.size(s) - k))
    return F.aggregate(shifts, x, lambda s, k: F.zip_with(s, shifted(s, k), lambda a, b: a.bitwiseXOR(b)))


def _variants(near: DataFrame) -> DataFrame:
    """A row for each meeting key of a line.

    A line's hash combines the hashes of its words with their positions, so only
    equal lines share it. Without word i, the words after it move up by one:
    going from one gap to the next changes two of the hashes, and running
    combinations give all variants. Only words outside a shared half can be the one
    that differs; ``ends`` tells which halves are shared. ``side`` is 0 where a replaced word leaves
    the same gap in both lines, 1 for the longer line without a word and 2 for
    the shorter as it is.
    """
    placed = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, i))
    every = lambda x: F.aggregate(x, F.lit(0).cast("bigint"), lambda s, y: s.bitwiseXOR(y))
    m = F.size("w")
    hashed = near.select("place", "ends", m.alias("m"), placed(F.col("w")).alias("own"), placed(F.slice("w", F.lit(2), m)).alias("moved"))
    steps = F.zip_with(F.slice("own", F.lit(1), F.col("m") - 1), "moved", lambda x, y: x.bitwiseXOR(y))
    whole = hashed.select("place", "ends", "m", every("own").alias("all"), F.concat(F.array(every("moved")), steps).alias("steps"))
    out = whole.select("place", "ends", "m", F.posexplode(_running(F.col("steps"), F.col("m"))).alias("i", "v"))
    half = F.expr("(m - 1) div 2")
    out = out.where(((F.col("ends") != FIRST) & (F.col("i") < F.col("m") - half)) | ((F.col("ends") != LAST) & (F.col("i") >= half)))
    keys = F.array(F.struct(F.xxhash64("v", "m", "i").alias("key"), F.lit(0).alias("side")),
                   F.struct(F.xxhash64("v", F.col("m") - 1).alias("key"), F.lit(1).alias("side")))
    return out.select("place", F.inline(keys)).union(whole.select("place", F.xxhash64("all", "m"), F.lit(2)))


def _one_edit(x: Column, y: Column) -> Column:
    """Whether two word lists differ by at most one word."""
    same = F.array_position(F.zip_with(x, y, lambda a, b: a.eqNullSafe(b)), False).cast("int")
    at = F.when(same > 0, same).otherwise(F.least(F.size(x), F.size(y)) + 1)
    rest = lambda w, k: F.slice(w, at + k, F.size(w) + 1)
    return (rest(x, 1) == rest(y, 1)) | (rest(x, 1) == rest(y, 0)) | (rest(x, 0) == rest(y, 1))


def _near(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Places of first copies that an earlier line almost equals."""
    halves = first.where("halves is not null").select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("half")
    last = F.col("half").bitwiseAND(1) == 1
    ends = F.when(~F.max(last), FIRST).when(F.min(last), LAST).otherwise(FIRST + LAST).alias("ends")
    wanted = (halves.join(shared, "half", "left_semi").groupBy("place").agg(ends)
              .groupBy("place.id").agg(F.collect_list(F.struct("place", "ends")).alias("places")))
    near = stored(rows.join(wanted, "id").select("tie", F.split("row.text", "\n").alias("lines"), F.inline("places"))
                  .where("tie = place.tie").select("place", "ends", _words(F.col("lines")[F.col("place.n")]).alias("w")).distinct(), "lines")
    keys = _variants(near)
    side = lambda k: F.min(F.when(F.col("side") == k, F.col("place")))
    meet = (keys.groupBy("key").agg(side(0).alias("same"), side(1).alias("longer"), side(2).alias("shorter"),
                                    F.count(F.lit(1)).alias("k")).where("k > 1"))
    partner = F.when(F.col("side") == 0, F.col("same")).when(F.col("side") == 1, F.col("shorter")).otherwise(F.col("longer"))
    pairs = keys.join(meet, "key").select("place", partner.alias("other")).where("other < place").distinct()
    return (pairs.join(near.select("place", F.col("w").alias("x")), "place")
            .join(near.select(F.col("place").alias("other"), F.col("w").alias("y")), "other")
            .where(_one_edit(F.col("x"), F.col("y"))).select("place").distinct())


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every line taken out of ``text`` that repeats an earlier one.

    Earlier means a smaller ``doc_id``, or higher up in the same text. All
    documents stay; one whose every line is a repeat is left with an empty
    text. Blank lines stay. A null text stays null, rows without an id come last, in
    an order that follows from their texts. Identical rows are one document stored twice and stay identical.
    Returns the columns of ``docs`` and then ``n_removed_lines``.
    """
    rows = _rows(docs)
    lines = stored(_lines(rows, min_words), "hashes")
    first = lines.groupBy("h", "g").agg(F.min("place").alias("place"), F.min("halves").alias("halves"))
    near = _near(rows, first).withColumn("near", F.lit(True))
    verdict = first.select("h", "g", F.col("place").alias("first")).join(near.withColumnRenamed("place", "first"), "first", "left")
    gone = (lines.select("h", "g", "place").join(verdict, ["h", "g"]).where("near or place > first")
            .groupBy("place.id").agg(F.collect_set(F.struct("place.tie", "place.n")).alias("gone")))
    parts = F.split("row.text", "\n")
    own = F.transform(F.filter("gone", lambda g: g["tie"] == F.col("tie")), lambda g: g["n"])
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "own")
    text = F.when(F.size("own") > 0, F.array_join(F.transform("kept", lambda i: F.col("parts")[i]), "\n")).otherwise(F.col("row.text"))
    out = (rows.join(gone, "id", "left").select("row", parts.alias("parts"), F.coalesce(own, F.array().cast("array<int>")).alias("own"))
           .select("row", "parts", "own", F.when(F.size("own") > 0, kept).alias("kept")))
    return out.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                      F.size("own").cast("bigint").alias("n_removed_lines"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents without lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))
