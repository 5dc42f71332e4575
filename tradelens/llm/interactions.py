"""How filters of a corpus overlap, kept up to date as files arrive.

Five filters reject documents; some reject what others would reject as well. For
every order in which they may be applied, ``report`` tells what each one removes,
and what of that an earlier one would have removed anyway.

Four filters look at a text alone. The fifth rejects copies: texts that a document
with a smaller id also has, which may arrive later. ``update`` streams the files in
micro-batches and keeps for every distinct text the smallest id seen so far. A
smaller one turns the earlier document into a copy, so what was counted for that is
taken back: each batch writes changes of counters, whose sums are the counts. Spark
keeps the state and the list of files done in the folder that the caller names, so a
later call goes on with new files only, and a stopped one where it stopped. Texts
are kept by their digests, about ``TOGETHER`` of them in each entry of the state, as
calling Python for each text alone would cost more than all the rest.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tradelens.llm.shared import read_table
from tradelens.session import new_run_id, shared_path
from tradelens.sources.tables import is_stored, stream_location, table_path

FILTERS = "ABCDE"
#: Bit of the filter that rejects copies; the others follow from the text.
COPY = 16
#: All files present at the start are read in about this many micro-batches.
BATCHES = 4
#: Distinct texts in one entry of the state, had all rows of the first call different texts.
TOGETHER = 1000

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = re.compile(rb"[#$%&*|]")
_FACTS = "doc_id bigint, part string, text_key string, mask int"
_GATHERED = "slot int, text_key string, doc_id bigint, own boolean, part string, mask int, good int, toxic int, n bigint"
_CHANGES = "part string, mask int, good int, toxic int, n bigint"
_GATHERED_NAMES, _COUNTED = ([c.split()[0] for c in s.split(", ")] for s in (_GATHERED, _CHANGES))


def failures(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: under half of its words distinct. C: over 3 % capitals
    A to Z. D: holds any of ``#$%&*|``.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text)) << 2 | bool(_SYMBOLS.search(data)) << 3)


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([hashlib.blake2b(t.encode(), digest_size=16).hexdigest() for t in texts], pa.string()),
             pa.array(map(failures, texts), pa.int32())], ["doc_id", "part", "text_key", "mask"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows as one, with their number; ``own`` stays where no other row of the text here has a smaller id."""
    for batch in batches:
        rows = batch.to_pandas()
        rows["own"] = rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min")
        rows["doc_id"] = rows["doc_id"].where(rows["own"], 0)
        rows = rows.groupby([c for c in rows.columns if c != "n"], as_index=False)["n"].sum()
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False).select(_GATHERED_NAMES)


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters for new rows; the state holds each text's smallest id and the rows that have it."""
    known = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for text, doc_id, own, part, mask, good, toxic, n in zip(*(frame[c].tolist() for c in _GATHERED_NAMES[1:])):
            least, holders = known.get(text, (None, []))
            if own and (least is None or doc_id < least):
                for p, m, g, t, k in holders:
                    changes[p, m, g, t] -= k
                    changes[p, m | COPY, g, t] += k
                least, holders = known[text] = doc_id, []
            if own and doc_id == least:
                holders.append((part, mask, good, toxic, n))
            else:
                mask |= COPY
            changes[part, mask, good, toxic] += n
    state.update((json.dumps(known),))
    yield pd.DataFrame([(*k, n) for k, n in changes.items() if n], columns=_COUNTED)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The changes of a task in as few rows as there are counters."""
    total: Counter = Counter()
    for batch in batches:
        for *key, n in zip(*(batch.column(c).to_pylist() for c in _COUNTED)):
            total[tuple(key)] += n
    if total:
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        columns = [*zip(*total), tuple(total.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _COUNTED)


def update(spark: SparkSession, base_dir: str, folder: str, name: str = "documents", labels: str = "labels") -> DataFrame:
    """Count the files of a stored table that have arrived since the last call with the same ``folder``.

    Returns ``part`` (the language, empty for null), ``mask`` (bits of the filters
    that a document fails), ``good`` and ``toxic`` (1 where the label says so) and
    ``n``, the number of such documents so far. A null text is empty. A null id is
    the largest. Rows that share a text's smallest id all count as originals. A
    document with several labels is good or toxic if one of them says so; labels
    that arrive after their document are not seen.
    """
    files = spark.read.parquet(table_path(base_dir, name))
    if not is_stored(spark, f"{folder}/slots/_SUCCESS"):
        files.agg((F.count(F.lit(1)) / TOGETHER + 1).cast("int").alias("slots")).write.mode("overwrite").parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots").first()["slots"]
    place, file_glob = stream_location(spark, base_dir, name)
    source = (spark.readStream.schema(files.schema).option("maxFileAge", "36500d")
              .option("maxFilesPerTrigger", max(1, -(-len(files.inputFiles()) // BATCHES))))
    source = source.option("pathGlobFilter", file_glob) if file_glob else source
    facts = source.parquet(place).select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(_facts, _FACTS)
    said = lambda c: F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)))
    marks = read_table(spark, base_dir, labels).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        said("quality").alias("good"), said("toxic").alias("toxic"))
    rows = facts.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(slots)).cast("int").alias("slot"), "text_key", "doc_id", F.lit(True).alias("own"), "part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic"), F.lit(1).cast("bigint").alias("n"))
    changes = (rows.mapInArrow(_gathered, _GATHERED).groupBy("slot")
               .applyInPandasWithState(_settle, _CHANGES, "known string", "append", GroupStateTimeout.NoTimeout)
               .mapInArrow(_summed, _CHANGES))
    (changes.writeStream.outputMode("append").option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).format("parquet").start(f"{folder}/changes").awaitTermination())
    return (spark.read.schema(_CHANGES).parquet(f"{folder}/changes").groupBy("part", "mask", "good", "toxic")
            .agg(F.sum("n").alias("n")).where("n > 0"))


def report(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, from the counts of ``update``.

    Returns for each ``part``, ``filter_order`` and ``step`` (from 1) the documents
    ``kept`` after it and ``removed`` by it, those ``redundant`` (they fail its
    filter, but an earlier one removed them), ``unique_fails`` (they fail only this
    one), ``good_lost`` and ``toxic_lost`` of the removed, and ``shapley``, what its
    filter removes in all orders together.
    """
    orders = ["".join(o) for o in permutations(FILTERS)]
    bit = lambda letters: sum(1 << FILTERS.index(x) for x in letters)
    size, turn = len(FILTERS), F.col("turn")
    pick = lambda values: F.element_at(F.lit(values), turn + 1)
    steps = (counts.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(size * len(orders) - 1))))
             .withColumn("before", F.col("mask").bitwiseAND(pick([bit(o[:k]) for o in orders for k in range(size)])))
             .withColumn("own", F.col("mask").bitwiseAND(pick([bit(o[k]) for o in orders for k in range(size)]))))
    fails, gone = F.col("own") != 0, F.col("before") != 0
    total = lambda when, n=F.col("n"): F.coalesce(F.sum(F.when(when, n)), F.lit(0)).cast("bigint")
    first_in = F.expr(f"n * ({len(orders)} div bit_count(mask))")
    return (steps.groupBy("part", "turn").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(fails & (F.col("mask") == F.col("own"))).alias("unique_fails"),
        total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"), total(fails, first_in).alias("shapley"))
        .select("part", F.element_at(F.lit(orders), (turn / size).cast("int") + 1).alias("filter_order"),
                (turn % size + 1).cast("int").alias("step"),
                "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over all stored documents, counted anew."""
    return report(update(spark, base_dir, shared_path(spark, "llm", f"interactions-{new_run_id()}")))
