"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that neither neighbour extends. Runs of at least ``TURNS`` periods are found,
exactly, without comparing all pairs of positions.

For each power of two t, some positions are selected by hashes of the t words
from each position on: a position is selected if the smallest hash among it and
the t after it stands at either end. Whether it is depends on the next 2t words
only, so equal contexts select equal positions, and every stretch of 3t words has
one. In a run with a period from t to 2t, a selected position therefore comes back
exactly one period later, with the same context: neighbouring equal contexts
propose the periods, and each proposal is extended word by word.

Stretches with much smaller periods would select nearly all of their positions.
These are left out: they are runs already found at smaller scales, or for periods
below ``SMALL`` by comparing the text with itself, moved by a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.shared import BLOCK_BYTES, mix

#: A run has at least this many periods, and at least this many words.
TURNS, LEAST_WORDS = 4, 6
#: Periods below this are found by direct comparison.
SMALL = 8

_NONE = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every unbroken stretch of marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _selected(keys: np.ndarray, covered: np.ndarray, t: int) -> np.ndarray:
    """Positions whose own hash, or that ``t`` further on, is the smallest of all between."""
    keys = np.where(covered, _NONE, keys)
    least = _least(keys, t + 1)
    ends = np.minimum(keys[:len(least)], keys[t:])
    return np.flatnonzero((least == ends) & (least != _NONE))


def _agree(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on (or back, for a ``step`` of -1) are equal, one by one."""
    total, size = 0, 64
    while True:
        room = min(size, len(words) - b if step > 0 else a + 1)
        if room <= 0:
            return total
        x, y = (words[a:a + room], words[b:b + room]) if step > 0 else (words[a - room + 1:a + 1][::-1], words[b - room + 1:b + 1][::-1])
        differ = np.flatnonzero(x != y)
        if len(differ):
            return total + int(differ[0])
        total, a, b, size = total + room, a + step * room, b + step * room, 2 * size


def runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, end and smallest period of all runs in an array of word numbers, in order.

    Several texts may follow one another if a number of its own parts each two.
    """
    found = [np.zeros((0, 3), np.int64)]
    for q in range(1, min(SMALL, len(words) // TURNS + 1)):
        start, end = _stretches(words[q:] == words[:-q])
        long = end - start + q >= max(LEAST_WORDS, TURNS * q)
        found.append(np.stack([start[long], end[long] + q, np.full(long.sum(), q)], 1))
    keys, t = mix(words.astype(np.uint64) + _ODD), 1
    double = lambda keys, t: mix(mix(keys[:-t] * _ODD) + keys[t:])
    while TURNS * t <= len(words):
        if t >= SMALL:
            known = np.concatenate(found)
            inner = known[(known[:, 2] * TURNS <= t) & (known[:, 1] - known[:, 0] >= t)]
            depth = np.zeros(len(keys) + 1, np.int64)
            np.add.at(depth, inner[:, 0], 1)
            np.add.at(depth, inner[:, 1] - t + 1, -1)
            at = _selected(keys, np.cumsum(depth[:-1]) > 0, t)
            context = double(keys, t)
            at = at[at < len(context)]
            order = np.argsort(context[at], kind="stable")
            a, b = at[order][:-1], at[order][1:]
            near = (context[a] == context[b]) & (b - a >= t) & (b - a < 2 * t)
            found.append(_extended(words, a[near], (b - a)[near]))
            keys = context
        else:
            keys = double(keys, t)
        t *= 2
    out = np.concatenate(found)
    out = out[np.lexsort((out[:, 2], out[:, 1], out[:, 0]))]
    again = np.zeros(len(out), bool)
    again[1:] = (out[1:, :2] == out[:-1, :2]).all(1)
    return out[~again]


def _extended(words: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs around proposed positions and periods, those long enough."""
    out, last = [], (0, 0, 0)
    order = np.lexsort((at, period))
    for i, p in zip(at[order].tolist(), period[order].tolist()):
        if p == last[2] and i + p < last[1]:
            continue
        last = (i - _agree(words, i - 1, i + p - 1, -1), i + p + _agree(words, i, i + p, 1), p)
        if last[1] - last[0] >= TURNS * p:
            out.append(last)
    return np.array(out, np.int64).reshape(-1, 3)


def _found(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and its words without repetitions, joined by single spaces."""
    split = [t.split() for t in texts]
    known: dict[bytes, int] = {}
    numbers = []
    for k, words in enumerate(split):
        numbers += [known.setdefault(w, len(known)) for w in words]
        numbers.append(-1 - k)
    numbers = np.array(numbers, np.int64)
    ends = np.cumsum([len(w) + 1 for w in split])
    every = runs(numbers)
    depth = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(depth, every[:, 0] + every[:, 2], 1)
    np.add.at(depth, every[:, 1], -1)
    kept = np.cumsum(depth) == 0
    cuts = np.searchsorted(every[:, 0], ends)
    for k, words in enumerate(split):
        first = int(ends[k]) - len(words) - 1
        own = every[cuts[k - 1] if k else 0:cuts[k]] - [first, first, 0]
        yield own, b" ".join(compress(words, kept[first:first + len(words)].tolist()) if len(own) else words)


def find(docs: DataFrame) -> DataFrame:
    """Runs of every text of ``docs`` (``doc_id``, ``text``), and the text without its repetitions.

    Returns a row for each row of ``docs``: ``doc_id``, ``runs`` (``start`` as
    the number of a word from 0, ``length`` in words and ``period``, by start and
    then period) and ``collapsed``, the words outside all repetitions joined by
    single spaces; of each run the first period stays. Words are longest runs of
    characters other than space and U+0009 to U+000D. A null or empty text has no
    runs and collapses to an empty one. Nothing is shuffled.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, at = [], 0, 0
            for k, text in enumerate(batch.column(1)):
                held.append((text.as_py() or "").encode())
                size += len(held[-1])
                if size >= BLOCK_BYTES or k + 1 == batch.num_rows:
                    found, collapsed = zip(*_found(held))
                    flat = np.concatenate(found)
                    flat = pa.StructArray.from_arrays(
                        [pa.array(flat[:, 0]), pa.array(flat[:, 1] - flat[:, 0]), pa.array(flat[:, 2])], fields=list(run_type))
                    cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(held)), pa.ListArray.from_arrays(cuts, flat),
                         pa.array([c.decode() for c in collapsed], pa.string())], ["doc_id", "runs", "collapsed"])
                    held, size, at = [], 0, k + 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summary(docs: DataFrame) -> DataFrame:
    """Number of runs of every text, its most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length for its period, exactly; ties
    go to the smallest start and then period. Without runs its columns are null.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda s, r: F.when(more(r, s), r).otherwise(s))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return find(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
