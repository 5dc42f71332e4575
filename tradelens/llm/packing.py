"""Packing texts into training sequences of several permitted lengths.

Lengths are counted in characters, as a character-level model sees them. Each task
packs its texts together, ``POOL`` characters at a time, longest first: a piece goes where the
least room stays free (best fit). If it fits nowhere, a new sequence is opened
in the length whose cost for each character it is likely to hold is least. When
all pieces are placed, each sequence shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.shared import read_table

CAPACITIES = (1024, 2048, 4096, 8192, 16384)
#: Bytes of text that are packed together; what they leave free at most matters little.
POOL = 1 << 24


def attention_cost(capacity: int) -> float:
    """Work for a sequence: a fixed part, one for each character, and attention between all of them."""
    return 256 + capacity + capacity**2 / 65536


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = attention_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the length of every sequence.

    No piece may be longer than the largest capacity. Pieces of equal length
    are placed in their given order, so the result is always the same.
    """
    sizes = sorted(capacities)
    costs = [cost(c) for c in sizes]
    left = int(lengths.sum())
    room: list[tuple[int, int]] = []
    used: list[int] = []
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, bin_ = room.pop(at)
        else:
            fits = range(bisect_left(sizes, size), len(sizes))
            best = min(fits, key=lambda c: (costs[c] / min(sizes[c], left), -sizes[c]))
            free, bin_ = sizes[best], len(used)
            used.append(0)
        where[k], offset[k] = bin_, used[bin_]
        used[bin_] += size
        left -= size
        if free > size:
            insort(room, (free - size, bin_))
    shrunk = np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return where, offset, shrunk


def pools(batches: Iterator[pa.RecordBatch], size: int = POOL) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in as few as hold ``size`` bytes each, whatever their number of rows was."""
    held, bytes_ = [], 0
    for batch in batches:
        held.append(batch)
        bytes_ += batch.nbytes
        if bytes_ >= size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, bytes_ = [], 0
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = attention_cost) -> DataFrame:
    """Place every text of ``docs`` in a sequence.

    Returns a row for each piece: ``sequence_id``, ``capacity`` (its length),
    ``position`` (where the piece begins in it), ``doc_id``, ``start`` (where
    it begins in the text), ``length`` and ``text``. A text longer than the
    largest capacity is cut into pieces of that length and a rest. A null or
    empty text needs no room: its row has no sequence. Repeated rows are packed
    as often as they occur. Nothing is shuffled.
    """
    largest = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in pools(batches):
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = np.maximum(1, -(-sizes // largest))
            row = np.repeat(np.arange(len(sizes)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * largest
            length = np.minimum(largest, sizes[row] - start)
            pieces = texts.take(pa.array(np.flatnonzero(parts == 1)))
            if (parts > 1).any():
                cut = [t[k:k + largest] for t in texts.take(pa.array(np.flatnonzero(parts > 1))).to_pylist()
                       for k in range(0, len(t), largest)]
                order = np.argsort(np.concatenate([np.flatnonzero(parts[row] == 1), np.flatnonzero(parts[row] > 1)]))
                pieces = pa.concat_arrays([pieces, pa.array(cut, pieces.type)]).take(pa.array(order))
            full = np.flatnonzero(length)
            where, offset, capacity = best_fit(length[full], capacities, cost)
            place = np.zeros((3, len(row)), np.int64)
            place[:, full] = first + where, capacity[where] if len(where) else 0, offset
            empty = length == 0
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(p, mask=empty) for p in place], batch.column(0).take(pa.array(row)), pa.array(start),
                 pa.array(length), pieces],
                ["sequence_id", "capacity", "position", "doc_id", "start", "length", "text"])
            first += len(capacity)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        run, "sequence_id bigint, capacity bigint, position bigint, doc_id bigint, start bigint, length bigint, text string")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents packed into training sequences."""
    return pack(read_table(spark, base_dir, "documents"))
