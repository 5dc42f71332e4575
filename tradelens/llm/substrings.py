"""Removal of byte strings that already occur earlier in the corpus.

A string of ``length`` bytes goes where it also starts earlier (in a document
with a smaller id, or earlier in the same one). To find equal strings without
sorting all suffixes in one place, each string is sent where the smallest hash
of its short pieces leads: equal strings have equal pieces, so they meet.
Neighbouring strings mostly share that piece and travel as one segment.
Segments nobody else has are done. Copies of a whole segment collapse into the
earliest one before and after the shuffle, so a passage with millions of copies
costs one row for each task. What remains, different segments that share a
piece, is compared byte by byte in a suffix array (``suffixes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.shared import Block, blocks, mix, read_table, stored
from tradelens.llm.suffixes import repeats

LENGTH = 100
PIECE = 32
#: Most strings in one segment; longer periodic stretches are cut, which loses nothing.
SEGMENT = 2048
SUFFIX_BYTES = 1 << 20


def _doc_id(doc_id: Column, text: Column) -> Column:
    """The document's id; rows without one get large ones by their texts, so they are told apart."""
    return F.coalesce(doc_id.cast("bigint"), F.xxhash64(F.lit(3), text).bitwiseOR(2**62).bitwiseAND(2**63 - 1))


def _tie(text: Column) -> Column:
    """Tells rows that share an id apart by their texts."""
    return F.coalesce(F.xxhash64(text).bitwiseAND(0xFFFF), F.lit(0)).cast("int")


def _texts_by_id(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_id(F.col("doc_id"), F.col("text")).alias("id"), _tie(F.col("text")).alias("tie"), "text", "doc_id")


def segments(block: Block, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Key, content hash, row, start, end and self-likeness of every segment of a block.

    Start and end are bytes of the row; the strings of a segment start from
    ``start`` to ``end - length``. It is like itself if its piece recurs in it.
    """
    n, width = len(block.data), length - PIECE + 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int, int, bool))
    spans = block.hasher()
    at = np.arange(n - PIECE + 1)
    piece = spans(at, at + PIECE)
    least, size = piece, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    sizes = np.diff(block.offsets)
    full = np.flatnonzero(sizes >= length)
    inside = np.zeros(len(least) + 1, np.int8)
    inside[block.offsets[full]] += 1
    inside[block.offsets[full] + sizes[full] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= begins[1:] | ~inside[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(last) + 1
    if (stop - start > SEGMENT).any():
        parts = -(-(stop - start) // SEGMENT)
        which = np.repeat(np.arange(len(start)), parts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = start[which] + nth * SEGMENT
        stop = np.minimum(start + SEGMENT, stop[which])
    key, end = least[start], stop - 1 + length
    pieces = end - start - PIECE + 1
    first = np.cumsum(pieces) - pieces
    index = np.arange(pieces.sum()) + np.repeat(start - first, pieces)
    own = np.add.reduceat(piece[index] == np.repeat(key, pieces), first) > 1 if len(start) else np.zeros(0, bool)
    row = np.searchsorted(block.offsets, start, "right") - 1
    offset = block.offsets[row]
    return key, spans(start, end), row, start - offset, end - offset, own


def _segment_table(docs: DataFrame, length: int) -> DataFrame:
    """Every segment, with ``again`` where its batch holds an earlier copy."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for b in blocks(batch.column(2)):
                key, content, row, start, end, own = segments(b, length)
                found.append((key, content, row + b.first, start, end, own))
            if not found:
                continue
            key, content, row, start, end, own = map(np.concatenate, zip(*found))
            ids, ties = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            by_id = np.lexsort((ties, ids))
            rank = np.empty(len(ids), np.int64)
            moved = (np.diff(ids[by_id]) != 0) | (np.diff(ties[by_id]) != 0)
            rank[by_id] = np.concatenate([[0], np.cumsum(moved)]) if len(ids) else by_id
            place = (rank[row] << 40) | start
            both = key ^ mix(content)
            order = np.lexsort((place, both))
            new = np.concatenate([[True], both[order][1:] != both[order][:-1]]) if len(order) else order.astype(bool)
            earliest = place[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else place
            again = np.zeros(len(key), bool)
            again[order] = place[order] != earliest
            key = np.where(again, mix(place.astype(np.uint64)), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(np.where(again, 0, content.view(np.int64))), pa.array(ids[row]),
                 pa.array(ties[row]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(again), pa.array(own)], ["key", "content", "id", "tie", "start", "stop", "again", "own"])

    return _texts_by_id(docs).drop("doc_id").mapInArrow(
        run, "key bigint, content bigint, id bigint, tie int, start int, stop int, again boolean, own boolean")


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """Segments to remove (``key`` null) and segments whose strings must be compared."""
    copies = Window.partitionBy("key", "content").orderBy("id", "tie", "start")
    alike = Window.partitionBy("key")
    return (_segment_table(docs, length)
            .withColumn("nth", F.rank().over(copies))
            .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
            .withColumn("gone", F.col("again") | (F.col("nth") > 1))
            .where("gone or mixed or own")
            .select(F.when(~F.col("gone"), F.col("key")).alias("key"), "id", "tie", "start", "stop"))


def _by_document(marks: DataFrame, *fields: str) -> DataFrame:
    return marks.groupBy("id").agg(F.collect_list(F.struct("tie", "start", "stop", *fields)).alias("marks"))


def _own(ties: pa.Array, marks: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Row and content of the marks meant for each row's own text."""
    if not len(marks):
        return np.zeros(0, int), marks.flatten()
    counts = np.asarray(marks.value_lengths().fill_null(0))
    row, flat = np.repeat(np.arange(len(marks)), counts), marks.flatten()
    right = flat.field("tie").to_numpy() == ties.to_numpy()[row]
    return row[right], flat.filter(pa.array(right))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each marked segment."""
    for batch in batches:
        row, flat = _own(batch.column(1), batch.column(3))
        data = {r: batch.column(2)[int(r)].as_py().encode() for r in np.unique(row)}
        start, stop = flat.field("start"), flat.field("stop")
        cut = [data[r][a:b] for r, a, b in zip(row, start.to_pylist(), stop.to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [flat.field("key"), batch.column(0).take(pa.array(row)), flat.field("tie"), start, pa.array(cut, pa.binary())],
            ["key", "id", "tie", "start", "bytes"])


def _compared(length: int):
    """Finds repeated strings in segments that arrive ordered by key and place."""

    def look(rows: pa.Table) -> pa.RecordBatch:
        data = rows.column("bytes").combine_chunks()
        sizes = np.asarray(pa.compute.binary_length(data)).astype(np.int64)
        text = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(text))
        hit = repeats(text, left >= length, length)
        new = hit.copy()
        new[1:] &= ~hit[:-1] | (left[:-1] == length)
        last = hit.copy()
        last[:-1] &= new[1:] | ~hit[1:]
        start, stop = np.flatnonzero(new), np.flatnonzero(last) + length
        row = np.searchsorted(ends, start, "right")
        shift = rows.column("start").to_numpy()[row] - (ends - sizes)[row]
        return pa.RecordBatch.from_arrays(
            [rows.column("id").combine_chunks().take(pa.array(row)), rows.column("tie").combine_chunks().take(pa.array(row)),
             pa.array((start + shift).astype(np.int32)), pa.array((stop + shift).astype(np.int32))],
            ["id", "tie", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            at = 0
            keys = batch.column(0).to_numpy()
            lengths = np.cumsum(np.asarray(pa.compute.binary_length(batch.column(4))))
            turns = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and len(keys) and held[-1].column(0)[-1].as_py() != keys[0]:
                turns = np.concatenate([[0], turns])
            for turn in turns:
                so_far = size + (lengths[turn - 1] if turn else 0) - (lengths[at - 1] if at else 0)
                if so_far >= SUFFIX_BYTES:
                    yield look(pa.Table.from_batches([*held, batch.slice(at, turn - at)]))
                    held, size, at = [], 0, turn
            if at < len(keys):
                held.append(batch.slice(at))
                size += lengths[-1] - (lengths[at - 1] if at else 0)
        if held:
            yield look(pa.Table.from_batches(held))

    return run


def _removed(docs: DataFrame, length: int) -> DataFrame:
    """Every span to remove: ``id``, ``tie``, ``start`` and ``stop``; spans may overlap."""
    marks = stored(_marks(docs, length), "segments")
    segments_of = _texts_by_id(docs).join(_by_document(marks.where("key is not null"), "key"), "id").select(
        "id", "tie", "text", "marks")
    compared = (segments_of.mapInArrow(_texts, "key bigint, id bigint, tie int, start int, bytes binary")
                .repartition("key").sortWithinPartitions("key", "id", "tie", "start")
                .mapInArrow(_compared(length), "id bigint, tie int, start int, stop int"))
    return marks.where("key is null").select("id", "tie", "start", "stop").union(compared)


def _masks(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each row's bytes and which of them are removed."""
    row, flat = _own(batch.column(1), batch.column(3))
    start, stop = (flat.field(c).to_numpy() for c in ("start", "stop"))
    ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
    for k, text in enumerate(batch.column(2)):
        data = (text.as_py() or "").encode()
        own = slice(ends[k], ends[k + 1])
        depth = np.bincount(start[own], minlength=len(data) + 1) - np.bincount(stop[own], minlength=len(data) + 1)
        yield data, np.cumsum(depth[:-1]) > 0


def measure_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings leaves of every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed stretches) and ``kept_sha256`` of the remaining bytes. A null text
    is empty. Identical rows (same id and text) are one document stored twice
    and get the same result; other rows that share an id are ordered by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, gone in _masks(batch):
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            cols = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(4), *[pa.array(c, pa.int64()) for c in cols[:3]], pa.array(cols[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = _texts_by_id(docs).join(_by_document(_removed(docs, length)), "id", "left").select(
        "id", "tie", "text", "marks", F.col("doc_id").cast("bigint"))
    return spans.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without strings of ``length`` bytes that occur earlier; all rows and columns stay.

    A character of which any byte is removed goes as a whole. A null text stays
    null. For rows that share an id see ``measure_repeats``.
    """
    row = docs.select(F.struct("*").alias("row")).select(
        "row", _doc_id(F.col("row.doc_id"), F.col("row.text")).alias("id"), _tie(F.col("row.text")).alias("tie"))
    spans = row.join(_by_document(_removed(docs, length)), "id", "left").select("id", "tie", F.col("row.text").alias("text"), "marks", "row")
    others = [c for c in docs.columns if c != "text"]
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for known, (data, gone) in zip(batch.column(2).is_valid(), _masks(batch)):
                if gone.any():
                    data = np.frombuffer(data, np.uint8)
                    char = np.cumsum((data & 0xC0) != 0x80) - 1
                    data = data[np.bincount(char, gone)[char] == 0].tobytes()
                texts.append(data.decode() if known.as_py() else None)
            columns = batch.columns[4:]
            columns.insert(at, pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return spans.select("id", "tie", "text", "marks", *[F.col("row")[c].alias(f"c{k}") for k, c in enumerate(others)]).mapInArrow(
        run, docs.schema)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated 100-byte strings of the stored documents."""
    return measure_repeats(read_table(spark, base_dir, "documents"))
