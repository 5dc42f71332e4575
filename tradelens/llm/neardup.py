"""Near-duplicate documents by MinHash.

A document's set holds the hashes of its distinct five-word shingles. One hash
pass gives all minima: the hash range is cut into bins, the smallest hash in
each bin is kept, and a bin without one borrows the value of the first filled
bin in an order of its own (so borrowed values agree as often as the sets do).
Groups of bins form bands, and documents whose band agrees share a bucket. Each
document is first compared with one other, which makes most groups whole.
Buckets that still hold several groups then compare all pairs of different
groups, so documents that share much text without being linked hide no link.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.graph import components
from tradelens.llm.shared import LOWER, Block, blocks, mix, read_table, stored

SHINGLE_WORDS = 5
#: Documents are linked from this percentage of shared shingles (of all that either has).
SIMILAR_PERCENT = 75
BINS = 128
#: Bins in a band: two sets as similar as the limit miss each other in all 32 bands once in 200,000 times.
BAND_BINS = 4
#: Shingles in one part of a bucket. Two parts are compared in one task.
PART_SHINGLES = 1 << 21
#: What a document adds to its part besides its shingles, so that short ones do not crowd it.
DOCUMENT_SHINGLES = 500

_ODD = np.uint64(0xD6E8FEB86659FD93)
_ORDER = np.stack([np.random.default_rng([8, b]).permutation(BINS) for b in range(BINS)])
_HIGH = np.uint64(16)


def shingles(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle, A to Z lower-cased; fewer words than ``size`` make one shingle."""
    starts, ends, at = block.words()
    keys = block.hasher(LOWER[block.data])(starts, ends)
    words = np.diff(at)
    row = np.repeat(np.arange(block.rows), words)
    short = np.flatnonzero((words > 0) & (words < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = words[short] > k
        whole[more] = whole[more] * _ODD + keys[at[short[more]] + k]
    whole = mix(whole * _ODD + words[short].astype(np.uint64))
    if len(keys) < size:
        return whole, short
    long = np.zeros(len(keys) - size + 1, np.uint64)
    for k in range(size):
        long = long * _ODD + keys[k:len(keys) - size + 1 + k]
    inside = row[size - 1:] == row[:len(row) - size + 1]
    return np.concatenate([mix(long[inside]), whole]), np.concatenate([row[:len(long)][inside], short])


def distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes (their upper 48 bits) in ascending order within each row, and the rows."""
    bits = np.uint64(max(1, int(rows - 1).bit_length()))
    keys = np.sort((row.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys << bits) >> _HIGH, (keys >> (np.uint64(64) - bits)).astype(np.int64)


def minima(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """One-permutation minima of each row, empty bins filled from others."""
    out = np.zeros((rows, BINS), np.uint64)
    filled = np.zeros((rows, BINS), bool)
    bins = (values >> np.uint64(48 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(row * BINS + bins) != 0])) if len(row) else row
    out[row[first], bins[first]] = values[first]
    filled[row[first], bins[first]] = True
    r, b = np.nonzero(~filled & filled.any(1)[:, None])
    source = out.copy()
    for k in range(BINS):
        if not len(r):
            break
        found = filled[r, _ORDER[b, k]]
        out[r[found], b[found]] = source[r[found], _ORDER[b[found], k]]
        r, b = r[~found], b[~found]
    return out


def _set_ids(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """128 bits that name each row's set, whatever the order of its shingles."""
    ends = np.searchsorted(row, np.arange(rows + 1))
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)))]) for salt in (1, 1 << 60)]
    return np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], 1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _agreement(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Bins in which the marks of two columns agree, row by row."""
    sides = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), BINS) for x in (a, b)]
    return (sides[0] == sides[1]).sum(1)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, size and name of the shingle set, a hash for each band and a byte for each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                values, row = distinct(*shingles(b), b.rows)
                sizes = np.bincount(row, minlength=b.rows)
                least = minima(values, row, b.rows)
                bands = least.reshape(b.rows, -1, BAND_BINS)
                keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
                for k in range(BAND_BINS):
                    keys = mix(keys * _ODD + bands[:, :, k])
                flat = pa.array(keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, b.rows), pa.array(sizes, pa.int64()),
                     _binary(_set_ids(values, row, b.rows)),
                     pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, keys.shape[1], dtype=np.int32), flat),
                     _binary(least.astype(np.uint8))],
                    ["doc_id", "n_shingles", "set_id", "bands", "marks"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, marks binary")


def _star(members: DataFrame) -> DataFrame:
    """For each node ``b`` the first node ``a`` of a bucket, the one it shares most buckets with."""
    hubs = members.groupBy("band").agg(F.min("node").alias("a"))
    shared = members.join(hubs, "band").where("a < node").groupBy("a", "node").agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy("node").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", F.col("node").alias("b"))


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs in which enough bins agree for the sets to be similar."""
    side = lambda node, marks, n: classes.select(F.col("node").alias(node), F.col("marks").alias(marks), F.col("n_shingles").alias(n))
    both = (pairs.join(side("a", "x", "n"), "a").join(side("b", "y", "k"), "b")
            .select("a", "b", "x", "y", F.least("n", "k").alias("size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = _agreement(batch.column(2), batch.column(3)) * 100
            yield batch.select([0, 1]).filter(pa.array(equal >= _least(percent, batch.column(4).to_numpy()) * BINS))

    return both.mapInArrow(run, "a bigint, b bigint")


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, shingles (row after row) and sizes of the sets of some texts."""
    names, values, sizes = [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for b in blocks(texts):
        v, r = distinct(*shingles(b), b.rows)
        names.append(_set_ids(v, r, b.rows))
        values.append(v)
        sizes.append(np.bincount(r, minlength=b.rows))
    return np.concatenate(names), np.concatenate(values), np.concatenate(sizes)


def _named(names: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Which sets have the wanted names."""
    return np.array([n.tobytes() == x for n, x in zip(names, wanted.to_pylist())], bool)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose full sets are similar enough."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    both = (pairs.join(texts.withColumnsRenamed({"id": "a_doc", "text": "a_text"}), "a_doc")
            .join(texts.withColumnsRenamed({"id": "b_doc", "text": "b_text"}), "b_doc")
            .select("a", "b", "a_set", "b_set", "a_text", "b_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, linked = 0, []
            while at < batch.num_rows:
                size = min(256, batch.num_rows - at)
                sides = []
                for k in (2, 3):
                    names, values, sizes = _sets(batch.column(k + 2).slice(at, size))
                    sides.append((_named(names, batch.column(k).slice(at, size)), values, sizes))
                (ok_a, a, na), (ok_b, b, nb) = sides
                pair = np.concatenate([np.repeat(np.arange(size), na), np.repeat(np.arange(size), nb)])
                keys = np.sort((pair.astype(np.uint64) << np.uint64(48)) | np.concatenate([a, b]))
                both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)).astype(np.int64), minlength=size)
                linked.append(ok_a & ok_b & (100 * both >= percent * (na + nb - both)))
                at += size
            yield batch.select([0, 1]).filter(pa.array(np.concatenate(linked) if linked else np.zeros(0, bool)))

    return both.mapInArrow(run, "a bigint, b bigint").distinct()


_TILE = "band bigint, i int, j int, at int, node bigint, part bigint, n_shingles bigint, marks binary, bands array<bigint>"


def _tiles(members: DataFrame, joined: DataFrame, classes: DataFrame) -> DataFrame:
    """The nodes of buckets that hold several groups, dealt so that every pair of a bucket meets.

    A large bucket is cut into parts. Tile ``i``, ``j`` of it holds these two,
    so no task gets more than two parts, however large a bucket is.
    """
    known = members.join(joined, "node", "left").select("band", "node", "n_shingles", F.coalesce("component", "node").alias("part"))
    mixed = (known.groupBy("band").agg(F.min("part").alias("lo"), F.max("part").alias("hi"),
                                       F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES).alias("size"))
             .where("lo <> hi").select("band", F.ceil(F.col("size") / PART_SHINGLES).cast("int").alias("parts")))
    dealt = (known.join(mixed, "band").withColumn("at", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
    return dealt.drop("n_shingles").join(classes.select("node", "n_shingles", "marks", "bands"), "node").select(
        "band", F.least("at", "other").alias("i"), F.greatest("at", "other").alias("j"), "at", "node", "part",
        "n_shingles", "marks", "bands")


def _likely(tile: pa.Table, part: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a tile, each with later rows of other groups that it may be linked to.

    Changes to ``part`` count from the next row on. A pair that shares several
    buckets belongs to that of its first common band.
    """
    n, band = len(part), tile["band"][0].as_py()
    at, sizes = tile["at"].to_numpy(), tile["n_shingles"].to_numpy()
    place = at if tile["i"][0].as_py() < tile["j"][0].as_py() else np.arange(n)
    marks = np.frombuffer(b"".join(tile["marks"].to_pylist()), np.uint8).reshape(n, BINS)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    for k in range(n):
        small, large = np.minimum(sizes, sizes[k]), np.maximum(sizes, sizes[k])
        others = np.flatnonzero((place > place[k]) & (part != part[k]) & (100 * small >= percent * large))
        others = others[100 * (marks[others] == marks[k]).sum(1) >= _least(percent, small[others]) * BINS]
        if len(others):
            first = (bands[others] == bands[k]).argmax(1)
            others = others[bands[k][first] == band]
        if len(others):
            yield k, others


def _links_within(tile: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of a tile, found on the full sets."""
    names, values, sizes = _sets(tile["text"].combine_chunks())
    at = np.concatenate([[0], np.cumsum(sizes)])
    right = _named(names, tile["set_id"])
    ids = np.unique(values, return_inverse=True)[1]
    node, part = tile["node"].to_numpy(), tile["part"].to_numpy().copy()
    seen, a, b = np.zeros(len(values), bool), [], []
    for k, others in _likely(tile, part, percent):
        if not right[k]:
            continue
        own = ids[at[k]:at[k + 1]]
        seen[own] = True
        for o in others[right[others]]:
            if part[o] != part[k]:
                both = np.count_nonzero(seen[ids[at[o]:at[o + 1]]])
                if 100 * both >= percent * (sizes[k] + sizes[o] - both):
                    a.append(node[k])
                    b.append(node[o])
                    part[part == part[o]] = part[k]
        seen[own] = False
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _hidden_links(tiles: DataFrame, names: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share a bucket. Only nodes that may have one are looked up with their texts."""

    def likely(tile: pa.Table) -> pa.Table:
        wanted = np.zeros(len(tile), bool)
        for k, others in _likely(tile, tile["part"].to_numpy(), percent):
            wanted[k] = wanted[others] = True
        return tile.filter(pa.array(wanted))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text")
    found = tiles.groupBy("band", "i", "j").applyInArrow(likely, _TILE).join(names, "node").join(texts, "doc")
    return found.groupBy("band", "i", "j").applyInArrow(lambda tile: _links_within(tile, percent), "a bigint, b bigint")


def _least(percent: int, sizes: np.ndarray) -> np.ndarray:
    """Percentage of equal bins below which sets, the smaller of ``sizes`` shingles, are not similar enough.

    Six standard deviations below the limit. A small set fills few bins of its own,
    so its estimate is rough; below some 20 shingles no pair is ruled out.
    """
    return percent - 6 * (percent * (100 - percent) / np.clip(sizes, 1, BINS)) ** 0.5


def linked(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every node that a confirmed link ties to another.

    First each node is compared with one that begins a bucket. Most groups are
    whole after that. Then all pairs of different groups that still share a
    bucket are compared, by their bins and, where these leave it open, in full.
    """
    bands = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(bands.join(shared, "band"), "buckets")
    names = classes.where("doc is not null").select("node", "doc", "set_id")
    near = _estimated(_star(members), classes, percent)
    joined = components(_confirmed(near.join(names.toDF("a", "a_doc", "a_set"), "a").join(names.toDF("b", "b_doc", "b_set"), "b"),
                                   docs, percent))
    hidden = _hidden_links(_tiles(members, joined, classes), names, docs, percent)
    return components(joined.toDF("a", "b").union(hidden))


def group(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    Returns for each row of ``docs`` its ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id in its group) and ``kept`` (whether
    that is its own id). Texts with equal sets are compared once, for all of
    them. A null text, or one without words, is a group of its own; rows that
    share an id are told apart by their texts, and a null id is never the
    smallest one.
    """
    prints = stored(sketches(docs), "sketches")
    classes = stored(prints.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("marks").alias("marks"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    found = linked(classes, docs, percent)
    firsts = found.join(classes.select("node", "doc"), "node")
    firsts = firsts.join(firsts.groupBy("component").agg(F.min("doc").alias("least")), "component").select("node", "least")
    named = (classes.select("set_id", "node", "doc").join(firsts, "node", "left")
             .select("set_id", F.coalesce("least", "doc").alias("least")))
    return (prints.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_first(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents that ``group`` keeps, one of each group, with all their columns.

    Rows that share an id stay or go together, so none is lost with another's copy.
    """
    kept = group(docs, percent).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].cast("bigint").eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return group(read_table(spark, base_dir, "documents"))
