"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text can be cut into pieces in many ways, which form a lattice: places in the
text are nodes, pieces that match are edges. ``sample`` draws several distinct
ways for each text, without replacement and in proportion to their probability.

Each set of segmentations carries a Gumbel-perturbed log-probability, the
largest among its members. A best-first search always opens the set with the
largest one. Following a path splits off, at each node, the set of all ways to
go on differently from there; its perturbed value is drawn below that of the
set it came from. The search therefore reaches complete segmentations in the
order of their own perturbed values. The value of the best set left unopened
gives each sample's inclusion probability, with which sums over all
segmentations can be estimated from the samples.

All texts of a block advance together, a piece at a time. Random numbers are
hashes of the document's id and the place in its text, so results do not
depend on how rows are distributed. Pieces do not span a space except at their
start, so each word's lattice is small.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared import Block, blocks, mix, read_table

SAMPLES = 2
#: Stands for a space, in texts and pieces; no UTF-8 text has this byte.
GAP = 0xFF
#: Log-weight of a single byte, the fallback where no piece is one.
BYTE_WEIGHT = -18.0
BLOCK_BYTES = 1 << 20
_FILTER_BITS = 22
#: The half of a step that names its edge.
EDGE = (1 << 32) - 1


def _grown(keys: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hashes of byte strings, each made longer by a byte."""
    keys = (keys ^ (data.astype(np.uint64) + np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


@dataclass
class Vocabulary:
    """Pieces as byte strings by id, with log-weights; ``bytes_from`` is the id of the byte 0.

    By the first bits of a string's hash, ``slot`` tells the first piece that it may be (-1
    for none), and ``more`` whether it may be the beginning of a longer one.
    """

    pieces: list[bytes]
    ids: np.ndarray
    weights: np.ndarray
    bytes_from: int

    def __post_init__(self):
        data, sizes = np.frombuffer(b"".join(self.pieces), np.uint8), np.array([*map(len, self.pieces)])
        first, keys, longer = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.uint64), np.arange(len(sizes))
        self.more = np.zeros(1 << _FILTER_BITS, bool)
        for size in range(1, sizes.max(initial=0) + 1):
            keys[longer] = _grown(keys[longer], data[first[longer] + size - 1])
            longer = longer[sizes[longer] > size]
            self.more[keys[longer] >> np.uint64(64 - _FILTER_BITS)] = True
        order = np.argsort(keys)
        self.keys, self.key_ids, self.key_weights = keys[order], self.ids[order], self.weights[order]
        slots, begins, together = np.unique(self.keys >> np.uint64(64 - _FILTER_BITS), return_index=True, return_counts=True)
        self.slot = np.full(1 << _FILTER_BITS, -1, np.int32)
        self.slot[slots] = begins
        self.together = int(together.max(initial=0))
        self.alone = np.isin(np.arange(256), [p[0] for p in self.pieces if len(p) == 1])
        self.longest = max(map(len, self.pieces), default=1)
        spelled = zip(self.ids.tolist(), (p.replace(bytes([GAP]), b" ") for p in self.pieces))
        self.by_id = dict(spelled) | {self.bytes_from + k: bytes([k]) for k in range(256)}
        self.spelling = pa.array([self.by_id.get(k, b"") for k in range(max(self.by_id) + 1)], pa.binary())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and the places of these pieces in ``key_ids``."""
        spot = self.slot[keys >> np.uint64(64 - _FILTER_BITS)]
        maybe = np.flatnonzero(spot >= 0)
        spot, keys = spot[maybe], keys[maybe]
        for _ in range(self.together - 1):
            spot += (self.keys[spot] != keys) & (spot + 1 < len(self.keys))
        hit = self.keys[spot] == keys
        return maybe[hit], spot[hit]


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model with byte fallback.

    Unigram models store the log-probability of each piece. Models of merged pairs
    store an order of merges instead; the weight of a piece then follows Zipf's law
    for its place in that order. A model without byte pieces is an error.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = [model.id_to_piece(i) for i in plain]
    use = [k for k, n in enumerate(names) if "\u2581" not in n[1:]]
    rank = np.arange(len(plain))[use]
    pieces = [names[k].replace("\u2581", "\0").encode().replace(b"\0", bytes([GAP])) for k in use]
    scores = np.array([model.get_score(i) for i in plain])
    merged = (scores == np.round(scores)).all()
    weights = -np.log(rank + 2.7) - np.log(np.log(len(plain) + 2.7)) if merged else scores[use]
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{model_file} has no byte pieces, so it can't encode every text")
    return Vocabulary(pieces, np.array(plain)[use], weights, model.piece_to_id("<0x00>"))


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that a segmentation came from, exactly."""
    return b"".join(map(vocabulary.by_id.__getitem__, ids)).decode()


class Lattice:
    """All matching pieces of the distinct words of a block, and the chance of each to follow where it starts.

    Most words of a text occur again, so each is looked up once. ``units`` are the
    places in the text where words begin. Every other array belongs to the distinct
    words, one after the other; ``node`` leads from each place of the text to these. A step of a
    path is one number: a place in the text and, in its lower half, an edge.
    """

    def __init__(self, block: Block, vocabulary: Vocabulary):
        n = len(block.data)
        data = np.where(block.data == 32, GAP, block.data).astype(np.uint8)
        begins = np.zeros(n + 1, bool)
        begins[block.offsets] = True
        begins[:-1] |= (data == GAP) | (data == 10)
        begins[1:] |= data == 10 if n else False
        self.units = np.flatnonzero(begins[:-1])
        sizes = np.diff(np.append(self.units, n))
        own, words = pd.factorize(block.hasher(data)(self.units, self.units + sizes))
        first = np.full(len(words), n)
        np.minimum.at(first, own, np.arange(len(own)))
        ends = np.cumsum(sizes[first])
        self.node = np.arange(n) + np.repeat((ends - sizes[first])[own] - self.units, sizes)
        sizes = sizes[first]
        n = int(sizes.sum())
        data = data[np.arange(n) + np.repeat(self.units[first] - (ends - sizes), sizes)]
        self.unit_end = np.repeat(ends.astype(np.int32), sizes)
        room = self.unit_end - np.arange(n, dtype=np.int32)
        at, keys = np.arange(n, dtype=np.int32), np.zeros(n, np.uint64)
        bare = np.flatnonzero(~vocabulary.alone[data]).astype(np.int32)
        as_byte = np.where(data[bare] == GAP, 32, data[bare].astype(int))
        found = [(bare, np.ones(len(bare), np.int32), vocabulary.bytes_from + as_byte, np.full(len(bare), BYTE_WEIGHT))]
        for size in range(1, vocabulary.longest + 1):
            inside = room[at] >= size
            at, keys = at[inside], keys[inside]
            if not len(at):
                break
            keys = _grown(keys, data[at + size - 1])
            hit, piece = vocabulary.find(keys)
            found.append((at[hit], np.full(len(hit), size, np.int32), vocabulary.key_ids[piece], vocabulary.key_weights[piece]))
            longer = vocabulary.more[keys >> np.uint64(64 - _FILTER_BITS)]
            at, keys = at[longer], keys[longer]
        # The longest pieces, which are the likeliest, come first at each node.
        start, size, ids, weight = (np.concatenate(x) for x in zip(*reversed(found)))
        order = np.argsort(start, kind="stable")
        self.start, self.ids, weight = start[order], ids[order], weight[order]
        self.end = self.start + size[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.start, minlength=n))])
        # Words end in a common last node, from which nothing follows.
        target = np.where(self.end == self.unit_end[self.start], n, self.end)
        mass = self._masses(weight, target, room)
        self.log_chance = weight + mass[target] - mass[self.start]
        self.sums = np.concatenate([[0.0], np.cumsum(np.exp(self.log_chance))])

    def _masses(self, weight: np.ndarray, target: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Log-mass of all ways from every node to the end of its word, from the ends backwards in all words at once."""
        mass = np.zeros(len(room) + 1)
        room = room.astype(np.min_scalar_type(room.max(initial=0)))
        by_room = np.argsort(room, kind="stable")
        cuts = np.cumsum(np.bincount(room))
        for a, b in zip(cuts[:-1], cuts[1:]):
            nodes = by_room[a:b]
            counts = self.first[nodes + 1] - self.first[nodes]
            at = np.cumsum(counts) - counts
            edges = np.arange(counts.sum()) + np.repeat(self.first[nodes] - at, counts)
            total = weight[edges] + mass[target[edges]]
            top = np.maximum.reduceat(total, at)
            mass[nodes] = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, counts)), at))
        return mass

    def walk(self, places: np.ndarray, draw) -> np.ndarray:
        """Steps drawn from each place of the text to the end of its word, in order."""
        taken, nodes = [np.zeros(0, np.int64)], self.node[places]
        while len(nodes):
            edge, last = self.first[nodes], self.first[nodes + 1] - 1
            low = self.sums[edge]
            drawn, on = low + draw(places) * (self.sums[last + 1] - low), np.flatnonzero(edge < last)
            while len(on):
                on = on[self.sums[edge[on] + 1] <= drawn[on]]
                edge[on] += 1
                on = on[edge[on] < last[on]]
            taken.append((places << 32) | edge)
            places, nodes = places + self.end[edge] - nodes, self.end[edge]
            open_ = nodes != self.unit_end[nodes - 1]
            places, nodes = places[open_], nodes[open_]
        return np.sort(np.concatenate(taken))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((mix(x) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def sample_block(block: Block, seeds: np.ndarray, vocabulary: Vocabulary, samples: int) -> Iterator[tuple]:
    """Row, number, ids, log-probability and inclusion probability of every sample.

    Perturbed values are kept as the log of exp(-value): smaller is better, and
    a set's value is its parent's plus an exponential step scaled by its mass.
    """
    grid = Lattice(block, vocabulary)
    rows = np.flatnonzero(np.diff(block.offsets))
    row_of = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    salt = seeds[row_of] + (np.arange(len(row_of)) - block.offsets[row_of]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    uses = mix(np.arange(4 * samples, dtype=np.uint64)).reshape(samples, 4)
    fresh = lambda turn, use: lambda places: _uniform(salt[places] + uses[turn, use])
    value = np.full(block.rows, np.inf)
    value[rows] = np.log(-np.log(_uniform(seeds[rows])))
    kept: list[list] = [[] for _ in range(block.rows)]
    open_sets: list[list] = [[] for _ in range(block.rows)]
    prefix = {int(r): np.zeros(0, int) for r in rows}
    starts = grid.units
    for turn in range(samples):
        steps = grid.walk(starts, fresh(turn, 0))
        cuts = np.searchsorted(steps >> 32, block.offsets)
        step = np.log(-np.log(fresh(turn, 1)(steps >> 32)))
        chance = grid.log_chance[steps & EDGE]
        rest = np.log(np.maximum(-np.expm1(np.minimum(chance, 0)), 1e-300))
        following = []
        for r in list(prefix):
            own = slice(cuts[r], cuts[r + 1])
            before, new = prefix.pop(r), steps[own]
            path = np.concatenate([before, new])
            logs = grid.log_chance[path & EDGE]
            kept[r].append((path, logs.sum()))
            mass = logs[:len(before)].sum() + np.cumsum(chance[own]) - chance[own] + rest[own]
            if len(new):
                worth = step[own] - mass
                most = samples - turn
                best_first = np.argpartition(worth, most)[:most] if len(worth) > most else np.arange(len(worth))
                for k in best_first[np.argsort(worth[best_first])].tolist():
                    if rest[cuts[r] + k] > -600:
                        open_sets[r].append((float(np.logaddexp(value[r], worth[k])), len(before) + k, path, (int(new[k]) & EDGE,)))
            if not open_sets[r]:
                value[r] = np.inf
                continue
            best = min(open_sets[r], key=lambda s: s[0])
            value[r] = best[0]
            if turn + 1 == samples:
                continue
            open_sets[r].remove(best)
            _, at, path, tried = best
            place, node = int(path[at]) >> 32, int(grid.start[path[at] & EDGE])
            ways = [e for e in range(grid.first[node], grid.first[node + 1]) if e not in tried]
            odds = np.exp(grid.log_chance[ways] - grid.log_chance[ways].max()).tolist()
            pick, split = _uniform(salt[place] + uses[turn, 2:]).tolist()
            edge = ways[min(bisect_right(list(accumulate(odds)), pick * sum(odds)), len(ways) - 1)]
            left = [e for e in ways if e != edge]
            if left:
                mass = grid.log_chance[path[:at] & EDGE].sum() + np.logaddexp.reduce(grid.log_chance[left])
                open_sets[r].append((float(np.logaddexp(value[r], log(-log(split)) - mass)), at, path, (*tried, edge)))
            prefix[r] = np.append(path[:at], (place << 32) | edge)
            end, word_end = int(grid.end[edge]), int(grid.unit_end[node])
            if end != word_end:
                following.append(np.array([place + end - node]))
            later = grid.units[np.searchsorted(grid.units, place + word_end - node):np.searchsorted(grid.units, block.offsets[r + 1])]
            following.append(later)
        starts = np.concatenate(following) if following else np.zeros(0, int)
    for r in range(block.rows):
        for k, (path, log_p) in enumerate(kept[r]):
            inclusion = 1.0 if np.isinf(value[r]) else float(-np.expm1(-np.exp(np.minimum(log_p + value[r], 700.0))))
            yield r, k + 1, grid.ids[path & EDGE], float(log_p), inclusion


def sample(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """Distinct segmentations of every text, most preferred first.

    Returns ``doc_id``, ``sample`` (from 1), ``pieces`` (ids), ``log_probability``,
    ``inclusion`` (probability to be among the samples) and ``exact``, whether the
    pieces decode to the text. A text with fewer
    segmentations has fewer rows; a null or empty one has none. Rows that
    repeat an id and a text get the same samples. ``model_file`` is read on the
    driver and its pieces are sent to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            seeds = mix(np.asarray(ids.fill_null(-1)).astype(np.int64).view(np.uint64))
            for b in blocks(batch.column(1), BLOCK_BYTES):
                found = list(sample_block(b, seeds[b.first:b.first + b.rows], vocabulary.value, samples))
                if not found:
                    continue
                row, number, pieces, log_p, inclusion = zip(*found)
                flat = np.concatenate(pieces).astype(np.int32)
                ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                _, places, spelled = vocabulary.value.spelling.take(pa.array(flat)).buffers()
                cuts, text = np.frombuffer(places, np.int32)[ends].tolist(), b.data.tobytes()
                exact = [spelled[i:j].to_pybytes() == text[b.offsets[r]:b.offsets[r + 1]]
                         for r, i, j in zip(row, cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.array(row) + b.first)), pa.array(number, pa.int32()), pa.ListArray.from_arrays(ends, pa.array(flat)),
                     pa.array(log_p), pa.array(inclusion), pa.array(exact)],
                    ["doc_id", "sample", "pieces", "log_probability", "inclusion", "exact"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, sample int, pieces array<int>, log_probability double, inclusion double, exact boolean")


def decoded(segmentations: DataFrame, model_file: str) -> DataFrame:
    """``segmentations`` with ``decoded``, the text that each list of ``pieces`` stands for; null for null."""
    vocabulary = segmentations.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.pandas_udf("string")
    def texts(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda ids: None if ids is None else decode(ids, vocabulary.value))

    return segmentations.withColumn("decoded", texts("pieces"))


def sampled_segmentations(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Segmentations of the stored documents; the model lies in the folder ``TOKENIZER_DIR`` unless named."""
    return sample(read_table(spark, base_dir, "documents"),
                  model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
