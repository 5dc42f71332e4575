"""Quality rules: fixed rules first, then boosted trees over document statistics.

``statistics`` measures whole texts. ``train`` fits gradient-boosted trees to
labelled documents: each tree is grown on binned statistics, and a statistic
may be constrained so that more of it never makes a document look better.
The fitted trees are flattened into node arrays, so a task scores a whole
batch of documents by stepping all of them down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared import SPACE, Block, blocks, mix, read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Most labelled documents used for training, taken by lowest hash of their id.
TRAINING_ROWS = 20_000
#: Documents whose estimated chance of being good is lower are rejected.
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics the trees see, with +1 or -1 where quality may only rise or fall with them.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "distinct_word_share": 0,
}
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_BYTES = np.arange(256)
CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
#: First bytes of the characters of words.
LETTERS = ((_BYTES & 0xC0) != 0x80) & ~SPACE


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys of each row."""
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows[first], minlength=n)


def measure(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts and the trees' statistics of every text of a block."""
    n, row_salt = block.rows, mix(np.arange(1, block.rows + 1, dtype=np.uint64))
    starts, ends, at = block.words()
    words = np.diff(at)
    row = np.repeat(np.arange(n), words)
    spans = block.hasher()
    keys = spans(starts, ends) ^ row_salt[row]
    repeated = np.zeros(len(keys), bool)
    if len(keys) > 2:
        inside = row[2:] == row[:-2]
        triples = mix(keys[:-2] * np.uint64(3) + mix(keys[1:-1] * np.uint64(5) + mix(keys[2:])))
        hit = np.flatnonzero(inside)
        hit = hit[_repeats(triples[hit])]
        for k in range(3):
            repeated[hit + k] = True
    line_from, line_to, line_row = block.lines()
    filled = np.searchsorted(starts, line_from) < np.searchsorted(starts, line_to)
    line_row = line_row[filled]
    lines = np.bincount(line_row, minlength=n)
    line_keys = spans(line_from[filled], line_to[filled]) ^ row_salt[line_row]
    counts = {
        "n_words": words,
        "word_chars": block.per_row(LETTERS[block.data]),
        "n_symbols": block.per_row(SYMBOLS[block.data]),
        "n_dup_lines": lines - _distinct(line_keys, line_row, n),
        "n_repeat_words": np.bincount(row[repeated], minlength=n),
    }
    some, chars = np.maximum(words, 1), np.maximum(counts["word_chars"], 1)
    features = np.stack([
        np.log1p(words), chars / some, counts["n_symbols"] / some,
        counts["n_dup_lines"] / np.maximum(lines, 1), counts["n_repeat_words"] / some,
        block.per_row(CAPITALS[block.data]) / chars, block.per_row(DIGITS[block.data]) / chars,
        _distinct(keys, row, n) / some,
    ], 1)
    return counts, features


@dataclass
class Trees:
    """Boosted trees as parallel node arrays; a leaf points to itself.

    ``roots`` holds each tree's first node; a document goes left when its
    statistic is at most the node's threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Sum of the values of the leaves that each row of ``x`` ends in."""
        rows = np.arange(len(x))[:, None]
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        for _ in range(self.depth):
            left = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(left, self.left[node], self.right[node])
        return self.value[node].sum(1)

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Estimated chance of being good, for each row of ``x``."""
        return 1 / (1 + np.exp(-self.base - self.leaves(x)))


def train(x: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 40, depth: int = 3,
          rate: float = 0.3, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Fit boosted trees with logistic loss on binned statistics.

    A split on a constrained statistic is taken only if its sides' values lie
    in the demanded order, and the middle of the two then bounds all values
    below, so the order holds for the whole tree and for the sum of trees.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)
    share = np.clip(good.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(x), base)
    nodes: list[list] = []
    roots = []

    def leaf(g, h, low, high):
        return float(np.clip(-g / (h + ridge), low, high))

    def grow(rows, level, low, high):
        at = len(nodes)
        g, h = slope[rows], curve[rows]
        nodes.append([0, np.inf, at, at, rate * leaf(g.sum(), h.sum(), low, high)])
        best = None
        if level < depth and len(rows) > 1:
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                b = binned[rows, f]
                gl = np.cumsum(np.bincount(b, g, len(e) + 1))[:-1]
                hl = np.cumsum(np.bincount(b, h, len(e) + 1))[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                vl, vr = np.clip(-gl / (hl + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
                gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g.sum() ** 2 / (h.sum() + ridge)
                gain[(hl < least * 0.05) | (hr < least * 0.05) | (signs[f] * (vr - vl) < 0)] = 0
                k = int(gain.argmax())
                if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
                    best = gain[k], f, k, vl[k], vr[k]
        if best:
            _, f, k, vl, vr = best
            mid, goes = (vl + vr) / 2, binned[rows, f] <= k
            a, b = ((low, mid), (mid, high)) if signs[f] > 0 else ((mid, high), (low, mid)) if signs[f] else ((low, high),) * 2
            left, right = grow(rows[goes], level + 1, *a), grow(rows[~goes], level + 1, *b)
            nodes[at] = [f, edges[f][k], left, right, 0.0]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - good, p * (1 - p)
        first = len(nodes)
        roots.append(grow(np.arange(len(x)), 0, -10.0, 10.0))
        score += flat(nodes, [first], depth, 0.0).leaves(x)
    return flat(nodes, roots, depth, base)


def flat(nodes: list[list], roots: list[int], depth: int, base: float) -> Trees:
    """Node records as parallel arrays."""
    feature, threshold, left, right, value = zip(*nodes)
    return Trees(np.array(feature), np.array(threshold, float), np.array(left), np.array(right),
                 np.array(value, float), np.array(roots), depth, base)


def _measured(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    parts = [measure(b) for b in blocks(texts)]
    if not parts:
        return {c: np.zeros(0, np.int64) for c in COUNTS}, np.zeros((0, len(FEATURES)))
    return {c: np.concatenate([p[0][c] for p in parts]) for c in COUNTS}, np.concatenate([p[1] for p in parts])


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    words = counts["n_words"]
    return (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees | None:
    """Train on at most ``most`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is
    bounded, so it is sent to every task and its statistics to the driver. An
    id with several texts counts once. Without labels of both kinds there is
    nothing to learn and the result is None.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pa.array(list(_measured(b.column(2))[1]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1).cast(pa.int32()), x], ["doc_id", "quality", "x"])

    rows = (texts.mapInArrow(run, "doc_id bigint, quality int, x array<double>")
            .groupBy("doc_id").agg(F.min(F.struct("quality", "x")).alias("s")).select("s.*").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    return train(np.stack(rows["x"]), (rows["quality"] > 0).to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, the counts, ``base_failed`` (too few words, or too many
    of them in repeated three-word windows), ``good_chance`` by the trees (null
    without trees) and ``kept``. A null or empty text has no words and fails.
    Repeated rows each get their verdict.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS)
              + ", base_failed boolean, kept boolean, good_chance double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, x = _measured(b.column(1))
            failed = _base_failed(counts)
            chance = trees.chance(x) if trees else np.ones(len(x))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(counts[c], pa.int64()) for c in COUNTS], pa.array(failed),
                 pa.array(~failed & (chance >= keep_from)),
                 pa.array(chance) if trees else pa.nulls(len(x), pa.float64())],
                ["doc_id", *COUNTS, "base_failed", "kept", "good_chance"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame, trees: Trees | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, x = _measured(b.column(at))
            kept = ~_base_failed(counts)
            if trees:
                kept &= trees.chance(x) >= keep_from
            yield b.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict of every stored document, by trees trained on the stored labels."""
    docs = read_table(spark, base_dir, "documents")
    return judge(docs, fit(docs, read_table(spark, base_dir, "labels")))
