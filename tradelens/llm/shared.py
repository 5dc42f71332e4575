"""Helpers of the text operators: stored intermediates and vectorised words.

Texts reach Python tasks as Arrow batches. ``blocks`` cuts a batch into
``Block``s of about a megabyte (a longer text is a block of its own), and a
block answers questions about all of its texts with a few numpy passes over
their UTF-8 bytes: where words and lines are, and 64-bit hashes of any span.

A word is a longest run of characters other than space and U+0009 to U+000D.
These are all single bytes in UTF-8, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tradelens.session import new_run_id, shared_path
from tradelens.sources.tables import table_path

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 14

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = np.uint64(2**31 - 1)
_BASES = (1_268_430_931, 794_511_263)


def _reduced(x: np.ndarray) -> np.ndarray:
    """Numbers below 2^62 modulo the prime."""
    for _ in range(2):
        x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _powers(base: int, n: int) -> np.ndarray:
    out, size = np.ones(max(n, 1), np.uint64), 1
    while size < n:
        more = min(size, n - size)
        out[size:size + more] = _reduced(out[:more] * np.uint64(pow(base, size, int(_PRIME))))
        size += more
    return out


class _Powers:
    """Powers of the hash bases and of their inverses, grown to the longest block seen."""

    size = 0
    known: list[tuple[np.ndarray, np.ndarray]] = []

    @classmethod
    def upto(cls, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if cls.size < n:
            cls.size = max(n, BLOCK_BYTES + 1)
            cls.known = [(_powers(b, cls.size), _powers(pow(b, -1, int(_PRIME)), cls.size)) for b in _BASES]
        return [(up[:n], down[:n]) for up, down in cls.known]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block:
    """The texts of some consecutive rows as one byte array with row offsets."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.rows = len(offsets) - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes of each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and where each row's words begin."""
        n = len(self.data)
        gap = SPACE[self.data]
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        before[edges] = True
        after[edges - 1] = True
        starts = np.flatnonzero(~gap & before)
        ends = np.flatnonzero(~gap & after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (text between newlines) and the row it is in."""
        breaks, every = np.flatnonzero(self.data == 10), np.arange(self.rows)
        row = np.searchsorted(self.offsets, breaks, "right") - 1
        rows = np.concatenate([every, row])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])[np.argsort(rows, kind="stable")]
        order = np.argsort(np.concatenate([row, every]), kind="stable")
        return starts, np.concatenate([breaks, self.offsets[1:]])[order], np.sort(rows)

    def hasher(self, data: np.ndarray | None = None):
        """A function giving the hash of each span [start, end) of the bytes."""
        data = (self.data if data is None else data).astype(np.uint64) + np.uint64(1)
        sums = []
        for up, down in _Powers.upto(len(data) + 1):
            # Sums stay below 2^62: of whole products in blocks of the usual size, of reduced ones in longer texts.
            terms = data * up[:-1]
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(terms if len(data) <= 1 << 22 else _reduced(terms), out=total[1:])
            sums.append((total, down))

        def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            high, low = (_reduced(_reduced(total[ends] - total[starts]) * down[starts]) for total, down in sums)
            return mix(mix((high << np.uint64(31)) | low) + (ends - starts).astype(np.uint64))

        return spans


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """An Arrow column of texts, in blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        to = min(to, at + BLOCK_ROWS, len(texts))
        yield Block(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps read the stored columns they need; a lost executor costs a
    re-read, and no step computes ``df`` again. Needs shared storage that every
    executor sees, as ``spark.checkpoint.dir`` names it on a cluster.
    """
    spark = df.sparkSession
    path = shared_path(spark, "llm", f"{name}-{new_run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
