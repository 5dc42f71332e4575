"""Runs of repeated words against a plain search, on texts made up for the tests."""

import hashlib
import random

import numpy as np

from tradelens.llm import periodic


def plain(words):
    """Every run, by trying all periods at all places."""
    out = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    out.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in out.items())


def texts(seed=2, n=400):
    rng = random.Random(seed)
    out = []
    for k in range(n):
        words = [str(rng.randrange([2, 3, 50][k % 3])) for _ in range(rng.randrange(0, 160))]
        for _ in range(k % 4):
            unit = [str(rng.randrange([2, 3, 50][k % 3])) for _ in range(rng.randrange(1, 40))]
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 7 * len(unit))
            words[at:at] = (unit * 7)[:size]
        out.append(words)
    return out


def test_runs_of_numbers():
    for words in texts():
        assert periodic.runs(np.array(words, np.int64)).tolist() == [list(r) for r in plain(words)]


def test_runs_of_documents(spark):
    rows = [(k, " \n"[k % 2].join(w)) for k, w in enumerate(texts(3, 200))]
    long = ("é " * 700_000) + " ".join(map(str, range(3000))) * 5
    rows += [(900, None), (901, ""), (902, " \t\r\n"), (903, "a a a a a a"), (904, "a a " * 9), (905, long), (None, "b c " * 9), (7, rows[7][1])]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, collapsed string").repartition(3)
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = plain(words) if i != 905 else [(0, 700_000, 1), (700_000, 700_000 + 14_996, 2999)]
        if i == 905:
            numbers = [w.decode() for w in words[700_000:]]
            runs = [(0, 700_000, 1), *((a + 700_000, b + 700_000, q) for a, b, q in [(1, len(numbers) - 1, 2999)])]
        gone = {k for a, b, q in runs for k in range(a + q, b)}
        best = max(runs, key=lambda r: ((r[1] - r[0]) / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{a},{b - a},{q}\n" for a, b, q in runs)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        one = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        want.append((i, len(runs), *one, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, periodic.summary(frame).collect()), key=key) == sorted(want, key=key)
    assert periodic.summary(frame.limit(0)).count() == 0
