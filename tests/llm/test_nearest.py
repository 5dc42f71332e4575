"""Vector search against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from tradelens.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, shard int, ids string"


def vectors(n, size=24, seed=1):
    """Clusters of vectors of very different lengths."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    return ((centres[rng.integers(0, 12, n)] + rng.normal(size=(n, size))) * rng.uniform(0.2, 2, (n, 1))).astype(np.float32)


def brute(rows, k):
    """The k largest inner products of every query, ties by id."""
    out = {}
    ids, matrix = np.array([i for i, _ in rows]), np.stack([np.asarray(v, np.float64) for _, v in rows])
    for i, v in rows:
        if i % 20 == 0:
            score = matrix @ np.asarray(v, np.float64)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def found(frame, k=20, **how):
    rows = nearest.usable(frame)
    return nearest.search(nearest.index(rows, k, **how), rows.where("vec_id % 20 = 0"), k)


def test_layers_reach_the_nearest():
    x = nearest._level(vectors(6000))
    layers = nearest.build(x)
    assert len(layers) > 1 and len(layers[-1]) == 6000
    ask = x[::40].copy()
    near = nearest._find(x, layers, ask, 128)[0][:, :20]
    true = np.argsort(-(ask @ x.T), 1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(near, true)]) > 0.97


def test_search_over_shards(spark):
    x = vectors(4000)
    rows = list(enumerate(x.tolist()))
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    got, want = answers(found(frame, shard_rows=900)), brute(rows, 20)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) > 0.95
    for q, near in got.items():
        assert len(near) == 20 and near == sorted(near, key=lambda r: (-r[1], r[0]))
        assert all(s == pytest.approx(float(x[q].astype(float) @ x[i].astype(float)), rel=1e-12, abs=1e-12) for i, s in near)


def test_odd_vectors(spark):
    """Copies, null, zero and broken vectors, repeated rows, and fewer candidates than asked for."""
    one = [1.0, 2.0, 0.0]
    rows = [(i, one) for i in range(60)] + [(100, [3.0, 0.0, 1.0]), (120, [-1.0, -2.0, -3.0]), (140, [2.0**99, 2.0**99, -(2.0**99)])]
    odd = [(160, None), (180, [0.0] * 3), (200, [1.0, None, 1.0]), (220, [float("nan"), 1.0, 1.0]), (240, [float("inf"), 1.0, 1.0]),
           (None, one), (20, one), (260, [])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], SCHEMA)
    for k in (5, 20, 100):
        got, want = answers(found(frame, k)), brute(rows, k)
        assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert found(frame.where("vec_id = 100")).count() == 0
    assert found(frame.limit(0)).columns == ["query_id", "rank", "vec_id", "score"] and found(frame.limit(0)).count() == 0
