"""The filter report against a plain count, on documents made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from tradelens.llm import interactions

DOCS = "doc_id long, text string, lang string, source string, mask int"


def rows(seed=3, n=150):
    rng = random.Random(seed)
    texts = []
    for k in range(n):
        size = rng.choice([5, 199, 200, 260])
        text = " ".join(f"w{rng.randrange(size if k % 3 else 40)}" for _ in range(size))
        texts.append(rng.choice(["", "#", "Ab" * 30]) + text if k % 4 or not texts else rng.choice(texts))
    out = [(i, t, rng.choice(["de", "en", None, ""]), "s", 1) for i, t in zip(rng.sample(range(1000), n), texts)]
    return [*out, (2000, None, "en", "s", 1), (2001, "", "en", "s", 1), (None, texts[0], "de", "s", 1), (None, "only here", "de", "s", 1), out[5], out[5]]


def plain(rows, labels):
    order = lambda i: float("inf") if i is None else i
    least = {}
    for i, t, *_ in rows:
        least[t or ""] = min(least.get(t or "", float("inf")), order(i))
    fails = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": order(i) > least[text]}
        fails.append((lang or "", {f for f in bad if bad[f]}, *(any(x[k] == 1 for x in labels if x[0] == i) for k in (1, 2))))
    out, shapley = {}, Counter()
    for p in permutations("ABCDE"):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            for k, x in enumerate(p):
                gone = [f for f in left if x in f[1]]
                every = [f for f in fails if f[0] == part and x in f[1]]
                left = [f for f in left if x not in f[1]]
                shapley[part, x] += len(gone)
                out[part, "".join(p), k + 1] = (len(left), len(gone), len(every) - len(gone), sum(f[1] == {x} for f in every),
                                                sum(f[2] for f in gone), sum(f[3] for f in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def report(counts):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in interactions.report(counts).collect()}


def test_counts_follow_files_that_arrive_later(spark, tmp_path):
    data, place = rows(), str(tmp_path / "documents.parquet")
    labels = [(i, k % 2, k % 3 % 2) for k, (i, *_) in enumerate(data[::2])] + [(data[0][0], None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    late_first = sorted(data, key=lambda r: -(r[0] or 10**6))
    for part in (late_first[:70], late_first[70:]):
        spark.createDataFrame(part, DOCS).repartition(3).write.mode("append").parquet(place)
        counts = interactions.update(spark, str(tmp_path), str(tmp_path / "audit"))
    labels = [x for x in labels if x[0] is not None]
    assert report(counts) == plain(data, labels)
    again = interactions.update(spark, str(tmp_path), str(tmp_path / "audit"))
    assert sorted(again.collect()) == sorted(counts.collect())


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert report(interactions.update(spark, str(tmp_path), str(tmp_path / "audit"))) == {}
