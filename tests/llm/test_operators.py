"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelens.llm import (archives, languages, licences, lines, neardup, packing, quality, segmentation, sketches,
                           substrings, suffixes)
from tradelens.llm.graph import components
from tradelens.llm.licence_texts import LICENCES
from tradelens.llm.shared import blocks, mix

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, id long, marks string, row int, n_chars long"


def make(seed=1, n=60):
    """Invented texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(300)]
    say = lambda k: " ".join(rng.choices(vocabulary, k=k))
    shared, texts = say(40), []
    for k in range(n):
        t = say(rng.randint(5, 40)) + "\n" + say(rng.randint(9, 60))
        if k % 5 == 1:
            t += "\n" + shared
        if k % 7 == 2 and texts:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            t = " ".join(words)
        if k % 11 == 3 and texts:
            t = texts[-2].upper() if k % 2 else texts[-2]
        texts.append(t)
    return [*enumerate(texts), (900, None), (901, ""), (902, "one two"), (903, "ONE two"), (904, "a" * 700), (905, "é" * 150),
            (906, " \t\n\n "), (None, "no id " * 30)]


@pytest.fixture(scope="module")
def rows():
    return make()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names clash with working columns of the operators."""
    return spark.createDataFrame([(i, t, 7, "m", 3, len(t or "")) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_counts_of_documents(docs, rows, empty):
    got = by_id(quality.judge(docs, None))
    for i, text in rows:
        words = re.findall(WORD, text or "")
        triples = list(zip(words, words[1:], words[2:]))
        often, marked = Counter(triples), set()
        for k, t in enumerate(triples):
            if often[t] > 1:
                marked |= {k, k + 1, k + 2}
        full = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(marked))
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(marked) > 50 * len(words)) and got[i].kept != got[i].base_failed
    assert quality.judge(empty, None).count() == 0 and quality.keep_good(docs, None).columns == docs.columns


def test_trees_learn_and_obey_their_signs():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    good = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(float)
    trees = quality.train(x[:3000], good[:3000], [-1, 0, 0])
    assert ((trees.chance(x[3000:]) > 0.5) == good[3000:]).mean() > 0.93
    line = np.tile(x[:50], (20, 1))
    line[:, 0] = np.repeat(np.linspace(0, 1, 20), 50)
    assert (np.diff(trees.chance(line).reshape(20, 50), axis=0) <= 1e-12).all()


def test_labels_of_one_kind_teach_nothing(spark, docs):
    assert quality.fit(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")) is None


def one_edit(x, y):
    p = 0
    while p < min(len(x), len(y)) and x[p] == y[p]:
        p += 1
    return x[p + 1:] == y[p + 1:] or x[p + 1:] == y[p:] or x[p:] == y[p + 1:]


def test_repeated_lines(spark, docs, rows, empty):
    base = "one two three four five six seven eight nine ten".split()
    edits = [base, base[:3] + ["x"] + base[4:], base[1:], base + ["more"], base[:-1] + ["y"], base + ["more", "still"]]
    extra = [(2000 + k, "\n".join([" ".join(e), "", "short"])) for k, e in enumerate(edits)]
    seen, want = [], {}
    for i, text in sorted([*rows, *extra], key=lambda r: (r[0] is None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split(" ")
            if line.strip(" \t"):
                if any(words == v or (min(len(words), len(v)) >= 8 and one_edit(words, v)) for v in seen):
                    seen.append(words)
                    continue
                seen.append(words)
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    both = docs.union(spark.createDataFrame([(i, t, 7, "m", 3, 0) for i, t in extra], SCHEMA))
    out = lines.drop_repeated_lines(both)
    assert out.columns == [*docs.columns, "n_removed_lines"]
    assert {i: r.text for i, r in by_id(out).items()} == want
    assert lines.drop_repeated_lines(empty).count() == 0


def test_lines_of_the_same_word_pairs_in_another_order(spark):
    texts = [f"salt and oil and pepper and vinegar {x}" for x in ("one", "two")]
    texts += [f"salt and pepper and oil and vinegar {x}" for x in ("three", "four", "five")]
    out = by_id(lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [out[k].n_removed_lines for k in range(5)] == [0, 1, 0, 1, 1]


def test_suffix_sorting_finds_repeats():
    rng = np.random.default_rng(1)
    for trial in range(40):
        text = rng.integers(0, [2, 3, 250][trial % 3], rng.integers(1, 300)).astype(np.uint8)
        text = np.concatenate([text, text[:100], text]) if trial % 4 == 0 else text
        size, seen = [8, 10, 20][trial % 3], set()
        valid = np.arange(len(text)) <= len(text) - size
        want = []
        for k in range(len(text)):
            s = text[k:k + size].tobytes()
            want.append(bool(valid[k]) and s in seen)
            seen |= {s} if valid[k] else set()
        assert suffixes.repeats(text, valid, size).tolist() == want


def test_repeated_strings(docs, rows, empty):
    seen, got = set(), by_id(substrings.measure_repeats(docs))
    cleaned = by_id(substrings.drop_repeats(docs))
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        assert tuple(got[i])[1:] == (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
        assert (cleaned[i].text is None) == (text is None) and cleaned[i].marks == "m"
        assert len((cleaned[i].text or "").encode()) <= len(kept)
    assert substrings.measure_repeats(empty).count() == 0 and substrings.drop_repeats(empty).columns == empty.columns


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]), key=lambda g: (g is None, g))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(neardup.group(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = neardup.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}
    assert neardup.group(empty).count() == 0


def test_near_duplicates_among_documents_of_one_template(spark, monkeypatch):
    """All share about 70 percent; every third also shares some words with the next one."""
    monkeypatch.setattr(neardup, "PART_SHINGLES", 60_000)
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = say(400), []
    for k in range(300):
        own = say(80)
        texts.append(template + (texts[-1][400:425] + own[25:] if k % 3 == 1 else own))
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    links = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert links == [(k, k - 1) for k in range(1, 300, 3)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    want = {k: k - (k % 3 == 1) for k in range(300)}
    assert {i: r.component_id for i, r in by_id(neardup.group(docs)).items()} == want


def test_components_of_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (95, 90), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}


def test_packing_keeps_every_character(docs, rows, empty):
    out = packing.pack(docs, (64, 128, 256)).collect()
    texts, bins = {}, {}
    for r in sorted(out, key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
        if r.sequence_id is not None:
            bins.setdefault((r.sequence_id, r.capacity), []).append((r.position, r.length))
    assert texts == {i: t or "" for i, t in rows}
    for (_, capacity), parts in bins.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [p for p, _ in sorted(parts)] == ends[:-1] and capacity == min(c for c in (64, 128, 256) if c >= ends[-1])
    assert packing.pack(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "x" * 200
    pages = [(5, "http://a", page), (3, "http://b", page), (4, None, "short"), (6, "u", "short"), (7, "u\r\n", None), (8, "u", "é\r\n\r\n" * 99)]
    found = archives.write(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path))
    got = {r.page_id: r for r in archives.read(archives.normalise(found)).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 3) if i == 5 else ("response", None)
        assert tuple(got[i])[1:5] == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    assert archives.write(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path)).count() == 0


def test_fingerprints_tell_what_differs(spark):
    many = "\n".join(f"line {k}" for k in range(400))
    pairs = [("a\nb\nc", "a\nb\nd"), ("same", "same"), (None, ""), (many, many + "\nlast"), (many, "none of it"),
             ("\n".join(map(str, range(40))), "\n".join(map(str, range(20, 90))))]
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, old string, new string")
    for r in sketches.compare(frame, "old", "new").collect():
        a, b = (set(filter(None, (t or "").split("\n"))) for t in pairs[r.k])
        assert r.new_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert Counter(x.n for x in r.new_apart) == Counter([1] * len(a - b) + [-1] * len(b - a))
        assert (r.old_fingerprint == r.new_fingerprint) == (a == b)


def test_segmentations_follow_their_probabilities():
    vocabulary = segmentation.Vocabulary([b"a", b"b", b"ab", b"aba"], np.arange(300, 304), np.log([0.2, 0.2, 0.3, 0.3]), 0)
    n, first, worth = 8000, Counter(), Counter()
    block = next(blocks(pa.array(["aba"] * n)))
    found = list(segmentation.sample_block(block, mix(np.arange(n, dtype=np.uint64)), vocabulary, 2))
    assert len({(r, tuple(ids)) for r, _, ids, _, _ in found}) == len(found) == 2 * n
    for _, k, ids, log_p, inclusion in found:
        first[tuple(ids.tolist())] += k == 1
        worth[tuple(ids.tolist())] += np.exp(log_p) / inclusion / n
    total = 0.3 + 0.3 * 0.2 + 0.2**3
    for ids, p in (((303,), 0.3), ((302, 300), 0.06), ((300, 301, 300), 0.008)):
        assert first[ids] / n == pytest.approx(p / total, abs=0.02) and worth[ids] == pytest.approx(p / total, abs=0.03)


def test_segmentations_decode_to_their_text(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = segmentation.load_vocabulary(model)
    texts = dict(rows)
    out = segmentation.sample(docs, model).collect()
    assert {r.doc_id for r in out} == {i for i, t in rows if t}
    assert all(segmentation.decode(r.pieces, vocabulary) == texts[r.doc_id] and r.exact for r in out)
    again = segmentation.decoded(segmentation.sample(docs, model).select("doc_id", "pieces"), model)
    assert all(r.decoded == texts[r.doc_id] for r in again.collect())
    assert segmentation.sample(empty, model).count() == 0


def test_licences_in_any_dress(spark, empty):
    mit = LICENCES["MIT"]
    texts = [mit, "Copyright (c) 2020 Somebody\n" + mit.upper().replace("\n", "\n  "), mit.replace("sublicense", "sub-licence"),
             mit + " but not quite", "text\nReleased under the M.I.T. licence\nreleased under the MIT Licence!", None, ""]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = by_id(licences.scan(frame.union(frame.limit(1)), licences.known_licences(spark)))
    assert [got[k].licence for k in range(7)] == ["MIT", "MIT", "MIT", None, None, None, None]
    assert got[4].notices == ["MIT"] and got[0].notices == []
    assert licences.scan(empty, licences.known_licences(spark)).count() == 0


def test_licences_with_copyright_lines_without_a_year(spark):
    mit = LICENCES["MIT"].replace("MIT License\n", "MIT License\n\n{}\n")
    holders = ["Copyright (c) The X Authors", "Copyright [year] [fullname]", "Copyright The X Authors", "(c) 2020 Somebody"]
    bsd = LICENCES["BSD-2-Clause"].replace("COPYRIGHT HOLDER OR", "\nCOPYRIGHT\nOWNER OR").replace("retain the above ", "retain the above\n")
    frame = spark.createDataFrame(list(enumerate([*map(mit.format, holders), bsd])), "doc_id long, text string")
    got = by_id(licences.scan(frame, licences.known_licences(spark)))
    assert [got[k].licence for k in range(5)] == ["MIT"] * 4 + ["BSD-2-Clause"]


def test_long_licences(spark):
    folder = "/usr/share/common-licenses"
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not all(os.path.exists(os.path.join(folder, f)) for f in files):
        pytest.skip(f"needs the licence texts in {folder}")
    texts = [open(os.path.join(folder, f), encoding="utf-8").read() for f in files]
    texts.append(texts[0].partition("APPENDIX:")[0])
    got = by_id(licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.known_licences(spark)))
    assert [got[k].licence for k in range(8)] == [*files.values(), "Apache-2.0"]


def test_languages_weigh_all_evidence(spark):
    rng = random.Random(5)
    say = {"aa": lambda n: " ".join(rng.choices(["lamo", "tiru", "seko"], k=n)), "bb": lambda n: " ".join(rng.choices(["xywz", "qpfg", "vwkh"], k=n))}
    docs = spark.createDataFrame([(say[x](80), x) for x in ("aa", "bb") * 20] + [(None, "aa"), ("x", None)], "text string, lang string")
    pages = [(k, f"http://{x}.site.org/{k}", f"<html lang='{x}'><style>p</style><p>{say[x](60)}") for k, x in enumerate(("aa", "bb") * 30)]
    odd = [(100, "http://aa.site.org/z", "<html lang=aa>"), (101, None, None), (102, "http://aa.site.org/y", f"<html lang=aa>{say['bb'](200)}")]
    got = {r.page_id: r for r in languages.identify(spark.createDataFrame(pages + odd, "page_id long, url string, html string"), docs).collect()}
    assert all(got[k].language == ("aa", "bb")[k % 2] for k in range(60))
    assert got[100].language == "aa" and got[101].language in ("aa", "bb") and got[102].language == "bb"
    assert {r.language for r in languages.identify(spark.createDataFrame(pages[:2], "page_id long, url string, html string"), docs.limit(0)).collect()} == {None}


def test_lines_made_to_collide_differ(spark):
    """Two lines of letters whose plain polynomial hashes agree modulo any power of two."""
    signs = [bin(k).count("1") % 2 for k in range(1024)]
    text = "\n".join("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    assert quality.judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), None).first().n_dup_lines == 0


def test_rows_without_an_id_lose_only_repeats(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) + "\nshared words of every one of these documents" for _ in range(1500)]
    frame = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    removed = [r.n_removed_lines for r in lines.drop_repeated_lines(frame).collect()]
    assert sorted(removed) == [0] + [1] * 1499
    passage = " ".join(f"p{k}" for k in range(60))
    frame = frame.limit(300).withColumn("text", F.concat("text", F.lit(passage)))
    rows = substrings.measure_repeats(frame).collect()
    assert all(r.doc_id is None for r in rows) and sorted(r.n_spans for r in rows) == [0] + [1] * 299


def test_each_archive_has_a_task(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"page {k}") for k in range(240)], "page_id long, url string, html string").repartition(12)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = archives.write(pages, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n = found.count()
    tasks = archives._each(found).select(F.spark_partition_id()).distinct().count()
    assert n >= 8 and tasks > n / 3
    assert sorted(r.page_id for r in archives.read(archives.normalise(found)).collect()) == list(range(240))


def test_packing_does_not_depend_on_batches(spark, docs):
    count = lambda: packing.pack(docs.coalesce(1), (256, 512, 1024)).select("sequence_id").distinct().count()
    whole = count()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert count() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("words, changed", [(11, 10), (39, 20)])
def test_pairs_exactly_at_the_limit_are_linked(spark, words, changed):
    rng = random.Random(words)
    rows = []
    for k in range(1000):
        text = [f"w{rng.randrange(10**9)}" for _ in range(words)]
        rows.append((2 * k, " ".join(text)))
        text[changed] = "other"
        rows.append((2 * k + 1, " ".join(text)))
    got = by_id(neardup.group(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [k for k in range(1000) if got[2 * k + 1].component_id != 2 * k] == []
