"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(500)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = say(70)
    texts = [say(120) for _ in range(60)]
    texts[20:30] = [f"{t}\n{passage} {say(20)}" for t in texts[20:30]]
    texts[40:45] = [texts[3]] * 5
    texts += ["too short", "", None, "again and again " * 60]
    rows = [(k, t, "en", None, len(t or ""), "x") for k, t in enumerate(texts)] + [(None, say(100), None, "s", 1, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, marks string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, 0) for k in range(40)] + [(60, 0, 0), (63, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {}
    for r in sorted(out, key=lambda r: r.start):
        packed[r.doc_id] = packed.get(r.doc_id, "") + r.text
    assert packed.keys() == {None, *range(60)} and {packed[k] for k in range(40, 45)} == {""}
    assert packed[3] == texts[3] and sum(passage in t for t in packed.values()) == 1
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ") and docs.count() == 0
