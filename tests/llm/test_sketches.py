"""Stored fingerprints compared without their texts."""

from pyspark.sql import functions as F

from tradelens.llm import sketches


def test_stored_fingerprints_tell_what_differs(spark):
    # Paragraphs made up for the test.
    page = [f"Paragraph {k} of the page." for k in range(3000)]
    changed = page[:1000] + ["A new one."] + page[1002:]
    cases = [("same", "a\nb", "a\nb"), ("repeated", "a\na\nb", "b\na"), ("few", "a\nb\nc", "a\nd"), ("long", "\n".join(page), "\n".join(changed)),
             ("empty", "", None), ("from nothing", "", "a\nb"), ("too many", "", "\n".join(page))]
    rows = spark.createDataFrame(cases, "name string, old string, new string")
    keys = {c: sketches.paragraphs(F.col(c)) for c in ("old", "new")}
    stored = rows.select("name", *[sketches.as_text(sketches.table(k)).alias(c) for c, k in keys.items()],
                         F.array_except(keys["old"], keys["new"]).alias("gone"), F.array_except(keys["new"], keys["old"]).alias("added"))
    got = {r.name: r for r in stored.withColumn("apart", sketches.apart(F.col("old"), F.col("new"))).collect()}
    assert got.pop("too many").apart is None
    for name, r in got.items():
        assert sorted((x.n, x.key) for x in r.apart) == sorted([(1, k) for k in r.gone] + [(-1, k) for k in r.added]), name
    assert len(got["long"].apart) == 3 and not got["repeated"].apart


def test_a_missing_fingerprint_tells_nothing(spark):
    row = spark.range(1).select(sketches.apart(F.lit(None).cast("string"), sketches.as_text(sketches.table(sketches.paragraphs(F.lit("a"))))).alias("x"))
    assert row.first().x is None
