"""Language of web pages from several kinds of evidence.

The visible text speaks through a model of short byte strings learned from
labelled documents. Three further witnesses are weighed by how they go together
with the text over all pages: the language that the markup declares, the
suffix of the address, and the host. A host's prior leans on that of its
domain, and a domain's on that of all pages, so a host with few pages says
little and one with many says much. A page's own text never counts towards
the priors used for it. All of this is grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared import LOWER, blocks, read_table, stored

BUCKETS = 1 << 14
GRAM = 3
#: Neighbouring strings overlap and repeat, so their joint evidence is weakened by this factor.
TEMPER = 0.2
#: Pages' worth of trust in the next wider level.
SMOOTHING = 5.0


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the short byte string from each position, letter case aside."""
    x = LOWER[data].astype(np.uint32)
    if len(x) < GRAM:
        return np.zeros(0, np.int64)
    code = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of every bucket in each, from all labelled ``docs`` (``text``, ``lang``).

    Tasks sum their counts, so the driver gets one number for each bucket and
    language. Rows without a label or text teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for b in blocks(batch.column(0)):
                for k, name in enumerate(names[b.first:b.first + b.rows]):
                    grams = _grams(b.data[b.offsets[k]:b.offsets[k + 1]])
                    sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                    np.add.at(sums[name], grams, 1)
        for name, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    rows = (known.mapInArrow(run, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[rows["bucket"], np.searchsorted(names, rows["lang"])] += rows["n"]
    return names, np.log(counts / counts.sum(0)) if names else counts


def visible(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def _witnesses(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    part = F.lower(F.regexp_extract("url", r"^[^:/?#]+://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    return (pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                         F.coalesce(part, F.lit("")).alias("part"), visible(F.col("html")).alias("text"))
            .select("page_id", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), "declared",
                    F.concat_ws("/", F.regexp_extract("host", r"([^.]*)$", 1), "part").alias("suffix"), "text"))


def _scored(pages: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Log-likelihood of each page's text in every language, and the chances it gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(names)))
            for b in blocks(batch.column(5)):
                for k in range(b.rows):
                    counts = np.bincount(_grams(b.data[b.offsets[k]:b.offsets[k + 1]]), minlength=BUCKETS)
                    seen = np.flatnonzero(counts)
                    scores[b.first + k] = TEMPER * (counts[seen] @ model[seen])
            scores -= scores.max(1, keepdims=True)
            chances = np.exp(scores)
            chances /= chances.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *[pa.array(list(x), pa.list_(pa.float64())) for x in (scores, chances)]],
                ["page_id", "host", "domain", "declared", "suffix", "score", "chance"])

    return _witnesses(pages).mapInArrow(
        run, "page_id bigint, host string, domain string, declared string, suffix string, score array<double>, chance array<double>")


def _sums(scored: DataFrame, key: str, n: int) -> DataFrame:
    """Chances summed over the pages that share a value."""
    return (scored.groupBy(key).agg(*[F.sum(F.col("chance")[k]).alias(f"s{k}") for k in range(n)])
            .select(key, F.array(*[f"s{k}" for k in range(n)]).alias(f"{key}_sums")))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most likely language of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` has labelled
    texts. Returns ``page_id``, ``language``, ``probability``,
    ``text_language`` (by the text alone), ``declared``, ``suffix`` and
    ``host``. Missing evidence, such as a null address or an empty page, is
    evidence of its own kind: it weighs as much as pages like it suggest. A tie
    goes to the language that comes first by name. Without labelled texts
    languages are null.
    """
    names, model = learn(docs)
    if not names:
        return _witnesses(pages).selectExpr("cast(page_id as bigint) page_id", "cast(null as string) language",
                                            "cast(null as double) probability", "cast(null as string) text_language",
                                            "declared", "suffix", "host")
    n = len(names)
    scored = stored(_scored(pages, names, model), "pages")
    total = scored.agg(*[F.coalesce(F.sum(F.col("chance")[k]), F.lit(0.0)) for k in range(n)]).first()
    share = F.array(*[F.lit((t + 1) / (sum(total) + n)) for t in total])
    frame = scored
    for key in ("host", "domain", "declared", "suffix"):
        frame = frame.join(_sums(scored, key, n), key)

    def others(sums: Column) -> Column:
        return F.zip_with(sums, "chance", lambda s, c: F.greatest(s - c, F.lit(0.0)))

    def prior(sums: Column, wider: Column) -> Column:
        pages_there = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
        return F.transform(F.zip_with(sums, wider, lambda s, w: s + SMOOTHING * w), lambda x: x / pages_there)

    def witness(key: str) -> Column:
        """How much likelier a value is in each language than overall, from the other pages that show it."""
        found = others(F.col(f"{key}_sums"))
        shown = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
        smooth = F.zip_with(found, share, lambda s, w: F.log((s + SMOOTHING * w) / w))
        return F.transform(smooth, lambda x: x - F.log(shown + SMOOTHING))

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    frame = (frame.withColumn("domain_prior", prior(others(F.col("domain_sums")), share))
             .withColumn("prior", prior(others(F.col("host_sums")), F.col("domain_prior")))
             .withColumn("fused", add(add(F.col("score"), F.transform("prior", lambda x: F.ln(x))), add(witness("declared"), witness("suffix"))))
             .withColumn("top", F.array_max("fused")))
    labels = F.array(*map(F.lit, names))
    best = lambda c: labels[F.array_position(c, F.array_max(c)).cast("int") - 1]
    return frame.select("page_id", best(F.col("fused")).alias("language"),
                        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))).alias("probability"),
                        best(F.col("score")).alias("text_language"), "declared", "suffix", "host")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every stored page, learned from the stored documents' labels."""
    return identify(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "documents"))
