"""Licences found by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the line that names the copyright holder. All of that is removed before a text
is hashed, so copies get the same digest, which is looked up by a join. A whole
document is looked up, and so is each of its lines, since a document often
carries a notice of one line that names its licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.licence_texts import DIGESTS, LICENCES, NOTICES
from tradelens.llm.shared import read_table

#: Spellings that count as the same, the left one replaced by the right one.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "acknowledgement": "acknowledgment",
    "organisation": "organization", "favour": "favor", "behaviour": "behavior", "whilst": "while", "wilful": "willful",
    "https": "http",
}
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\t\r\v\f ‘’“”–—"
#: What follows "copyright" where a sentence of a licence, and no holder, goes on in a new line.
SENTENCES = ("also|and|are|disclaimer|doctrines|holders?|if|in|interest|laws?|licenses?|like|line|notices?|of|on|or|owners?|ownership|"
             "patent|permission|resulting|statement|those|treaty|the (software|library|program)( and.*)?$")
HOLDER = rf"^copyright (?!({SENTENCES})( |$))|^c .*[0-9]{{4}}|^all rights reserved$|^©"


def _respelled(text: Column, spellings: dict[str, str]) -> Column:
    out = F.concat(F.lit(" "), text, F.lit(" "))
    for found, preferred in spellings.items():
        out = F.replace(out, F.lit(f" {found} "), F.lit(f" {preferred} "))
    return F.trim(out)


def canonical(line: Column) -> Column:
    """A line in lower case, words between single spaces, in the preferred spelling."""
    out = F.translate(F.lower(line), PUNCTUATION, " " * len(PUNCTUATION))
    return _respelled(F.array_join(F.filter(F.split(out, " "), lambda w: w != ""), " "), SPELLINGS)


def canonical_lines(text: Column) -> Column:
    """Canonical lines of a text, without empty and copyright lines."""
    return F.filter(F.transform(F.split(text, "\n"), canonical), lambda x: (x != "") & ~x.rlike(HOLDER))


def digest(lines: Column) -> Column:
    """SHA-256 of canonical lines as one run of words, however they were broken."""
    across_lines = {found: preferred for found, preferred in SPELLINGS.items() if " " in found}
    return F.sha2(_respelled(F.array_join(lines, " "), across_lines), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest`` and ``licence`` of the texts and notices that come with this package."""
    rows = [*LICENCES.items(), *[(name, text) for name, texts in NOTICES.items() for text in texts]]
    long = spark.createDataFrame([(d, name) for name, digests in DIGESTS.items() for d in digests], "digest string, licence string")
    return spark.createDataFrame(rows, "licence string, text string").select(
        digest(canonical_lines(F.col("text"))).alias("digest"), "licence").union(long).distinct()


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences that each document is, or names in a line of its own.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_digest`` (of the
    whole canonical text), ``licence`` (if the whole text is one; the first by
    name if several share the text) and ``notices`` (licences of single lines,
    sorted). A null text counts as empty, and no licence is empty.
    """
    lines = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    digests = (lines.select("doc_id", digest(F.col("lines")).alias("text_digest"),
                            F.transform(F.array_distinct("lines"), lambda x: F.sha2(x, 256)).alias("each"))
               .select("doc_id", "text_digest", F.posexplode(F.concat(F.array("text_digest"), "each")).alias("nth", "digest")))
    whole = F.col("nth") == 0
    found = digests.join(known.groupBy("digest").agg(F.sort_array(F.collect_set("licence")).alias("names")), "digest", "left")
    return (found.groupBy("doc_id", "text_digest").agg(
        F.count_if(whole).alias("copies"), F.min(F.when(whole, F.col("names")[0])).alias("licence"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(~whole, F.col("names")))))).alias("notices"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("copies", "copy"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of the stored documents."""
    return scan(read_table(spark, base_dir, "documents"), known_licences(spark))
