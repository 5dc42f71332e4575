"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` holds numbers ``a`` and ``b``. Two star steps alternate: every node
    first ties its larger neighbours, then its smaller ones, to the smallest node
    that it knows, so long chains shorten quickly. Neighbours are never gathered
    in one place: a step is an aggregation and a join with one row for each node.
    Steps are stored, so a lost executor costs only a re-read. Without edges the
    result is empty; loops and repeated edges change nothing.
    """
    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    while not _stars(down):
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        down = stored(down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least).distinct(), "edges")
    return down.union(down.select("b", "b").distinct()).toDF("node", "component")


def _stars(down: DataFrame) -> bool:
    """Whether every node points to one centre, which points nowhere."""
    torn = down.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    inner = down.select("a").join(down.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    return torn.union(inner).isEmpty()
