"""Duplicate detection that never gathers a group of copies in one task.

Copies are counted with a grouped aggregation (partial counts per task, then
one row per distinct row), and listing them again emits each group's row
``copies`` times in chunks spread over tasks, so a group holding a large
share of all rows is generated by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def copies_per_row(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def expand_copies(groups: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times, keeping ``count_col``."""
    cols = [c for c in groups.columns]
    n = F.col(count_col)
    chunks = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / chunk_rows).cast("bigint") - 1))
    )
    chunks = chunks.withColumn(
        "_len", F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * chunk_rows)
    ).repartition("_chunk", *cols)
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_len"))).alias("_i")).drop("_i")


def duplicate_members(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Every member of every group of identical rows (nulls equal), with its group size."""
    groups = copies_per_row(df, count_name).where(F.col(count_name) > 1)
    return expand_copies(groups, count_name)


def duplicate_count(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row: rows beyond the first copy of each distinct value of ``subset``."""
    cols = subset or df.columns
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
