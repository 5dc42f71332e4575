"""Joins of a small batch or lookup with a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import reuse

#: A lookup of so many rows fits into every task; larger ones are shuffled.
SMALL_LOOKUP = 200_000


def restrict(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` occurs in ``ids``; Spark picks the join by the measured size of the ids."""
    return table.join(ids.select(key).distinct(), key, "left_semi")


def lookup(df: DataFrame, small: int = SMALL_LOOKUP) -> DataFrame:
    """A narrow lookup that is computed, stored once, and sent to every task if it has few rows.

    Before it runs an aggregate, Spark can only guess its size from that of its input,
    and would shuffle both sides of a join with it.
    """
    stored = reuse(df)
    return F.broadcast(stored) if stored.count() <= small else stored
