"""Rankings with a deterministic tie-break.

Ties break by the name column ascending in code-point order, so results do
not depend on partitioning. A global top-k plans as ``TakeOrderedAndProject``
(each task keeps k rows), a per-group top-k as a window with a group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Rows per non-null value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def top_k(
    counts: DataFrame, name_col: str, value_col: str, k: int = 5, ascending: bool = False
) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``value_col``, ties by name."""
    order = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    return counts.orderBy(order, F.col(name_col).asc()).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group_col: str,
    name_col: str,
    value_col: str,
    k: int = 5,
    rank_col: str = "rank",
) -> DataFrame:
    """Per ``group_col``, the ``k`` rows with the largest ``value_col``, ranked 1..k."""
    w = Window.partitionBy(group_col).orderBy(F.col(value_col).desc(), F.col(name_col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
