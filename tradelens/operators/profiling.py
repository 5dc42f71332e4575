"""Data-quality profiles of a set of named tables, each returned as a table.

Every profile of one table is one aggregation pass (plus one grouped pass
where duplicates are counted); results of all tables are small and unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = list[tuple[str, DataFrame]]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _rows(one_row: DataFrame, structs: list) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def profile_schema(tables: Tables) -> DataFrame:
    """Per column: position, Spark SQL type, non-null values and the table's rows."""
    parts = []
    for name, df in tables:
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
        structs = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                F.col("_rows").cast("bigint").alias("row_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(_rows(agg, structs))
    return _union(parts)


def profile_nulls(tables: Tables) -> DataFrame:
    """Nulls per column, plus a ``*`` row per table with the table's total."""
    parts = []
    for name, df in tables:
        nulls = [F.sum(F.col(c).isNull().cast("bigint")).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        agg = df.agg(*nulls)
        total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_n{i}"), F.lit(0)) for i in range(len(df.columns))])
        structs = [
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("nulls"))
            for i, c in enumerate(df.columns)
        ] + [F.struct(F.lit(name).alias("table_name"), F.lit("*").alias("column_name"),
                      total.cast("bigint").alias("nulls"))]
        parts.append(_rows(agg, structs))
    return _union(parts)


def _grouped_all(df: DataFrame) -> DataFrame:
    nulls_in_row = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_nulls", nulls_in_row)


def data_quality(tables: Tables) -> DataFrame:
    """Per table: rows, null cells, rows beyond the first copy, distinct first-column values.

    One grouped pass over all columns answers all four: partial counts per task
    collapse copies before the shuffle, so even a very large group of identical
    rows costs one row per task.
    """
    parts = []
    for name, df in tables:
        g = _grouped_all(df)
        first = df.columns[0]
        parts.append(g.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.col("_cnt") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
            F.coalesce(F.sum(F.col("_cnt") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            F.count_distinct(F.col(first)).cast("bigint").alias("first_column_distinct"),
        ))
    return _union(parts)


def profile_duplicates(tables: Tables) -> DataFrame:
    """Rows beyond the first copy, over whole rows (``all``) and over the first column."""
    parts = []
    for name, df in tables:
        first = df.columns[0]
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_cnt"))
        whole = g.agg(F.lit(name).alias("table_name"), F.lit("all").alias("subset"),
                      F.coalesce(F.sum(F.col("_cnt") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
        by_first = (g.groupBy(first).agg(F.sum("_cnt").alias("_c"))
                    .agg(F.lit(name).alias("table_name"), F.lit(first).alias("subset"),
                         F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicates")))
        parts += [whole, by_first]
    return _union(parts)


def profile_keys(tables: Tables, suffix: str = "_id") -> DataFrame:
    """For each column named ``*_id``: rows, distinct non-null values, nulls, and whether it is a key."""
    parts = []
    for name, df in tables:
        ids = [c for c in df.columns if c.endswith(suffix)]
        if not ids:
            continue
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(ids)],
                     *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(ids)])
        structs = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col(f"_d{i}").cast("bigint").alias("distinct_values"),
                (F.col("_rows") - F.col(f"_nn{i}")).cast("bigint").alias("nulls"),
                ((F.col(f"_d{i}") == F.col("_rows")) & (F.col("_rows") == F.col(f"_nn{i}"))).alias("is_key"),
            )
            for i, c in enumerate(ids)
        ]
        parts.append(_rows(agg, structs))
    return _union(parts)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
