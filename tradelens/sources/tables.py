"""Reading the raw tables by column name with declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.timefn import parse_timestamp_strict
from tradelens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    Extra columns are dropped (and so pruned from the scan); a missing column
    fails the job before any data is read. Text that should be a timestamp and
    is none fails the job, whatever the session's ANSI setting.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if by_name[f.name] == f.dataType:
            cols.append(c)
        elif isinstance(f.dataType, T.TimestampNTZType) and isinstance(by_name[f.name], T.TimestampType):
            cols.append(utc_wall_clock(c).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType) and isinstance(by_name[f.name], T.StringType):
            cols.append(parse_timestamp_strict(c, f.name).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def utc_wall_clock(c):
    """A zoned timestamp as the zone-less UTC wall clock, exactly and whatever the session zone.

    Zone-less Parquet timestamps read with NTZ inference switched off arrive
    as zoned instants whose UTC rendering is the stored wall clock; a plain
    cast would shift them by the session zone's offset.
    """
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(F.unix_micros(c) / F.lit(1_000_000)).cast("decimal(18,6)"))


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from Parquet, by column name with its declared types, with all files it has now."""
    return conform(spark.read.parquet(table_path(base_dir, name)), RAW_SCHEMAS[name], name)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def holds_text(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a comma-separated text file or a folder of such, compressed or not."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*.csv*")
    return path.endswith((".csv", ".csv.gz")) or bool(len(place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []))


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a stored table from, and the file's name if the table is a single file in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (table_path(base_dir, name), None) if files.getFileStatus(path).isDirectory() else (base_dir, f"{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The nine raw marketplace tables as lazy DataFrames."""

    customers: DataFrame
    sellers: DataFrame
    market_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    category_translation: DataFrame
    geolocation: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, getattr(self, n)) for n in RAW_TABLES]


def load_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """All nine raw tables under ``base_dir``; nothing is read until an action."""
    return RawTables(**{n: read_table(spark, base_dir, n) for n in RAW_TABLES})
