"""Headed comma-separated text: reading by column name, writing marts.

A schema handed to Spark's CSV reader binds by position and ignores the
header, so every field is read as text and then cast by *name*. Fields that
are empty or exactly ``NA`` are missing values. A byte-order mark before the
header is dropped by the reader. Quoted fields may hold commas, doubled
quotes and line breaks; files with line breaks inside fields must be read
with ``multi_line=True``, which cannot split one file across tasks, so that
is used only for free-text tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.timefn import parse_timestamp_lenient, parse_timestamp_strict
from tradelens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from tradelens.sources.tables import MissingColumnError, RawTables

NULL_TOKENS = ("", "NA")
#: Raw tables whose text may hold line breaks. The largest others have ids, codes and numbers only.
FREE_TEXT_TABLES = ("order_reviews", "customers", "sellers", "geolocation", "products", "category_translation")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_text_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = False,
    null_tokens: Iterable[str] = NULL_TOKENS,
    lenient_timestamps: Iterable[str] = (),
    required: bool = True,
) -> DataFrame:
    """Read headed text at ``path`` into ``schema``'s columns, matched by header name.

    Timestamps parse strictly (malformed text fails the job) unless named in
    ``lenient_timestamps``, where malformed text becomes null. With
    ``required=False`` absent columns are skipped instead of failing.
    """
    # Spark reads empty fields as this value; one that no text has tells them from quoted empty text.
    raw = _reader(spark, multi_line).option("nullValue", "\0").csv(path)
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing and required:
        raise MissingColumnError(f"{path}: missing column(s) {missing}")
    tokens = list(null_tokens)
    lenient = set(lenient_timestamps)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            continue
        c = F.col(f"`{f.name}`")
        text = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c) if tokens else c
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            parsed = parse_timestamp_lenient(text) if f.name in lenient else parse_timestamp_strict(text, f.name)
        elif isinstance(f.dataType, T.StringType):
            parsed = text
        else:
            wrong = F.raise_error(F.concat(F.lit(f"malformed {f.dataType.simpleString()} in {f.name}: "), text)).cast(f.dataType)
            parsed = F.coalesce(text.try_cast(f.dataType), F.when(text.isNotNull(), wrong))
        cols.append(parsed.alias(f.name))
    return raw.select(*cols)


def load_text_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """All nine raw tables exported as headed text, ``<base_dir>/<name>.csv`` each."""
    return RawTables(**{n: read_text_table(spark, os.path.join(base_dir, f"{n}.csv"), RAW_SCHEMAS[n],
                                           multi_line=n in FREE_TEXT_TABLES) for n in RAW_TABLES})


def import_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store the nine raw text exports of ``source`` as typed tables ``<target>/<name>.parquet``.

    Earlier copies are replaced. All headers are checked before anything is written;
    a value that is not of its column's type fails the run. Returns each table's
    name, rows and null cells, counted in what was stored.
    """
    stored = []
    for name, df in load_text_tables(spark, source).items():
        df.write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))
        back = spark.read.schema(df.schema).parquet(os.path.join(target, f"{name}.parquet"))
        nulls = sum((F.count_if(F.col(c).isNull()) for c in back.columns), F.lit(0))
        stored.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_cells")))
    return reduce(DataFrame.unionByName, stored)


def write_text_table(df: DataFrame, root: str, name: str, compression: str = "none") -> str:
    """Write ``df`` as headed UTF-8 text into folder ``<root>/<name>`` and return its path.

    Only that sub-folder, named here, is replaced on a rerun; ``root`` itself
    is never removed.

    Fields with commas, quotes or line breaks are quoted, quotes doubled;
    surrounding spaces are kept (the writer would trim them by default);
    timestamps are written to the second; there is no row-index column. With
    ``compression="gzip"`` the files are a third as large; all readers take both.
    """
    path = f"{root.rstrip('/')}/{name}"
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT).option("compression", compression).csv(path))
    return path


def load_mart(spark: SparkSession, path: str, schema: T.StructType, timestamp_columns: Iterable[str]) -> DataFrame:
    """Load a stored text mart for the dashboard.

    Whichever of ``timestamp_columns`` exist are parsed leniently (text that is
    not a timestamp becomes null); other columns take ``schema``'s types; rows
    come ordered by purchase time.
    """
    df = read_text_table(spark, path, schema, multi_line=True, lenient_timestamps=timestamp_columns, required=False)
    if "order_purchase_timestamp" in df.columns:
        df = df.orderBy(F.col("order_purchase_timestamp").asc_nulls_last())
    return df
