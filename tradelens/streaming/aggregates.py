"""Continuously maintained aggregates over files arriving in a folder.

Spark keeps progress and running totals in a checkpoint folder. The results are
small (one row per month or per order status) and written whole after each
micro-batch, so a batch replayed after a failure rewrites the same result, and a
restart resumes after the last committed batch: no row is lost or counted twice.
Lines that arrive late simply update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradelens.plans.marts import clean_orders, complete_items
from tradelens.sources.schemas import RAW_SCHEMAS

STATUS_COUNTS_SCHEMA = "order_status string, orders bigint, last_purchase timestamp_ntz"
MONTHLY_SALES_SCHEMA = "year int, month int, sales decimal(29,2), items bigint"


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder``, oldest first."""
    r = spark.readStream.schema(RAW_SCHEMAS[table]).option("latestFirst", False)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _run_complete(agg: DataFrame, work_dir: str, schema: str) -> DataFrame:
    spark = agg.sparkSession
    checkpoint = f"{work_dir.rstrip('/')}/checkpoint"
    output = f"{work_dir.rstrip('/')}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status with the latest purchase time (works on a stream or a table)."""
    return orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def monthly_item_sales(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Item sales and line count per purchase month of clean orders (stream or table)."""
    orders = clean.select("order_id", "order_purchase_timestamp")
    lines = complete_items(items).join(orders, "order_id", "inner")
    return lines.groupBy(
        F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
    ).agg(F.sum(F.col("price") + F.col("freight_value")).alias("sales"), F.count(F.lit(1)).alias("items"))


def run_order_status_counts(spark: SparkSession, folder: str, work_dir: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order file that has arrived and return the current counts.

    Progress and state live in ``<work_dir>/checkpoint``, the result table in
    ``<work_dir>/result``; rerunning with the same ``work_dir`` resumes.
    """
    stream = read_stream(spark, folder, "market_orders", file_glob, max_files_per_trigger)
    return _run_complete(order_status_counts(stream), work_dir, STATUS_COUNTS_SCHEMA)


def run_monthly_sales(spark: SparkSession, folder: str, orders: DataFrame, work_dir: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order-line file that has arrived against the clean orders; return the totals.

    Spark keeps the totals of all months in its state, one row for each, and joins
    every micro-batch with the orders as stored. Progress and state live in
    ``<work_dir>/checkpoint``, the result table in ``<work_dir>/result``.
    """
    stream = read_stream(spark, folder, "order_items", file_glob, max_files_per_trigger)
    totals = monthly_item_sales(stream, clean_orders(orders))
    return _run_complete(totals.withColumn("sales", F.col("sales").cast("decimal(29,2)")), work_dir, MONTHLY_SALES_SCHEMA)
