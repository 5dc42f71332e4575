"""Keeping a stored sales mart current as batches of changed orders arrive.

Every batch carries all source rows of the orders it touches. The mart is one
table, partitioned into ``buckets`` by a hash of ``order_id``, and a batch rewrites
only the partitions its orders fall in: the stored rows of other orders stay, and the
batch's freshly computed mart rows join them. The stored orders that the batch restates
are looked up first. They are usually few, so stored rows are not shuffled: each is
written to its partition by the task that read it, unless its order is restated.

Each rewritten partition also gets a row without an order that names the batch. So
the table itself tells which batches it has, and a batch sent twice is skipped. The
new partitions are written once, aside. Then the old ones are overwritten with an empty
row each, and the new files are moved in their place; if a run stops half way, the next
one puts the rest in place before anything else. The customer, product and seller tables are first cut down to
the ids that the batch names, so they are scanned but not shuffled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.joins import lookup, restrict
from tradelens.plans.marts import sales_mart
from tradelens.session import new_run_id
from tradelens.sources.schemas import RAW_SCHEMAS, SALES_MART_SCHEMA
from tradelens.sources.tables import RawTables, conform, is_stored

DEFAULT_BUCKETS = 64
#: So many restated order ids fit into every task; more are shuffled, with the stored rows.
MOST_RESTATED = 1_000_000
#: Stored rows are dealt anew, into few files, once partitions have more files than so many batches write.
BATCHES_OF_FILES = 8
STORED_SCHEMA = T.StructType([*SALES_MART_SCHEMA.fields, T.StructField("batch_id", T.StringType()), T.StructField("bucket", T.IntegerType())])


def order_bucket(column: str, buckets: int):
    """Bucket of an order id: a stable hash, so an order always lands in the same bucket."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class SalesMartStore:
    """A sales mart under ``root`` that takes batches of changed orders."""

    def __init__(self, spark: SparkSession, root: str, reference: RawTables, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reference = reference
        self.buckets = buckets
        self._files = self._path("mart").getFileSystem(spark._jsc.hadoopConfiguration())

    def _rows(self, place: str) -> DataFrame:
        """The mart or, while it is being put in place, the latest batch's partitions."""
        path = f"{self.root}/{place}"
        if not is_stored(self.spark, path):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(path)

    def _path(self, place: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{place}")

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {self.root}/{source} to {target}")

    def _finish(self) -> None:
        """Put partitions in place that are complete aside, but not yet in the mart."""
        for place in self._files.globStatus(self._path("moving-*/_SUCCESS")) or []:
            self._put_in_place(place.getPath().getParent().getName())
        if is_stored(self.spark, f"{self.root}/next/_SUCCESS"):
            emptied = self._rows("next").where("batch_id is not null").select("bucket").distinct()
            (self.spark.createDataFrame([], STORED_SCHEMA).unionByName(emptied, allowMissingColumns=True).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.root}/mart"))
            moving = f"moving-{new_run_id()}"
            self._move("next", moving)
            self._put_in_place(moving)
            self._files.delete(self._path(moving), True)

    def _put_in_place(self, moving: str) -> None:
        """Move the files that are still in folder ``moving`` to their emptied partitions."""
        for file in self._files.globStatus(self._path(f"{moving}/bucket=*/*.parquet")):
            bucket, name = file.getPath().getParent().getName(), file.getPath().getName()
            self._move(f"{moving}/{bucket}/{name}", f"mart/{bucket}/{name}")
        self._move(f"{moving}/_SUCCESS", f"{moving}/_MOVED")
        self.spark.catalog.refreshByPath(f"{self.root}/mart")

    def applied(self) -> set[str]:
        """Ids of the batches already merged into the store."""
        return {r.batch_id for r in self._rows("mart").where("batch_id is not null").select("batch_id").distinct().collect()}

    def current(self) -> DataFrame:
        """The mart as it is now; a later batch replaces the files that this reads."""
        return self._rows("mart").where("order_id is not null").select(*SALES_MART_SCHEMA.names)

    def apply(self, batch_id: str, orders: DataFrame, items: DataFrame, payments: DataFrame,
              reviews: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was applied before."""
        self._finish()
        if batch_id in self.applied():
            return False
        orders, items, payments, reviews = (
            conform(df, RAW_SCHEMAS[name], name) for df, name in
            ((orders, "market_orders"), (items, "order_items"), (payments, "order_payments"),
             (reviews, "order_reviews")))
        ids = orders.select("order_id").union(items.select("order_id")).union(payments.select("order_id")).union(reviews.select("order_id"))
        ids = ids.where(F.col("order_id").isNotNull())
        buckets = sorted(r.bucket for r in ids.select(order_bucket("order_id", self.buckets).alias("bucket")).distinct().collect()) or [0]
        ref = self.reference
        tables = replace(ref, market_orders=orders, order_items=items, order_payments=payments, order_reviews=reviews,
                         customers=restrict(ref.customers, "customer_id", orders),
                         products=restrict(ref.products, "product_id", items),
                         sellers=restrict(ref.sellers, "seller_id", items))
        fresh = sales_mart(tables).withColumn("batch_id", F.lit(None).cast("string")).withColumn("bucket", order_bucket("order_id", self.buckets))
        marks = self.spark.createDataFrame([(batch_id, b) for b in buckets], "batch_id string, bucket int")
        new = self._spread(fresh.unionByName(marks, allowMissingColumns=True), len(buckets))
        (self._kept(ids, buckets).unionByName(new).write.mode("overwrite").option("compression", "zstd")
         .partitionBy("bucket").parquet(f"{self.root}/next"))
        self._finish()
        return True

    def _kept(self, ids: DataFrame, buckets: list[int]) -> DataFrame:
        """What stays of the touched partitions: rows of orders that are not among ``ids``, and the names of batches."""
        mart = self._rows("mart")
        files = len(mart.inputFiles())
        if not files:
            return mart
        stored = mart.where(F.col("bucket").isin(buckets) & F.coalesce("order_id", "batch_id").isNotNull())
        restated = lookup(restrict(stored.select("order_id").distinct(), "order_id", ids), MOST_RESTATED)
        kept = stored.join(restated, "order_id", "left_anti").select(*STORED_SCHEMA.names)
        many = BATCHES_OF_FILES * self.buckets * self._tasks(self.buckets)
        return self._spread(kept, len(buckets)) if files > many else kept

    def _tasks(self, touched: int) -> int:
        """Tasks that write each of so many partitions."""
        return max(1, -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // max(1, touched)))

    def _spread(self, rows: DataFrame, touched: int) -> DataFrame:
        """Shuffle so each bucket is written by a few tasks: about one file per task, not per task and bucket.

        No partition count is fixed, so adaptive execution merges the shuffle's
        small partitions and a small batch is written by few tasks.
        """
        slot = F.pmod(F.hash("order_id"), F.lit(self._tasks(touched)))
        return rows.withColumn("slot", slot).repartition("bucket", "slot").select(*STORED_SCHEMA.names)
