"""Erasing people from stored tables and marts.

Every table is written once more without the erased rows, aside, and its files are
then moved in place of the old ones. The order matters. A table is only touched after
all those that are found through it, so a run that stops half way leaves what the next
one needs to finish: lines, payments, reviews and marts go first, then orders, then
the people. If it stopped while a table was being put in place, the next run moves the
rest. What lies aside holds no erased row, and is removed at the end.

The ids of the erased customer records and orders are written aside too. So they are
looked up once, and Spark knows their size: few ids are sent to the tables' tasks, and
no table is shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.reports import MART_NAMES, mart_path
from tradelens.sources.tables import is_stored, table_path

ASIDE = "_erasure"
BY_ORDER = ("order_items", "order_payments", "order_reviews")
UNTOUCHED = ("sellers", "products", "category_translation", "geolocation")


def _place(spark: SparkSession, path: str):
    """A path and the store that it is in."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path`` as a file or as a folder that Spark finished writing."""
    place, store = _place(spark, path)
    return store.exists(place) and (store.getFileStatus(place).isFile() or is_stored(spark, f"{path}/_SUCCESS"))


class _Erasure:
    """One run over the tables in ``folder``; it keeps count of what it wrote aside."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder.rstrip("/"), []

    def _aside(self, name: str) -> str:
        return f"{self.folder}/{ASIDE}/{name}"

    def _moving(self, name: str) -> str:
        """Where the copy aside lies once the old table is gone, until all its files are in place."""
        return f"{self._aside(name)}.moving"

    def _write_aside(self, name: str, rows: DataFrame) -> None:
        self.written.append(self._aside(name))
        rows.write.mode("overwrite").option("compression", "zstd").parquet(self._aside(name))

    def _rename(self, source: str, target: str) -> None:
        place, store = _place(self.spark, source)
        if not store.rename(place, _place(self.spark, target)[0]):
            raise OSError(f"could not move {source} to {target}")

    def _replace(self, name: str, path: str) -> None:
        """Overwrite the table with no rows and move the copy aside in its place."""
        empty = self.spark.createDataFrame([], self.spark.read.parquet(self._aside(name)).schema)
        empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        self._rename(self._aside(name), self._moving(name))
        self._move(name, path)

    def _move(self, name: str, path: str) -> None:
        """Move the files in place, the one that marks the table as complete last."""
        self.written.append(self._moving(name))
        place, store = _place(self.spark, self._moving(name))
        files = [f.getPath().getName() for f in store.listStatus(place)]
        for file in sorted(files, key=lambda f: f == "_SUCCESS"):
            self._rename(f"{self._moving(name)}/{file}", f"{path}/{file}")
        self.spark.catalog.refreshByPath(path)

    def _rewrite(self, name: str, path: str, rows: DataFrame) -> None:
        self._write_aside(name, rows)
        self._replace(name, path)

    def resume(self, places: dict[str, str]) -> None:
        """Put the copy aside in place of any table that an earlier run left half written."""
        for name, path in places.items():
            if is_stored(self.spark, f"{self._moving(name)}/_SUCCESS"):
                self._move(name, path)
            elif _complete(self.spark, self._aside(name)) and not _complete(self.spark, path):
                self._replace(name, path)

    def ids(self, name: str, rows: DataFrame, column: str) -> DataFrame:
        """The distinct values of a column, stored aside for this run."""
        self._write_aside(name, rows.where(F.col(column).isNotNull()).select(column).distinct())
        return self.spark.read.parquet(self._aside(name))

    def erase(self, name: str, path: str, column: str | None, ids: DataFrame | None) -> tuple[str, int, int]:
        """Take the rows whose ``column`` is among ``ids`` out of a stored table; a table without any is not rewritten."""
        rows = self.spark.read.parquet(path)
        if column is None:
            return name, rows.count(), 0
        marked = rows.select(column).join(ids.withColumn("erased", F.lit(True)), column, "left")
        before, erased = marked.agg(F.count(F.lit(1)), F.count("erased")).first()
        if erased or is_stored(self.spark, self._aside(name)):
            self._rewrite(name, path, rows.join(ids, column, "left_anti").select(*rows.columns))
        return name, before, erased

    def finish(self) -> None:
        """Remove what this run wrote aside."""
        for path in self.written:
            place, store = _place(self.spark, path)
            store.delete(place, True)


def most_recorded(customers: DataFrame) -> list[str]:
    """The person with the most customer records, the first by id among equals."""
    top = (customers.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "customer_unique_id").first())
    return [top.customer_unique_id] if top else []


def erase_persons(spark: SparkSession, folder: str, persons=None) -> DataFrame:
    """Erase ``persons`` from the nine tables and three marts stored in ``folder``; returns the rows of each.

    With a person go their customer records, the orders of these, and all lines,
    payments, reviews and mart rows of those orders. Everything else stays, so a mart
    equals one built from the remaining tables. ``persons`` defaults to whoever has
    the most customer records; unknown people erase nothing. A run that was stopped is
    completed by calling this again for the same people. Nothing else may write to
    the folder meanwhile.
    """
    marts = {f"{m}_mart": mart_path(folder, m) for m in MART_NAMES}
    tables = {n: table_path(folder, n) for n in (*BY_ORDER, "market_orders", "customers", *UNTOUCHED)}
    run = _Erasure(spark, folder)
    run.resume(tables | marts)
    customers = spark.read.parquet(tables["customers"])
    persons = most_recorded(customers) if persons is None else list(persons)
    # The names come from the caller's list, so they fit into every task.
    people = F.broadcast(spark.createDataFrame([(p,) for p in set(persons)], "customer_unique_id string"))
    records = run.ids("erased_records", customers.join(people, "customer_unique_id", "left_semi"), "customer_id")
    orders = run.ids("erased_orders", spark.read.parquet(tables["market_orders"]).join(records, "customer_id", "left_semi"), "order_id")
    counts = [run.erase(n, path, "order_id", orders) for n, path in ({n: tables[n] for n in BY_ORDER} | marts).items()]
    counts.append(run.erase("market_orders", tables["market_orders"], "customer_id", records))
    counts.append(run.erase("customers", tables["customers"], "customer_unique_id", people))
    counts += [run.erase(n, tables[n], None, None) for n in UNTOUCHED]
    run.finish()
    return spark.createDataFrame([(n, before, gone, before - gone) for n, before, gone in counts],
                                 "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
