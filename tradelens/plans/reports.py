"""Stored outputs: the mart build, text export, KPI cards and dashboard refresh.

Outputs are written as Parquet (or text) folders under a caller-given root,
always in overwrite mode, so a rerun, or a rerun after a run that stopped
part way, leaves exactly one copy. Each mart is read back from storage before
the next one is derived from it, which also cuts the lineage of later steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.formatting import compact_currency, fixed
from tradelens.functions.timefn import date_range_bounds, in_date_range
from tradelens.operators.cleaning import filter_date_range
from tradelens.operators.joins import lookup
from tradelens.operators.trend import daily_totals, trend_of_days
from tradelens.plans import customers as cust
from tradelens.plans import geo
from tradelens.plans import marts as mk
from tradelens.plans import sales as sl
from tradelens.plans.service import service_aggregates
from tradelens.session import reuse
from tradelens.sources.schemas import MART_SCHEMAS, MART_TIMESTAMPS
from tradelens.sources.tables import RawTables, conform, holds_text, is_stored
from tradelens.sources.text import load_mart, read_text_table, write_text_table

MART_NAMES = ("sales", "customer", "seller")
# Independent outputs written at the same time; Spark runs jobs submitted from
# several threads side by side, which keeps a cluster busy while small
# reports finish.
PARALLEL_WRITES = 4


def _write(df: DataFrame, path: str) -> None:
    """Replace a stored output. Marts are mostly hexadecimal ids, which zstd halves and Spark's default can't shorten."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _write_all(outputs: dict[str, DataFrame], path_of) -> None:
    def write(item):
        name, df = item
        _write(df, path_of(name))

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write, outputs.items()))


def mart_path(root: str, mart: str) -> str:
    return f"{root.rstrip('/')}/{mart}_mart"


def read_mart(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """A stored mart, columns by name with the mart's declared types."""
    return conform(spark.read.parquet(mart_path(root, mart)), MART_SCHEMAS[mart], f"{mart}_mart")


def read_text_mart(spark: SparkSession, path: str, mart: str) -> DataFrame:
    """A mart exported by ``export_marts_text``: only unquoted empty fields are null, and text may hold line breaks.

    Each part file is read by one task, as large as the task that wrote it.
    """
    return read_text_table(spark, path, MART_SCHEMAS[mart], multi_line=True, null_tokens=())


def _parsed(mart: str, rows: DataFrame) -> DataFrame:
    """A text mart parsed once, of which only the columns that reports read are stored.

    All others are parsed too, so that malformed text fails the run wherever it
    stands, but just one hash of them is stored.
    """
    others = [c for c in rows.columns if c not in REPORT_COLUMNS[mart]]
    return reuse(rows.select(*REPORT_COLUMNS[mart], F.xxhash64(*others).alias("others"))).drop("others")


def open_marts(spark: SparkSession, places: str | Mapping[str, str]) -> dict[str, DataFrame]:
    """The three marts of an earlier run for the reports, from below one folder or each from a place of its own.

    Each may be a Parquet table or headed text, which is parsed once and then kept
    with the columns that reports read. A mart that is not there, or lacks any
    column, is an error.
    """
    if isinstance(places, str):
        as_text = not is_stored(spark, mart_path(places, "sales")) and is_stored(spark, f"{places}/sales")
        places = {m: f"{places}/{m}" if as_text else mart_path(places, m) for m in MART_NAMES}
    missing = [m for m in MART_NAMES if m not in places or not is_stored(spark, places[m])]
    if missing:
        raise FileNotFoundError(f"marts not stored: {missing}")
    text = {m for m in MART_NAMES if holds_text(spark, places[m])}
    marts = {m: read_text_mart(spark, places[m], m) if m in text else conform(spark.read.parquet(places[m]), MART_SCHEMAS[m], f"{m}_mart")
             for m in MART_NAMES}
    return {m: _parsed(m, df) if m in text else df for m, df in marts.items()}


def mart_ranges(marts: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
    """Per mart: its rows, those purchased within the range, and the first and last dates of these."""
    day = F.to_date("order_purchase_timestamp")
    chosen = in_date_range("order_purchase_timestamp", *date_range_bounds(start, end))
    inside = day.isNotNull() if chosen is None else chosen
    return reduce(DataFrame.unionByName, [marts[m].agg(
        F.lit(m).alias("mart"), F.count(F.lit(1)).alias("rows"), F.count_if(inside).alias("rows_in_range"),
        F.min(F.when(inside, day)).alias("first_date"), F.max(F.when(inside, day)).alias("last_date")) for m in MART_NAMES])


def _counts(spark: SparkSession, entries: list[tuple[str, DataFrame]], name_col: str, with_columns: bool):
    parts = []
    for name, df in entries:
        cols = [F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias("rows")]
        if with_columns:
            cols.append(F.lit(len(df.columns)).cast("int").alias("columns"))
        parts.append(df.agg(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_marts(spark: SparkSession, tables: RawTables, root: str) -> DataFrame:
    """Build and write the sales, customer and seller marts under ``root``.

    Returns one row per mart with the rows and columns written, counted from
    the stored tables.
    """
    _write(mk.sales_mart(tables), mart_path(root, "sales"))
    sales = read_mart(spark, root, "sales")
    centroids = lookup(mk.zip_centroids(tables.geolocation))
    _write_all({"customer": mk.customer_mart(sales, centroids), "seller": mk.seller_mart(sales, centroids)},
               lambda m: mart_path(root, m))
    stored = [(m, read_mart(spark, root, m)) for m in MART_NAMES]
    return _counts(spark, stored, "mart", with_columns=True)


def export_marts_text(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each mart as a headed text folder under ``root`` and count the records read back."""
    back = []
    for name in MART_NAMES:
        back.append((name, read_text_mart(spark, write_text_table(marts[name], root, name), name)))
    return _counts(spark, back, "mart", with_columns=False)


def load_text_mart(spark: SparkSession, path: str, mart: str = "sales") -> DataFrame:
    """A text mart with leniently parsed timestamps, ordered by purchase time."""
    return load_mart(spark, path, MART_SCHEMAS[mart], MART_TIMESTAMPS)


def _as_int(c: str):
    return F.col(c).cast("bigint").cast("string")


KPI_METRICS = ("total_sales", "avg_sales", "total_orders", "orders_per_customer", "delivery_success_rate",
               "avg_delivery_days", "delivery_late_rate", "avg_review_score", "total_customers",
               "total_sellers")


#: What the cards read of the sales mart.
KPI_COLUMNS = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", "order_status",
               "customer_id", "payment_value", "review_score")

#: What the dashboard's reports read of each mart.
REPORT_COLUMNS = {
    "sales": (*KPI_COLUMNS, "order_id", "product_category_name_english"),
    "customer": ("order_id", "order_purchase_timestamp", "customer_unique_id", "payment_value", "customer_city", "customer_state",
                 "geolocation_lat", "geolocation_lng"),
    "seller": ("order_purchase_timestamp", "seller_id", "seller_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
}


def kpi_report(sales: DataFrame, customer: DataFrame, seller: DataFrame, start=None, end=None,
               symbol: str = "R$", users: DataFrame | None = None) -> DataFrame:
    """The ten headline cards for a date range: metric, value and display text.

    All sales and service cards come from one aggregation pass over the sales
    mart; the two user counts from one pass over each of the other marts, unless
    ``users`` has them already.
    """
    date_range_bounds(start, end)
    s = filter_date_range(sales, start, end).agg(*sl.sales_aggregates(), *service_aggregates())
    if users is None:
        users = cust.user_counts(filter_date_range(customer, start, end), filter_date_range(seller, start, end))
    row = s.crossJoin(users)
    displays = {
        "total_sales": compact_currency("total_sales", symbol),
        "avg_sales": compact_currency("avg_sales", symbol),
        "total_orders": _as_int("total_orders"),
        "orders_per_customer": fixed("orders_per_customer", 1),
        "delivery_success_rate": fixed("delivery_success_rate", 2, "%"),
        "avg_delivery_days": fixed("avg_delivery_days", 0),
        "delivery_late_rate": fixed("delivery_late_rate", 2, "%"),
        "avg_review_score": fixed("avg_review_score", 2),
        "total_customers": _as_int("total_customers"),
        "total_sellers": _as_int("total_sellers"),
    }
    cards = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 displays[m].alias("display"), F.lit(i).alias("_order"))
        for i, m in enumerate(KPI_METRICS)
    ])
    return row.select(F.explode(cards).alias("c")).select("c.*").orderBy("_order").drop("_order")


def dashboard_reports(sales: DataFrame, customer: DataFrame, seller: DataFrame, start=None, end=None
                      ) -> dict[str, DataFrame]:
    """Every sales and users report of the dashboard for one date range."""
    date_range_bounds(start, end)
    s = filter_date_range(sales, start, end)
    c = filter_date_range(customer, start, end)
    v = filter_date_range(seller, start, end)
    segments = cust.customer_segments(c)
    # All trends follow from one row per day: one reading of the mart instead of four.
    days = reuse(daily_totals(s))
    users = reuse(cust.user_counts(c, v))
    return {
        "kpi_report": kpi_report(sales, customer, seller, start, end, users=users),
        "sales_trend_yearly": trend_of_days(days, "Y"),
        "sales_trend_quarterly": trend_of_days(days, "Q"),
        "sales_trend_monthly": trend_of_days(days, "M"),
        "sales_trend_weekly": trend_of_days(days, "W"),
        "best_categories": sl.category_ranking(s, 5, ascending=False),
        "worst_categories": sl.category_ranking(s, 5, ascending=True),
        "user_counts": users,
        "customer_segments": segments,
        "segment_distribution": cust.segment_distribution(segments),
        "top_city_segments": cust.top_city_segments(segments),
        "customer_hex_density": geo.customer_hex_density(c),
        "seller_points": geo.seller_points(v),
        "map_center": geo.map_center(c),
    }


def refresh_dashboard(spark: SparkSession, marts: str | Mapping[str, DataFrame], out_root: str,
                      start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Compute every dashboard report from the marts, or those stored in a folder, and write each under ``out_root``.

    The range is validated before anything is read or written. The customer
    segments, shared by three reports, are written first and read back.
    """
    date_range_bounds(start, end)
    marts = open_marts(spark, marts) if isinstance(marts, str) else marts
    sales, customer, seller = (marts[m] for m in MART_NAMES)
    reports = dashboard_reports(sales, customer, seller, start, end)
    root = out_root.rstrip("/")
    reports["customer_segments"].write.mode("overwrite").parquet(f"{root}/customer_segments")
    segments = spark.read.parquet(f"{root}/customer_segments")
    reports["segment_distribution"] = cust.segment_distribution(segments)
    reports["top_city_segments"] = cust.top_city_segments(segments)
    _write_all({n: df for n, df in reports.items() if n != "customer_segments"}, lambda n: f"{root}/{n}")
    written = [(name, spark.read.parquet(f"{root}/{name}")) for name in reports]
    return _counts(spark, written, "report", with_columns=False)
