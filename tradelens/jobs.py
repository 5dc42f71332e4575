"""Ready-to-run jobs: each takes a session and the folder holding the raw
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame.

Date-ranged jobs take ``start`` and ``end`` (dates, both inclusive); a missing
bound means the data's own first or last purchase date. ``start`` after
``end`` raises ``ValueError``, before any work is done if both are given.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.timefn import date_range_bounds, year_range
from tradelens.operators import profiling
from tradelens.operators.cleaning import drop_incomplete as complete_rows
from tradelens.operators.cleaning import filter_date_range
from tradelens.operators.duplicates import duplicate_members
from tradelens.operators.topk import count_by, top_k
from tradelens.plans import affinity, comments, erasure, geo, integrity, operations, outlook, places, risk, shipping
from tradelens.plans import customers as cust
from tradelens.plans import marts as mk
from tradelens.plans import reports
from tradelens.plans import sales as sl
from tradelens.plans import service as sv
from tradelens.session import dataset_tag, new_run_id, reuse, shared_path
from tradelens.sources.tables import RawTables, is_stored, load_tables, stream_location, table_path
from tradelens.sources.text import import_tables, load_text_tables
from tradelens.streaming import aggregates as stream_aggs

DateLike = dt.date | str | None


class Marts:
    """Lazily built tables of one input folder, stored as Parquet or as headed text (``<table>.csv``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def raw(self) -> RawTables:
        as_text = is_stored(self.spark, f"{self.base_dir}/market_orders.csv")
        as_text = as_text and not is_stored(self.spark, table_path(self.base_dir, "market_orders"))
        return (load_text_tables if as_text else load_tables)(self.spark, self.base_dir)

    @cached_property
    def dimension(self) -> DataFrame:
        return mk.product_dimension(self.raw.products, self.raw.category_translation)

    @cached_property
    def transactions(self) -> DataFrame:
        return mk.transactions(self.raw.market_orders, self.raw.order_items)

    @cached_property
    def sales(self) -> DataFrame:
        return mk.sales_mart(self.raw, self.dimension)

    @cached_property
    def centroids(self) -> DataFrame:
        return mk.zip_centroids(self.raw.geolocation)

    @cached_property
    def customer(self) -> DataFrame:
        return mk.customer_mart(self.sales, self.centroids)

    @cached_property
    def seller(self) -> DataFrame:
        return mk.seller_mart(self.sales, self.centroids)

    def product_sales(self, year: int) -> DataFrame:
        return mk.product_sales(self.transactions, self.dimension, year)

    def ranged(self, mart: str, start: DateLike, end: DateLike) -> DataFrame:
        """Rows of one mart in a date range; the default bounds are those of the sales mart."""
        return _ranged(getattr(self, mart), start, end, self.sales)

    @cached_property
    def users(self) -> DataFrame:
        """The sales mart with ``buyer`` and ``vendor``: the person and seller where the other two marts have the row."""
        return mk.with_users(self.sales, self.centroids)


def _ranged(df: DataFrame, start: DateLike, end: DateLike, sales: DataFrame | None = None) -> DataFrame:
    """Rows of the range; a single given bound is checked against the sales mart's own other one."""
    if (start is None) != (end is None):
        dates = df if sales is None else sales
        first, last = dates.agg(*[f(F.to_date("order_purchase_timestamp")) for f in (F.min, F.max)]).first()
        if first is not None:
            date_range_bounds(first if start is None else start, last if end is None else end)
    return filter_date_range(df, start, end)


def _kept(spark, base_dir, mart: str, folder: str | None) -> DataFrame:
    """Write one mart below ``folder``, by default one of this run, and read it back."""
    root = folder or _work_dir(spark, base_dir, "marts", new_run_id())
    getattr(Marts(spark, base_dir), mart).write.mode("overwrite").parquet(reports.mart_path(root, mart))
    return reports.read_mart(spark, root, mart)


def _recent(orders: DataFrame) -> dt.date:
    """The day 90 days before the latest purchase."""
    last = orders.agg(F.max(F.to_date("order_purchase_timestamp"))).first()[0]
    return (last or dt.date.today()) - dt.timedelta(days=90)


# Cleaning and marts ---------------------------------------------------------

def clean_orders(spark, base_dir):
    """Orders whose eight fields are all present, timestamps typed; the base of every mart."""
    return mk.clean_orders(Marts(spark, base_dir).raw.market_orders)


def transactions(spark, base_dir):
    """Item-level sales of clean orders: each line with its customer, purchase time and price plus freight."""
    return Marts(spark, base_dir).transactions


def join_orders_items_right(spark, base_dir):
    """Every order line with its clean order's fields, nulls when the order was cleaned away."""
    raw = Marts(spark, base_dir).raw
    return mk.orders_with_items(raw.market_orders, raw.order_items)


def product_dimension(spark, base_dir):
    """Fully described products with their English category name."""
    return Marts(spark, base_dir).dimension


def product_sales(spark, base_dir, year: int = 2018):
    """One year of item sales with the English category, 'Unknown' when missing."""
    return Marts(spark, base_dir).product_sales(year)


def sales_mart(spark, base_dir, folder: str | None = None):
    """Wide sales mart: each line of each clean order with payments, review, category, customer and seller; stored."""
    return _kept(spark, base_dir, "sales", folder)


def zip_centroids(spark, base_dir):
    """Mean coordinate of every zip prefix, repeated points keeping their weight."""
    return Marts(spark, base_dir).centroids


def customer_mart(spark, base_dir, folder: str | None = None):
    """Located sales rows with the customer's place and zip centroid, duplicates kept; stored."""
    return _kept(spark, base_dir, "customer", folder)


def seller_mart(spark, base_dir, folder: str | None = None):
    """Located sales rows with the seller's place, status, review and zip centroid, duplicates kept; stored."""
    return _kept(spark, base_dir, "seller", folder)


def filter_sales_by_date(spark, base_dir, start: DateLike = "2018-01-01", end: DateLike = "2018-06-30"):
    """Sales-mart rows purchased within an inclusive date range (default first half of 2018)."""
    return Marts(spark, base_dir).ranged("sales", start, end)


def missing_geo_by_city(spark, base_dir, k: int = 5):
    """The cities with the most customer rows lacking coordinates, before those rows are dropped."""
    m = Marts(spark, base_dir)
    rows = mk.customer_rows_with_centroid(m.sales, m.centroids)
    unlocated = rows.where(rows["geolocation_lat"].isNull())
    return top_k(count_by(unlocated, "customer_city", "rows"), "customer_city", "rows", k)


# Analysis questions ----------------------------------------------------------

def monthly_sales(spark, base_dir, year: int = 2018):
    """Exact item sales (price plus freight) per month of one year; months without sales are absent."""
    return sl.monthly_sales(Marts(spark, base_dir).transactions, year)


def monthly_sales_vs_average(spark, base_dir, year: int = 2018):
    """Each month's item sales of one year beside the mean of the monthly totals."""
    return sl.monthly_sales_vs_average(Marts(spark, base_dir).transactions, year)


def category_month_counts(spark, base_dir, year: int = 2018, months=sl.PEAK_MONTHS):
    """Item rows per month and English category over the peak months of one year."""
    return sl.category_month_counts(Marts(spark, base_dir).product_sales(year), months)


def top_categories_per_month(spark, base_dir, year: int = 2018, months=sl.PEAK_MONTHS):
    """The five categories with the most item rows in each peak month, ranked."""
    return sl.top_categories_per_month(Marts(spark, base_dir).product_sales(year), months)


def peak_top_categories(spark, base_dir, year: int = 2018, months=sl.PEAK_MONTHS):
    """The five categories with the most item rows over all peak months together."""
    return sl.peak_top_categories(Marts(spark, base_dir).product_sales(year), months)


# Sales reports ---------------------------------------------------------------

def sales_trend_yearly(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct orders and payment totals per calendar year, empty years as zeros."""
    return sl.trend(Marts(spark, base_dir).ranged("sales", start, end), "Y")


def sales_trend_quarterly(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct orders and payment totals per calendar quarter, empty quarters as zeros."""
    return sl.trend(Marts(spark, base_dir).ranged("sales", start, end), "Q")


def sales_trend_monthly(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct orders and payment totals per calendar month, empty months as zeros."""
    return sl.trend(Marts(spark, base_dir).ranged("sales", start, end), "M")


def sales_trend_weekly(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct orders and payment totals per Monday-to-Sunday week, empty weeks as zeros."""
    return sl.trend(Marts(spark, base_dir).ranged("sales", start, end), "W")


def category_sales_trend_monthly(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct orders and payment totals per month and English category."""
    return sl.category_sales_trend_monthly(Marts(spark, base_dir).ranged("sales", start, end))


def sales_kpis(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Total and mean payment, mart rows and rows per customer id over a date range."""
    return sl.sales_kpis(Marts(spark, base_dir).ranged("sales", start, end))


def state_kpis(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Sales and service KPIs per customer state."""
    return sl.state_kpis(Marts(spark, base_dir).ranged("sales", start, end))


def seller_scorecard(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Per seller: rows, orders, payments, mean review score and late percentage."""
    return sl.seller_scorecard(Marts(spark, base_dir).ranged("sales", start, end))


def best_categories(spark, base_dir, start: DateLike = None, end: DateLike = None, k: int = 5):
    """The five English categories with the most sales-mart rows in a date range."""
    return sl.category_ranking(Marts(spark, base_dir).ranged("sales", start, end), k, ascending=False)


def worst_categories(spark, base_dir, start: DateLike = None, end: DateLike = None, k: int = 5):
    """The five English categories with the fewest sales-mart rows, among those that sold."""
    return sl.category_ranking(Marts(spark, base_dir).ranged("sales", start, end), k, ascending=True)


def latest_sales_preview(spark, base_dir, n: int = 5):
    """The newest sales-mart rows, for a quick look at recent purchases."""
    return sl.latest_sales_preview(Marts(spark, base_dir).sales, n)


def time_bounds(spark, base_dir):
    """First and last purchase dates of the sales mart: the default date range."""
    return sl.time_bounds(Marts(spark, base_dir).sales)


def order_status_distribution(spark, base_dir):
    """Sales-mart rows per order status."""
    return sl.distribution(Marts(spark, base_dir).sales, "order_status")


def review_score_distribution(spark, base_dir):
    """Sales-mart rows per review score."""
    return sl.distribution(Marts(spark, base_dir).sales, "review_score")


def payment_type_distribution(spark, base_dir):
    """Sales-mart rows per payment type, flagging types with at least half the largest count."""
    return sl.payment_type_distribution(Marts(spark, base_dir).sales)


def compact_currency(spark, base_dir, symbol: str = "R$"):
    """Payment totals per customer state with short currency labels such as 'R$1.50 M'."""
    return sl.state_sales_labels(Marts(spark, base_dir).sales, symbol)


def compact_number(spark, base_dir):
    """Monthly payment totals with short axis labels such as '1.2K'."""
    return sl.monthly_sales_labels(Marts(spark, base_dir).sales)


def period_labels(spark, base_dir):
    """Month, quarter, year and week labels of every purchase date."""
    return sl.period_labels(Marts(spark, base_dir).raw.market_orders)


# Service ---------------------------------------------------------------------

def delivery_days(spark, base_dir):
    """Whole days to delivery and to the estimate, and the delivery class, of every mart order."""
    return sv.delivery_days(Marts(spark, base_dir).sales)


def delivery_performance_share(spark, base_dir):
    """Rows and percent of sales-mart rows delivered early, on time and late."""
    return sv.delivery_performance_share(Marts(spark, base_dir).sales)


def delivery_success_rate(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Percent of sales-mart rows in a date range whose order was delivered."""
    return sv.delivery_success_rate(Marts(spark, base_dir).ranged("sales", start, end))


def avg_delivery_days(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Mean whole days from purchase to delivery over sales-mart rows in a date range."""
    return sv.avg_delivery_days(Marts(spark, base_dir).ranged("sales", start, end))


def delivery_late_rate(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Percent of sales-mart rows in a date range delivered after the estimated day."""
    return sv.delivery_late_rate(Marts(spark, base_dir).ranged("sales", start, end))


def avg_review_score(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Mean review score over sales-mart rows in a date range."""
    return sv.avg_review_score(Marts(spark, base_dir).ranged("sales", start, end))


def review_score_by_delivery_class(spark, base_dir):
    """Mean review score and share of 1- and 2-star rows per delivery class."""
    return sv.review_score_by_delivery_class(Marts(spark, base_dir).sales)


# Customers -------------------------------------------------------------------

def rfm_metrics(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Recency, frequency and monetary value of every person over a date range."""
    return cust.rfm_metrics(Marts(spark, base_dir).ranged("customer", start, end))


def rfm_scores(spark, base_dir):
    """Every person's RFM bins, scores, rating and segment."""
    return cust.rfm_scores(cust.rfm_metrics(Marts(spark, base_dir).customer))


def rfm_bin_counts(spark, base_dir):
    """Persons per RFM metric and bin label, empty bins shown as zero."""
    return cust.rfm_bin_counts(rfm_scores(spark, base_dir))


def customer_segments(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Every person's segment, once per city and state they ordered from, for a date range."""
    return cust.customer_segments(Marts(spark, base_dir).ranged("customer", start, end))


def segment_distribution(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """(person, city, state) rows per segment for a date range."""
    return cust.segment_distribution(customer_segments(spark, base_dir, start, end))


def top_city_segments(spark, base_dir, start: DateLike = None, end: DateLike = None, k: int = 5):
    """Segment breakdown of the five cities with the most segmented customers."""
    return cust.top_city_segments(customer_segments(spark, base_dir, start, end), k)


def _users(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct buyers and sellers of mart rows, stored so that the mart is computed once."""
    pairs = reuse(rows.select("buyer", "vendor").distinct())
    return pairs.select(F.col("buyer").alias("customer_unique_id")), pairs.select(F.col("vendor").alias("seller_id"))


def user_counts(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Distinct buying persons and distinct selling sellers in a date range."""
    date_range_bounds(start, end)
    return cust.user_counts(*_users(Marts(spark, base_dir).ranged("users", start, end)))


def user_counts_approx(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Estimated distinct persons and sellers (fixed memory, within 5% with high probability)."""
    date_range_bounds(start, end)
    return cust.user_counts_approx(*_users(Marts(spark, base_dir).ranged("users", start, end)))


def describe_numeric(spark, base_dir):
    """n, mean, std, min, exact quartiles and max of recency, frequency and monetary value."""
    return cust.describe_rfm(cust.rfm_metrics(Marts(spark, base_dir).customer))


def describe_numeric_approx(spark, base_dir):
    """As describe_numeric with sketch quartiles (rank error under 1% of n)."""
    return cust.describe_rfm_approx(cust.rfm_metrics(Marts(spark, base_dir).customer))


def value_counts(spark, base_dir):
    """Persons per purchase frequency."""
    return cust.frequency_counts(cust.rfm_metrics(Marts(spark, base_dir).customer))


def segment_migration(spark, base_dir, earlier: DateLike = None, later: DateLike = None):
    """How many people moved from which segment to which between two dates (default: the last 90 days)."""
    date_range_bounds(earlier, later)
    m = Marts(spark, base_dir)
    m.__dict__["sales"] = reuse(m.sales.select(*mk.CUSTOMER_BASE_COLUMNS))
    if later is None:
        later = m.sales.agg(F.max(F.to_date("order_purchase_timestamp"))).first()[0] or dt.date.today()
    later = dt.date.fromisoformat(str(later))
    earlier = later - dt.timedelta(days=90) if earlier is None else dt.date.fromisoformat(str(earlier))
    if earlier >= later:
        raise ValueError(f"earlier {earlier} is not before later {later}")
    return cust.segment_migration(m.customer, earlier, later)


def category_affinity(spark, base_dir):
    """Pairs of categories that the same people buy, with the lift, for cross-selling."""
    m = Marts(spark, base_dir)
    return affinity.category_affinity(affinity.purchases(m.transactions, m.raw.customers, m.dimension))


def category_recommendations(spark, base_dir, cutoff: DateLike = None, k: int = 5):
    """Up to ``k`` categories to offer each customer next, from what people bought before ``cutoff``.

    The default cutoff lies 90 days before the latest purchase.
    """
    m = Marts(spark, base_dir)
    cutoff = F.lit(str(cutoff or _recent(mk.clean_orders(m.raw.market_orders)))).cast("timestamp_ntz")
    bought = affinity.purchases(m.transactions, m.raw.customers, m.dimension)
    return affinity.recommendations(bought.where(F.col("order_purchase_timestamp") < cutoff), k)


def review_words(spark, base_dir):
    """Words of review comments with the reviews, mean score and share of low scores."""
    return comments.review_words(Marts(spark, base_dir).raw.order_reviews)


# Operations --------------------------------------------------------------------

def overdue_orders(spark, base_dir):
    """Work list of undelivered orders past their promised date."""
    return operations.overdue_orders(Marts(spark, base_dir).raw)


def seller_response_by_state(spark, base_dir):
    """Whole days from approval to carrier hand-over per seller state: where dispatch is slow."""
    return operations.seller_response_by_state(Marts(spark, base_dir).raw)


def basket_size_distribution(spark, base_dir):
    """Orders per number of lines and distinct products: how large baskets are."""
    return operations.basket_size_distribution(Marts(spark, base_dir).raw.order_items)


def freight_by_distance(spark, base_dir):
    """Freight, days to delivery and late share per 100 km between seller and customer."""
    return shipping.freight_by_distance(Marts(spark, base_dir).raw)


def free_shipping_cost(spark, base_dir, year: int = 2018, minimums=shipping.MINIMUMS):
    """What free shipping above each minimum purchase would have cost in a year, per category."""
    m = Marts(spark, base_dir)
    return shipping.free_shipping_cost(m.transactions, m.dimension, year, minimums)


def sales_completeness(spark, base_dir, ages=outlook.AGES):
    """How much of a month's sales the mart shows some days after its end."""
    return outlook.sales_completeness(Marts(spark, base_dir).raw, ages)


def sales_forecast(spark, base_dir, as_of: DateLike = "2018-06-04", weeks: int = 8):
    """Expected weekly sales per category from the Monday ``as_of`` on, beside the actual ones where known."""
    m = Marts(spark, base_dir)
    return outlook.sales_forecast(m.raw, m.transactions, m.dimension, dt.date.fromisoformat(str(as_of)), weeks)


def erase_persons(spark, folder: str, persons=None):
    """Erase people from the tables and marts stored in ``folder``, by default whoever has the most customer records."""
    return erasure.erase_persons(spark, folder, persons)


def late_delivery_risk(spark, base_dir, cutoff: DateLike = None, model: str | None = None):
    """Risk of a late arrival for orders placed from ``cutoff`` on, learned from those delivered before.

    The default cutoff lies 90 days before the latest purchase. What was learned is
    stored in the folder ``model`` (by default one of this run), from which
    ``PipelineModel.load`` reads it to score further orders.
    """
    raw = Marts(spark, base_dir).raw
    clean = mk.clean_orders(raw.market_orders)
    cutoff = F.lit(str(cutoff or _recent(clean))).cast("timestamp_ntz")
    past, new = F.col("order_delivered_customer_date") < cutoff, F.col("order_purchase_timestamp") >= cutoff
    if clean.where(past).isEmpty():
        return risk.late(clean.where(new)).select("order_id", F.lit(0.5).alias("late_risk"), "late")
    model = model or shared_path(spark, dataset_tag(base_dir), "late_delivery_risk", new_run_id())
    # Training reads its rows several times, so those of both groups are made once and stored.
    orders = clean.withColumn("past", F.explode(F.array_compact(F.array(F.when(past, True), F.when(new, False)))))
    rows = risk.facts(orders, raw, "past").join(risk.late(orders, "past"), ["order_id", "past"])
    rows = reuse(rows.select("order_id", "past", "late", *risk.NUMBERS, "month", "weekday"))
    risk.fit(rows.where("past")).write().overwrite().save(model)
    return risk.score(PipelineModel.load(model), rows.where("not past"), "late")


# Map -------------------------------------------------------------------------

def customer_hex_density(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Located customer rows per hexagonal map cell, the cell size set by the point count."""
    points = Marts(spark, base_dir).ranged("customer", start, end).select("geolocation_lat", "geolocation_lng")
    return geo.customer_hex_density(reuse(points))


def seller_points(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Located seller rows per seller zip with its centroid: the map's weighted seller dots."""
    return geo.seller_points(Marts(spark, base_dir).ranged("seller", start, end))


def map_center(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Row-weighted mean customer coordinate and the number of points: where the map opens."""
    return geo.map_center(Marts(spark, base_dir).ranged("customer", start, end))


# Data quality ----------------------------------------------------------------

def _raw_items(spark, base_dir):
    return Marts(spark, base_dir).raw.items()


def data_quality_report(spark, base_dir):
    """Per raw table: rows, null cells, repeated rows and distinct first-column values."""
    return profiling.data_quality(_raw_items(spark, base_dir))


def profile_schema(spark, base_dir):
    """Per raw column: position, type, non-null values and the table's row count."""
    return profiling.profile_schema(_raw_items(spark, base_dir))


def profile_nulls(spark, base_dir):
    """Nulls per raw column and per table."""
    return profiling.profile_nulls(_raw_items(spark, base_dir))


def profile_duplicates(spark, base_dir):
    """Rows repeating an earlier row, over whole rows and over the first column, per raw table."""
    return profiling.profile_duplicates(_raw_items(spark, base_dir))


def profile_keys(spark, base_dir):
    """Rows, distinct values and nulls of every id column, and whether it identifies rows."""
    return profiling.profile_keys(_raw_items(spark, base_dir))


def duplicate_rows(spark, base_dir):
    """Every member of every group of identical geolocation rows, with the group size."""
    return duplicate_members(Marts(spark, base_dir).raw.geolocation, "copies")


def broken_references(spark, base_dir):
    """Ids, categories and zip prefixes that point to rows that don't exist, per link between raw tables."""
    return integrity.broken_references(Marts(spark, base_dir).raw)


def revenue_reconciliation(spark, base_dir):
    """Per purchase month, where orders drop out before the sales mart, and money paid beside the mart's sales."""
    m = Marts(spark, base_dir)
    return integrity.revenue_reconciliation(m.raw, m.sales)


def payment_mismatches(spark, base_dir):
    """Orders whose payments don't add up to the price and freight of their lines."""
    return integrity.payment_mismatches(Marts(spark, base_dir).raw)


def city_names(spark, base_dir):
    """One clean name for every raw city spelling of a state."""
    return places.city_names(Marts(spark, base_dir).raw)


def validate_range(start: DateLike, end: DateLike):
    """Raise ``ValueError`` when ``start`` is after ``end``."""
    return date_range_bounds(start, end)


# Stored outputs --------------------------------------------------------------

def _work_dir(spark, base_dir, *parts: str) -> str:
    return shared_path(spark, dataset_tag(base_dir), *parts)


def kpi_report(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """The dashboard's ten headline cards for a date range: metric, value and display text."""
    date_range_bounds(start, end)
    rows = reuse(Marts(spark, base_dir).ranged("users", start, end).select(*reports.KPI_COLUMNS, "buyer", "vendor"))
    day = "order_purchase_timestamp"
    return reports.kpi_report(rows, rows.select(day, F.col("buyer").alias("customer_unique_id")), rows.select(day, F.col("vendor").alias("seller_id")))


def mart_build(spark, base_dir, folder: str | None = None):
    """Build the three marts from the raw tables and store them in ``folder``, by default under the shared one."""
    root = folder or _work_dir(spark, base_dir, "mart_build")
    return reports.build_marts(spark, Marts(spark, base_dir).raw, root)


def csv_sink(spark, base_dir, folder: str | None = None):
    """Export the three marts as headed text folders in ``folder``, by default under the shared one."""
    m = Marts(spark, base_dir)
    m.__dict__["sales"] = _kept(spark, base_dir, "sales", None)
    root = folder or _work_dir(spark, base_dir, "csv_sink")
    return reports.export_marts_text(spark, {"sales": m.sales, "customer": m.customer, "seller": m.seller}, root)


def dashboard_refresh(spark, base_dir, start: DateLike = None, end: DateLike = None, marts: str | None = None,
                      folder: str | None = None):
    """Compute and store every dashboard report for the range, from marts stored in the folder ``marts`` or built anew.

    Reports go to ``folder``, by default to one under the shared folder.
    """
    date_range_bounds(start, end)
    work = _work_dir(spark, base_dir, "dashboard_refresh")
    if marts is None:
        marts = f"{work}/marts"
        reports.build_marts(spark, Marts(spark, base_dir).raw, marts)
    opened = reports.open_marts(spark, marts)
    _ranged(opened["sales"], start, end)
    return reports.refresh_dashboard(spark, opened, folder or f"{work}/reports", start, end)


def open_dashboard(spark, marts, folder: str, start: DateLike = None, end: DateLike = None):
    """Write every dashboard report to ``folder`` from marts that an earlier run stored; no raw table is read.

    ``marts`` is their folder, or names the place of each (``sales``, ``customer``,
    ``seller``), as a table or as headed text. Returns each mart's rows, those in
    the range and their first and last dates. Marts and range are checked first.
    """
    date_range_bounds(start, end)
    opened = reports.open_marts(spark, marts)
    _ranged(opened["sales"], start, end)
    reports.refresh_dashboard(spark, opened, folder, start, end)
    return reports.mart_ranges(opened, start, end)


def raw_import(spark, base_dir, folder: str):
    """Store the nine raw text exports ``<table>.csv`` as typed tables in ``folder``, from which every job can read."""
    return import_tables(spark, base_dir, folder)


# Streams ---------------------------------------------------------------------
# ``work`` holds a stream's progress: a later call with the same folder goes on
# with files that arrived since. By default a call has one of its own.

def streaming_order_status_counts(spark, base_dir, work: str | None = None):
    """Stream the order files through the live status counts and return the current counts."""
    work = work or _work_dir(spark, base_dir, "streaming_order_status_counts", new_run_id())
    folder, file_glob = stream_location(spark, base_dir, "market_orders")
    return stream_aggs.run_order_status_counts(spark, folder, work, file_glob)


def streaming_monthly_sales(spark, base_dir, work: str | None = None):
    """Stream the order-line files through the live monthly sales and return the current totals."""
    work = work or _work_dir(spark, base_dir, "streaming_monthly_sales", new_run_id())
    orders = Marts(spark, base_dir).raw.market_orders
    folder, file_glob = stream_location(spark, base_dir, "order_items")
    return stream_aggs.run_monthly_sales(spark, folder, orders, work, file_glob)


# Pipeline steps ----------------------------------------------------------------
# Each step of the mart and report pipelines on its own, on the given tables at
# the point where the analysis applies it.

def _lines(raw: RawTables) -> DataFrame:
    """Clean orders with their complete items (inner), the base of the fan-out joins."""
    return mk.clean_orders(raw.market_orders).join(mk.complete_items(raw.order_items), "order_id", "inner")


def select_columns(spark, base_dir):
    """The customer mart's twelve columns taken from the sales mart (duplicates kept)."""
    return Marts(spark, base_dir).sales.select(*mk.CUSTOMER_BASE_COLUMNS)


def drop_columns(spark, base_dir):
    """Order lines with payments and reviews, minus sequence, installments, comments and review times."""
    raw = Marts(spark, base_dir).raw
    wide = _lines(raw).join(raw.order_payments, "order_id", "inner").join(raw.order_reviews, "order_id", "inner")
    return wide.drop("payment_sequential", "payment_installments", "review_comment_title",
                     "review_comment_message", "review_creation_date", "review_answer_timestamp")


def rename_columns(spark, base_dir):
    """Zip centroids keyed by the customers' column name, ready to join."""
    return Marts(spark, base_dir).centroids.withColumnsRenamed(
        {"geolocation_zip_code_prefix": "customer_zip_code_prefix"})


def drop_incomplete(spark, base_dir):
    """Products with every attribute present."""
    return complete_rows(Marts(spark, base_dir).raw.products)


def drop_missing_key(spark, base_dir):
    """Order lines joined to reviews, keeping only lines that have a review id."""
    raw = Marts(spark, base_dir).raw
    joined = _lines(raw).select("order_id", "order_item_id").join(
        raw.order_reviews.select("order_id", "review_id", "review_score"), "order_id", "left")
    return joined.where(F.col("review_id").isNotNull())


def fill_missing(spark, base_dir):
    """Every transaction with its English category, ``Unknown`` when the product has none."""
    m = Marts(spark, base_dir)
    return m.transactions.join(m.dimension, "product_id", "left").withColumn(
        "product_category_name_english",
        F.coalesce("product_category_name_english", F.lit(mk.UNKNOWN_PRODUCT_CATEGORY)))


def drop_duplicates(spark, base_dir):
    """Distinct geolocation rows (nulls equal)."""
    return Marts(spark, base_dir).raw.geolocation.distinct()


def filter_year(spark, base_dir, year: int = 2018):
    """Transactions purchased in one calendar year."""
    return Marts(spark, base_dir).transactions.where(year_range("order_purchase_timestamp", year))


def filter_months(spark, base_dir, year: int = 2018, months=sl.PEAK_MONTHS):
    """One year's item sales with category, in the given months only."""
    return Marts(spark, base_dir).product_sales(year).where(F.month("order_purchase_timestamp").isin(*months))


def join_orders_items_left(spark, base_dir):
    """Every clean order with its lines; an order without lines keeps one row of nulls."""
    raw = Marts(spark, base_dir).raw
    return mk.clean_orders(raw.market_orders).join(raw.order_items.select(*mk.ITEM_COLUMNS), "order_id", "left")


def join_payments(spark, base_dir):
    """Order lines with every payment of their order (many to many), unpaid lines kept."""
    raw = Marts(spark, base_dir).raw
    return _lines(raw).join(raw.order_payments, "order_id", "left")


def join_reviews(spark, base_dir):
    """Order lines with every review of their order, unreviewed lines kept."""
    raw = Marts(spark, base_dir).raw
    return _lines(raw).join(raw.order_reviews, "order_id", "left")


def join_category_translation(spark, base_dir):
    """Complete products with the English name of their category, null when untranslated."""
    raw = Marts(spark, base_dir).raw
    return complete_rows(raw.products).join(raw.category_translation, "product_category_name", "left")


def join_product_category(spark, base_dir):
    """Transactions with the English category of their product, null when it has none."""
    m = Marts(spark, base_dir)
    return m.transactions.join(m.dimension, "product_id", "left")


def join_customers(spark, base_dir):
    """Transactions with the ordering person, zip, city and state."""
    m = Marts(spark, base_dir)
    return m.transactions.join(m.raw.customers, "customer_id", "left")


def join_sellers(spark, base_dir):
    """Transactions with the seller's zip, city and state."""
    m = Marts(spark, base_dir)
    return m.transactions.join(m.raw.sellers.distinct(), "seller_id", "left")


def join_geolocation(spark, base_dir):
    """Customer-mart columns with the customer zip's centroid, unlocated rows kept with nulls."""
    m = Marts(spark, base_dir)
    return mk.customer_rows_with_centroid(m.sales, m.centroids)


def join_rfm_location(spark, base_dir):
    """Each person's distinct (city, state) with their RFM scores, before incomplete rows leave."""
    rows = reuse(Marts(spark, base_dir).customer.select(
        "customer_unique_id", "customer_city", "customer_state", "order_purchase_timestamp", "order_id", "payment_value"))
    scores = cust.rfm_scores(cust.rfm_metrics(rows))
    places = rows.select("customer_unique_id", "customer_city", "customer_state").distinct()
    return places.join(scores, "customer_unique_id", "left").select(*cust.SEGMENT_COLUMNS)


def semi_join_top_cities(spark, base_dir, k: int = 5):
    """Segment rows whose city is one of the ``k`` cities with the most segment rows."""
    segments = customer_segments(spark, base_dir)
    cities = segments.groupBy("customer_city").agg(F.count(F.lit(1)).alias("_n"))
    top = top_k(cities, "customer_city", "_n", k).select("customer_city")
    return segments.join(F.broadcast(top), "customer_city", "left_semi")


def sort_by_time(spark, base_dir, ascending: bool = True):
    """The sales mart ordered by purchase time (nulls last), ties by order and line."""
    order = F.col("order_purchase_timestamp")
    return Marts(spark, base_dir).sales.orderBy(
        order.asc_nulls_last() if ascending else order.desc_nulls_last(), "order_id", "order_item_id",
        "payment_type", "payment_value", "review_id")


def preview_rows(spark, base_dir, n: int = 5):
    """The ``n`` earliest transactions, a first look at the cleaned item sales."""
    return Marts(spark, base_dir).transactions.orderBy(
        F.col("order_purchase_timestamp").asc_nulls_last(), "order_id", "order_item_id").limit(n)


def date_parts(spark, base_dir):
    """Year, month and date of every order's purchase time."""
    ts = F.col("order_purchase_timestamp")
    return Marts(spark, base_dir).raw.market_orders.select(
        "order_id", F.year(ts).alias("year"), F.month(ts).alias("month"), F.to_date(ts).alias("purchase_date"))


def delivery_performance(spark, base_dir):
    """Whole days to delivery and to the estimate, and the delivery class, of every clean order."""
    orders = mk.clean_orders(Marts(spark, base_dir).raw.market_orders)
    return sv.with_delivery_performance(orders).select(
        "order_id", "days_to_delivered", "estimated_delivery_days", "delivery_performance")


def line_sales(spark, base_dir):
    """Price plus freight of every order line, whatever its order."""
    items = Marts(spark, base_dir).raw.order_items
    return items.select("order_id", "order_item_id", "price", "freight_value",
                        (F.col("price") + F.col("freight_value")).alias("sales"))


def rfm_bins(spark, base_dir):
    """Every person's recency, frequency and monetary bin labels."""
    return rfm_scores(spark, base_dir).select("customer_unique_id", "recency", "frequency", "monetary",
                                              "cus_status", "cus_activities", "cus_value")


def rfm_rating(spark, base_dir):
    """Every person's three scores and weighted rating."""
    return rfm_scores(spark, base_dir).select("customer_unique_id", "cus_status_score", "cus_activities_score",
                                              "cus_value_score", "cus_rating")


def rfm_segment(spark, base_dir):
    """Every person's segment."""
    return rfm_scores(spark, base_dir).select("customer_unique_id", "cus_rating", "segment")


# Further reports ---------------------------------------------------------------

def payment_installments_distribution(spark, base_dir):
    """Payments of mart orders per payment type and number of installments."""
    m = Marts(spark, base_dir)
    return sl.payment_installments_distribution(m.raw.order_payments, m.sales)


def seller_state_flows(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Sales-mart rows, orders, payments and late share per (seller state, customer state) pair."""
    return sl.seller_state_flows(Marts(spark, base_dir).ranged("sales", start, end))


def delivery_by_state(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Orders, mean delivery and promised days, and late share per customer state."""
    return sv.delivery_by_state(Marts(spark, base_dir).ranged("sales", start, end))


def review_answer_delay(spark, base_dir):
    """Reviews of mart orders per score with mean and longest days from creation to answer."""
    m = Marts(spark, base_dir)
    return sv.review_answer_delay(m.raw.order_reviews, m.sales)


def repeat_purchase_rate(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Persons per first-purchase month and the share of them who ordered again."""
    return cust.repeat_purchase_rate(Marts(spark, base_dir).ranged("customer", start, end))


def category_review_scores(spark, base_dir, start: DateLike = None, end: DateLike = None):
    """Mart rows, mean review score and low-score share per English category."""
    return sv.category_review_scores(Marts(spark, base_dir).ranged("sales", start, end))
