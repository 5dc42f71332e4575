"""Checks of the raw tables against one another: broken links, lost orders and payments that don't add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.cleaning import all_present, drop_incomplete
from tradelens.plans.marts import ITEM_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS
from tradelens.sources.tables import RawTables

#: Child table and column, parent table and column.
LINKS = (
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def _link(t: RawTables, child: str, column: str, parent: str, key: str) -> DataFrame:
    values = (getattr(t, child).select(F.col(column).alias("value")).where("value is not null")
              .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    known = getattr(t, parent).select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    broken = F.col("known").isNull()
    return values.join(known, "value", "left").agg(
        F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
        total("n").alias("rows"), total(F.when(broken, F.col("n"))).alias("broken_rows"), F.count_if(broken).alias("broken_values"))


def broken_references(t: RawTables) -> DataFrame:
    """Per link between two raw tables: rows with a value, and the rows and values that no parent row has.

    Values are counted before they are looked up, so a value that most rows share
    crosses the network once for each task.
    """
    return reduce(DataFrame.unionByName, [_link(t, *link) for link in LINKS])


def _paid(payments: DataFrame) -> DataFrame:
    """Money paid per order; stored copies of a payment count once."""
    once = payments.groupBy("order_id", "payment_sequential").agg(F.max("payment_value").alias("paid"))
    return once.groupBy("order_id").agg(F.sum("paid").alias("paid"))


def revenue_reconciliation(t: RawTables, mart: DataFrame) -> DataFrame:
    """Per purchase month: where orders drop out before the sales mart, and the money paid beside the mart's sales.

    Each order counts in the first class that applies: not fully recorded, without
    lines, without payments, without reviews, or in the mart. Lines, payments and
    reviews count where they are usable for the mart, so the last class holds
    exactly its orders. ``mart_sales`` repeats a payment as often as the mart does.
    """
    has = lambda df, name: df.groupBy("order_id").agg(F.lit(True).alias(name))
    items = has(drop_incomplete(t.order_items.select(*ITEM_COLUMNS)), "items")
    payments = has(drop_incomplete(t.order_payments.select(*PAYMENT_COLUMNS)), "payments")
    reviews = has(t.order_reviews.where("review_id is not null"), "reviews")
    sales = mart.groupBy("order_id").agg(F.sum("payment_value").alias("sales"))
    orders = t.market_orders.where("order_purchase_timestamp is not null").select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month"),
        all_present(ORDER_COLUMNS).alias("complete"))
    for facts in (items, payments, reviews, _paid(t.order_payments), sales):
        orders = orders.join(facts, "order_id", "left")
    lost = (F.when(~F.col("complete"), "incomplete").when(F.col("items").isNull(), "no_items")
            .when(F.col("payments").isNull(), "no_payments").when(F.col("reviews").isNull(), "no_reviews").otherwise("mart_orders"))
    classes = ["incomplete", "no_items", "no_payments", "no_reviews", "mart_orders"]
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return orders.withColumn("lost", lost).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("lost") == c).alias(c) for c in classes],
        money("paid").alias("paid"), money(F.when(F.col("lost") == "mart_orders", F.col("paid"))).alias("mart_paid"),
        money("sales").alias("mart_sales"))


def payment_mismatches(t: RawTables) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines, with both sums and the difference."""
    zero = F.lit(0)
    value = t.order_items.where("order_id is not null").groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    both = value.join(_paid(t.order_payments.where("order_id is not null")), "order_id", "full").select(
        "order_id", F.coalesce("value", zero).cast("decimal(29,2)").alias("order_value"),
        F.coalesce("paid", zero).cast("decimal(28,2)").alias("paid"))
    status = t.market_orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"))
    return both.where("order_value <> paid").join(status, "order_id", "left").select(
        "order_id", "order_status", "order_value", "paid", (F.col("paid") - F.col("order_value")).cast("decimal(30,2)").alias("difference"))
