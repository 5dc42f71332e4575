"""Cleaning and the three marts: sales, customer and seller.

Plan shape of the sales mart, chosen for very large inputs:

* customers are attached to clean orders *before* the item fan-out, so the
  shuffle by ``customer_id`` moves one narrow row per order rather than one
  wide row per item x payment x review;
* items, payments and reviews then join on ``order_id`` one after the other
  and share a single hash partitioning by ``order_id``;
* the full-row distinct runs on that same partitioning (every column set it
  groups by contains ``order_id``), so it adds no shuffle;
* the category and seller lookups meet the narrow order lines, before payments
  and reviews multiply them, as plain joins: Spark broadcasts a lookup that is
  small by its measured size and splits skewed partitions of a larger one.

The rules of the mart are kept exactly as the analysis defined them: each
item repeats once per payment and per review of its order, and the distinct
runs after the payment sequence number is dropped, so two equal payments of
one type collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import parse_timestamp_lenient, parse_timestamp_strict, year_range
from tradelens.operators.cleaning import all_present, drop_incomplete
from tradelens.sources.schemas import (
    CUSTOMER_MART_SCHEMA,
    ORDER_TIMESTAMPS,
    RAW_SCHEMAS,
    SALES_MART_SCHEMA,
    SELLER_MART_SCHEMA,
)
from tradelens.sources.tables import RawTables

ORDER_COLUMNS = RAW_SCHEMAS["market_orders"].names
ITEM_COLUMNS = RAW_SCHEMAS["order_items"].names
PAYMENT_COLUMNS = RAW_SCHEMAS["order_payments"].names
CUSTOMER_COLUMNS = RAW_SCHEMAS["customers"].names
SELLER_COLUMNS = RAW_SCHEMAS["sellers"].names
TRANSACTION_COLUMNS = ["order_id", "order_item_id", "customer_id", "order_purchase_timestamp",
                       "product_id", "seller_id", "price", "freight_value"]
UNKNOWN_SALES_CATEGORY = "unknown"
UNKNOWN_PRODUCT_CATEGORY = "Unknown"


def typed_timestamps(df: DataFrame, columns=ORDER_TIMESTAMPS) -> DataFrame:
    """Give ``columns`` the zone-less timestamp type; text is parsed strictly."""
    out = []
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for c in df.columns:
        if c in columns and types[c] == "string":
            out.append(parse_timestamp_strict(F.col(c), c).alias(c))
        elif c in columns and types[c] != "timestamp_ntz":
            out.append(F.col(c).cast("timestamp_ntz").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders whose eight fields are all present, with typed timestamps.

    An order lacking an approval, carrier or delivery time is removed whatever
    its status, so nearly every kept order is delivered. A malformed
    timestamp in text input fails the job.
    """
    return drop_incomplete(typed_timestamps(orders.select(*ORDER_COLUMNS)), ORDER_COLUMNS)


def complete_items(items: DataFrame) -> DataFrame:
    return drop_incomplete(items.select(*ITEM_COLUMNS), ITEM_COLUMNS)


def transactions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item-level sales of clean orders with ``sales = price + freight_value``."""
    clean = clean_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    lines = complete_items(items).select("order_id", "order_item_id", "product_id", "seller_id",
                                         "price", "freight_value")
    return clean.join(lines, "order_id", "inner").select(
        *TRANSACTION_COLUMNS, (F.col("price") + F.col("freight_value")).alias("sales")
    )


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order line with its clean order's fields, null when the order was cleaned away."""
    clean = clean_orders(orders)
    lines = items.select(*ITEM_COLUMNS)
    return clean.join(lines, "order_id", "right").select(*ORDER_COLUMNS, *ITEM_COLUMNS[1:])


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Fully described products with their English category name.

    A product missing any attribute, even a weight, is absent, as is one whose
    category has no translation.
    """
    complete = drop_incomplete(products.select(*RAW_SCHEMAS["products"].names))
    lookup = drop_incomplete(translation.select("product_category_name", "product_category_name_english"))
    return complete.join(lookup, "product_category_name", "inner").select(
        "product_id", "product_category_name_english"
    ).distinct()


def product_sales(transactions_df: DataFrame, dimension: DataFrame, year: int = 2018) -> DataFrame:
    """One year of item sales with the English category, ``Unknown`` when missing."""
    year_rows = transactions_df.where(year_range("order_purchase_timestamp", year))
    return year_rows.join(dimension, "product_id", "left").select(
        "order_id", "order_item_id", "order_purchase_timestamp", "product_id", "sales",
        F.coalesce("product_category_name_english", F.lit(UNKNOWN_PRODUCT_CATEGORY))
        .alias("product_category_name_english"),
    )


def sales_mart(t: RawTables, dimension: DataFrame | None = None) -> DataFrame:
    """Wide sales mart: each line of each clean order with payments, review, category, customer, seller."""
    if dimension is None:
        dimension = product_dimension(t.products, t.category_translation)
    customers = t.customers.select(*CUSTOMER_COLUMNS)
    orders = clean_orders(t.market_orders).join(customers, "customer_id", "left")
    sellers = t.sellers.select(*SELLER_COLUMNS).distinct()
    # Lookups meet the narrow order lines, before payments and reviews multiply them.
    items = (complete_items(t.order_items).join(dimension, "product_id", "left").join(sellers, "seller_id", "left")
             .withColumn("product_category_name_english",
                         F.coalesce("product_category_name_english", F.lit(UNKNOWN_SALES_CATEGORY))))
    payments = drop_incomplete(t.order_payments.select(*PAYMENT_COLUMNS), PAYMENT_COLUMNS).select(
        "order_id", "payment_type", "payment_value"
    )
    reviews = t.order_reviews.where(F.col("review_id").isNotNull()).select(
        "order_id", "review_id", "review_score"
    )
    return (
        orders.join(items, "order_id", "inner")
        .join(payments, "order_id", "inner")
        .join(reviews, "order_id", "inner")
        .distinct()
        .select(*SALES_MART_SCHEMA.names)
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of every zip prefix; repeated points keep their weight."""
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
             F.avg("geolocation_lng").alias("geolocation_lng"))
    )


def _with_centroid(rows: DataFrame, centroids: DataFrame, zip_column: str) -> DataFrame:
    lookup = centroids.withColumnRenamed("geolocation_zip_code_prefix", zip_column)
    return rows.join(lookup, zip_column, "left")


CUSTOMER_BASE_COLUMNS = CUSTOMER_MART_SCHEMA.names[:12]
SELLER_BASE_COLUMNS = SELLER_MART_SCHEMA.names[:19]


def customer_rows_with_centroid(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """The customer mart's twelve columns with the zip centroid, before unlocated rows leave."""
    return _with_centroid(sales.select(*CUSTOMER_BASE_COLUMNS), centroids, "customer_zip_code_prefix").select(
        *CUSTOMER_MART_SCHEMA.names
    )


def customer_mart(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """Located sales rows with the customer's place and zip centroid; duplicates kept."""
    return drop_incomplete(customer_rows_with_centroid(sales, centroids))


def seller_mart(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """Located sales rows with the seller's place, status, review and zip centroid; duplicates kept."""
    rows = _with_centroid(sales.select(*SELLER_BASE_COLUMNS), centroids, "seller_zip_code_prefix")
    return drop_incomplete(rows.select(*SELLER_MART_SCHEMA.names))


def with_users(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """Sales rows with ``buyer`` and ``vendor``, null where the customer or seller mart would drop the row."""
    located = centroids.dropna().select("geolocation_zip_code_prefix", F.lit(True).alias("located"))
    for zip_column, name, user, needed in (("customer_zip_code_prefix", "buyer", "customer_unique_id", CUSTOMER_BASE_COLUMNS),
                                           ("seller_zip_code_prefix", "vendor", "seller_id", SELLER_BASE_COLUMNS)):
        lookup = located.withColumnRenamed("geolocation_zip_code_prefix", zip_column)
        sales = sales.join(lookup, zip_column, "left").withColumn(
            name, F.when(F.col("located") & all_present(needed), F.col(user))).drop("located")
    return sales


def parse_order_timestamps(orders_text: DataFrame, lenient: bool = False) -> DataFrame:
    """``order_id`` and the five order timestamps parsed from text.

    Strict parsing fails the job on any malformed value; lenient parsing turns
    text that is not a valid timestamp (such as ``2018-02-30`` or ``pending``)
    into null.
    """
    cols = []
    for c in ORDER_TIMESTAMPS:
        parsed = parse_timestamp_lenient(F.col(c)) if lenient else parse_timestamp_strict(F.col(c), c)
        cols.append(parsed.alias(c))
    return orders_text.select("order_id", *cols)
