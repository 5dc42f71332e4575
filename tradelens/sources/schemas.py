"""Declared schemas of the raw marketplace tables and of the three marts.

Columns are bound by name, never by position, and every column is nullable.
Money is ``decimal(18,2)`` so that sums are exact and independent of the order
in which partitions are combined; timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    "sellers": _schema(
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    "market_orders": _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "category_translation": _schema(
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
}

# The nine raw tables in the order the assessment reports list them.
RAW_TABLES: tuple[str, ...] = (
    "customers",
    "sellers",
    "market_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "category_translation",
    "geolocation",
)

ORDER_TIMESTAMPS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SALES_MART_SCHEMA = _schema(
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("order_item_id", INT),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
    ("payment_type", STR),
    ("payment_value", MONEY),
    ("review_id", STR),
    ("review_score", INT),
    ("product_category_name_english", STR),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", INT),
    ("customer_city", STR),
    ("customer_state", STR),
    ("seller_zip_code_prefix", INT),
    ("seller_city", STR),
    ("seller_state", STR),
)

CUSTOMER_MART_SCHEMA = _schema(
    ("order_id", STR),
    ("order_item_id", INT),
    ("order_purchase_timestamp", TS),
    ("product_id", STR),
    ("product_category_name_english", STR),
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("payment_type", STR),
    ("payment_value", MONEY),
    ("customer_zip_code_prefix", INT),
    ("customer_city", STR),
    ("customer_state", STR),
    ("geolocation_lat", DBL),
    ("geolocation_lng", DBL),
)

SELLER_MART_SCHEMA = _schema(
    ("order_id", STR),
    ("order_item_id", INT),
    ("order_purchase_timestamp", TS),
    ("product_id", STR),
    ("product_category_name_english", STR),
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("payment_type", STR),
    ("payment_value", MONEY),
    ("order_approved_at", TS),
    ("shipping_limit_date", TS),
    ("order_status", STR),
    ("order_delivered_carrier_date", TS),
    ("seller_id", STR),
    ("seller_zip_code_prefix", INT),
    ("seller_city", STR),
    ("seller_state", STR),
    ("review_id", STR),
    ("review_score", INT),
    ("geolocation_lat", DBL),
    ("geolocation_lng", DBL),
)

MART_SCHEMAS: dict[str, T.StructType] = {
    "sales": SALES_MART_SCHEMA,
    "customer": CUSTOMER_MART_SCHEMA,
    "seller": SELLER_MART_SCHEMA,
}

# Timestamp columns a stored mart may carry; the dashboard loader parses
# whichever of them are present.
MART_TIMESTAMPS: tuple[str, ...] = ORDER_TIMESTAMPS + ("shipping_limit_date",)
