"""Reports for daily operations on the raw tables: open orders, dispatch times and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import whole_days
from tradelens.sources.tables import RawTables

#: Orders with these statuses are not waited for.
CLOSED = ("delivered", "canceled", "unavailable")


def overdue_orders(t: RawTables) -> DataFrame:
    """Open orders past their promised date, as of a day after the latest purchase, with their value.

    ``handed_over`` tells whether the carrier has the parcel, so whom to ask.
    """
    now = t.market_orders.agg((F.max("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY")).alias("now"))
    late = (t.market_orders.where(F.col("order_delivered_customer_date").isNull() & ~F.col("order_status").isin(*CLOSED))
            .crossJoin(F.broadcast(now)).where("order_estimated_delivery_date < now"))
    states = t.customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    value = t.order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    return late.join(states, "customer_id", "left").join(value, "order_id", "left").select(
        "order_id", "order_status", "customer_state", F.col("order_delivered_carrier_date").isNotNull().alias("handed_over"),
        whole_days("order_estimated_delivery_date", "now").alias("days_overdue"),
        F.coalesce("value", F.lit(0)).cast("decimal(29,2)").alias("order_value"))


def seller_response_by_state(t: RawTables) -> DataFrame:
    """Whole days from approval to carrier hand-over per seller state, each seller's part of an order once."""
    times = t.market_orders.select("order_id", whole_days("order_approved_at", "order_delivered_carrier_date").alias("days"))
    parts = t.order_items.select("order_id", "seller_id").distinct()
    return (parts.join(times.where("days is not null"), "order_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id")
            .groupBy("seller_state").agg(F.count(F.lit(1)).alias("dispatches"), F.avg(F.col("days").cast("double")).alias("avg_response_days"),
                                         F.max("days").alias("max_response_days")))


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders per number of lines and of distinct products."""
    baskets = items.where("order_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"))
    return baskets.groupBy("lines", "products").agg(F.count(F.lit(1)).alias("orders"))
