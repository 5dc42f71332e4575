"""What shipping costs: by distance, and as a campaign that gives it away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import year_range
from tradelens.plans.marts import UNKNOWN_PRODUCT_CATEGORY, clean_orders, complete_items, zip_centroids
from tradelens.plans.risk import distance_km
from tradelens.plans.service import with_delivery_performance
from tradelens.sources.tables import RawTables

BAND_KM = 100
MINIMUMS = (50, 100, 150, 200, 300)


def freight_by_distance(t: RawTables) -> DataFrame:
    """Lines, mean freight, mean days to delivery and late share per band of distance between seller and customer.

    Distances run between the centroids of both zip prefixes. Lines whose customer
    or seller has none are left out. The places join the narrow order and line
    tables, so no wide row is shuffled.
    """
    centroids = zip_centroids(t.geolocation)

    def places(people: DataFrame, side: str) -> DataFrame:
        zips = people.select(f"{side}_id", f"{side}_zip_code_prefix").distinct()
        return zips.join(centroids.toDF(f"{side}_zip_code_prefix", f"{side}_lat", f"{side}_lng"), f"{side}_zip_code_prefix").drop(f"{side}_zip_code_prefix")

    orders = with_delivery_performance(clean_orders(t.market_orders)).select("order_id", "customer_id", "days_to_delivered", "delivery_performance")
    lines = complete_items(t.order_items).select("order_id", "seller_id", "freight_value")
    km = distance_km(*map(F.col, ("customer_lat", "customer_lng", "seller_lat", "seller_lng")))
    rows = (orders.join(places(t.customers, "customer"), "customer_id").join(lines, "order_id").join(places(t.sellers, "seller"), "seller_id")
            .withColumn("from_km", (F.floor(km / BAND_KM) * BAND_KM).cast("int")).where("from_km is not null"))
    late = (F.col("delivery_performance") == "Late").cast("double")
    return rows.groupBy("from_km").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg(F.col("days_to_delivered").cast("double")).alias("avg_delivery_days"), (F.avg(late) * 100).alias("late_rate"))


def free_shipping_cost(transactions: DataFrame, dimension: DataFrame, year: int = 2018, minimums=MINIMUMS) -> DataFrame:
    """Per category and minimum purchase: baskets that reach it, their value and the freight the shop would have paid.

    A basket is what one order holds of one category; its value is without
    freight. All minimums are counted in one pass over the baskets.
    """
    category = F.coalesce("product_category_name_english", F.lit(UNKNOWN_PRODUCT_CATEGORY)).alias("category")
    baskets = (transactions.where(year_range("order_purchase_timestamp", year)).join(dimension, "product_id", "left")
               .groupBy("order_id", category).agg(F.sum("price").alias("value"), F.sum("freight_value").alias("freight")))
    levels = [F.lit(str(m)).cast("decimal(18,2)") for m in minimums]
    reached = lambda c, m: F.coalesce(F.sum(F.when(F.col("value") >= m, F.col(c))), F.lit(0)).cast("decimal(28,2)")
    counts = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("baskets"), F.array(*[
        F.struct(m.alias("minimum"), F.count_if(F.col("value") >= m).alias("qualifying"),
                 reached("value", m).alias("qualifying_value"), reached("freight", m).alias("freight_cost")) for m in levels]).alias("levels"))
    return counts.select("category", "baskets", F.inline("levels")).select(
        "category", "minimum", "baskets", "qualifying", "qualifying_value", "freight_cost")
