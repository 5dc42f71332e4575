"""How likely an order is to arrive late, from what is known when it is placed.

The model is a logistic regression that Spark trains on all past orders, whatever
their number. Its inputs come from ``facts`` alone, which reads neither an order's
status nor any of its later times nor its reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import whole_days
from tradelens.operators.joins import lookup
from tradelens.plans.marts import zip_centroids
from tradelens.sources.tables import RawTables

KNOWN_AT_PURCHASE = ["order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"]
NUMBERS = ["promised_days", "short_promise", "lines", "value", "freight", "weight", "distance", "no_distance", "same_state"]


def distance_km(a_lat, a_lng, b_lat, b_lng):
    """Great-circle distance on a sphere of radius 6371 km."""
    half = lambda x, y: F.pow(F.sin((F.radians(x) - F.radians(y)) / 2), 2)
    h = half(a_lat, b_lat) + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * half(a_lng, b_lng)
    return 2 * 6371 * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def facts(orders: DataFrame, t: RawTables, *parts: str) -> DataFrame:
    """Model inputs of ``orders``, of which only ``KNOWN_AT_PURCHASE`` is read; columns ``parts`` keep groups of orders apart."""
    centroids = lookup(zip_centroids(t.geolocation))
    place = lambda df, side: df.join(centroids.toDF(f"{side}_zip_code_prefix", f"{side}_lat", f"{side}_lng"), f"{side}_zip_code_prefix", "left")
    customers = place(t.customers, "customer").select("customer_id", "customer_state", "customer_lat", "customer_lng")
    # Places come after the sellers: Spark takes a joined table for much larger than either, and would shuffle the lines for it.
    lines = place(t.order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
                  .join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
                  .join(t.sellers.select("seller_id", "seller_zip_code_prefix", "seller_state"), "seller_id", "left"), "seller")
    km = distance_km(*map(F.col, ("customer_lat", "customer_lng", "seller_lat", "seller_lng")))
    log = lambda c: F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))
    promised = whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return (orders.select(*KNOWN_AT_PURCHASE, *parts).join(customers, "customer_id", "left").join(lines, "order_id", "left")
            .groupBy("order_id", "order_purchase_timestamp", "order_estimated_delivery_date", *parts).agg(
                F.count("product_id").cast("double").alias("lines"), log(F.sum("price")).alias("value"),
                log(F.sum("freight_value")).alias("freight"), log(F.sum("product_weight_g")).alias("weight"),
                log(F.max(km)).alias("distance"), F.max(km).isNull().cast("double").alias("no_distance"),
                F.coalesce(F.avg((F.col("customer_state") == F.col("seller_state")).cast("double")), F.lit(0.0)).alias("same_state"))
            .select("*", promised.cast("double").alias("promised_days"), F.exp(-promised / 7).alias("short_promise"),
                    (F.month("order_purchase_timestamp") - 1).cast("double").alias("month"),
                    F.weekday("order_purchase_timestamp").cast("double").alias("weekday")))


def late(orders: DataFrame, *parts: str) -> DataFrame:
    """Delivered orders with whether they came after the promised day."""
    took = lambda c: whole_days("order_purchase_timestamp", c)
    return orders.select("order_id", *parts, (took("order_delivered_customer_date") > took("order_estimated_delivery_date")).alias("late"))


def fit(known: DataFrame, outcome: DataFrame | None = None) -> PipelineModel:
    """Learn the risk from the ``facts`` of past orders and whether each was ``late``, unless they have that column already."""
    rows = (known if outcome is None else known.join(outcome, "order_id")).withColumn("label", F.col("late").cast("double"))
    coded = OneHotEncoder(inputCols=["month", "weekday"], outputCols=["months", "weekdays"], handleInvalid="keep")
    joined = VectorAssembler(inputCols=[*NUMBERS, "months", "weekdays"], outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50, probabilityCol="risks")
    return Pipeline(stages=[coded, joined, model]).fit(rows)


def score(model: PipelineModel, known: DataFrame, *kept: str) -> DataFrame:
    """``order_id`` and ``late_risk``, from 0 to 1, of orders by their ``facts``, and the columns ``kept``."""
    return model.transform(known).select("order_id", vector_to_array("risks")[1].alias("late_risk"), *kept)
