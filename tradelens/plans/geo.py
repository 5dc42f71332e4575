"""Map aggregations: hexagon density of customers, seller dots, map centre.

A browser map would receive every point; here the map's work is done as
Spark aggregations and only the per-cell tables leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.hexgrid import axial_cell, project, radius_for


def customer_hex_density(customer_rows: DataFrame) -> DataFrame:
    """Located customer-mart rows per hexagonal cell; cell size set by the point count.

    The point count and reference latitude are a one-row aggregate broadcast
    to every task, and the cell counts are partially aggregated per task.
    """
    pts = customer_rows.select(F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    stats = pts.agg(F.count(F.lit(1)).alias("_n"), F.round(F.avg("lat"), 0).alias("_lat0"))
    stats = stats.select(radius_for(F.col("_n")).alias("radius_m"), "_lat0")
    located = pts.crossJoin(F.broadcast(stats))
    x, y = project(F.col("lat"), F.col("lng"), F.col("_lat0"))
    q, r = axial_cell(x, y, F.col("radius_m").cast("double"))
    return (located.select(q.alias("q"), r.alias("r"), "radius_m")
            .groupBy("q", "r", "radius_m").agg(F.count(F.lit(1)).alias("points"))
            .select("q", "r", "points", "radius_m"))


def seller_points(seller_rows: DataFrame) -> DataFrame:
    """Seller-mart rows per seller zip with the zip's centroid: the map's weighted seller dots."""
    return seller_rows.groupBy("seller_zip_code_prefix").agg(
        F.max("geolocation_lat").alias("geolocation_lat"),
        F.max("geolocation_lng").alias("geolocation_lng"),
        F.count(F.lit(1)).alias("points"),
    )


def map_center(customer_rows: DataFrame) -> DataFrame:
    """Row-weighted mean customer coordinate and the number of points."""
    return customer_rows.agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.count(F.lit(1)).alias("points"),
    )
