"""Delivery and review service metrics over the sales mart.

Every mart row weighs equally, as on the dashboard: an order counts once per
item x payment x review row it has in the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import whole_days

DELIVERY_CLASSES = ("Early", "On-Time", "Late")


def delivery_days_columns() -> list:
    """Whole days to delivery, whole days to the estimate, and the delivery class."""
    actual = whole_days("order_purchase_timestamp", "order_delivered_customer_date")
    promised = whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return [actual.alias("days_to_delivered"), promised.alias("estimated_delivery_days")]


def delivery_class(actual: str = "days_to_delivered", promised: str = "estimated_delivery_days"):
    """``Early`` when promised - actual > 0, ``On-Time`` when 0, otherwise (null included) ``Late``."""
    margin = F.col(promised) - F.col(actual)
    return F.when(margin > 0, F.lit("Early")).when(margin == 0, F.lit("On-Time")).otherwise(F.lit("Late"))


def with_delivery_performance(df: DataFrame) -> DataFrame:
    """Adds ``days_to_delivered``, ``estimated_delivery_days`` and ``delivery_performance``."""
    return df.select("*", *delivery_days_columns()).withColumn("delivery_performance", delivery_class())


def delivery_days(mart: DataFrame) -> DataFrame:
    """One row per order of the mart with its delivery days and class."""
    orders = mart.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                         "order_estimated_delivery_date").dropDuplicates(["order_id"])
    return with_delivery_performance(orders).select(
        "order_id", "days_to_delivered", "estimated_delivery_days", "delivery_performance"
    )


def _pct(numerator, denominator):
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def late_expr():
    """True when the row is classed ``Late``: delivered after the promised day, or unknown."""
    actual = whole_days("order_purchase_timestamp", "order_delivered_customer_date")
    promised = whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return F.coalesce((promised - actual) < 0, F.lit(True))


def service_aggregates() -> list:
    """Success rate, mean delivery days, late rate and mean review score (one pass)."""
    n = F.count(F.lit(1))
    return [
        _pct(F.count_if(F.col("order_status") == "delivered"), n).alias("delivery_success_rate"),
        F.avg(whole_days("order_purchase_timestamp", "order_delivered_customer_date").cast("double"))
        .alias("avg_delivery_days"),
        _pct(F.count_if(late_expr()), n).alias("delivery_late_rate"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    ]


def delivery_success_rate(mart: DataFrame) -> DataFrame:
    return mart.agg(service_aggregates()[0])


def avg_delivery_days(mart: DataFrame) -> DataFrame:
    return mart.agg(service_aggregates()[1])


def delivery_late_rate(mart: DataFrame) -> DataFrame:
    return mart.agg(service_aggregates()[2])


def avg_review_score(mart: DataFrame) -> DataFrame:
    return mart.agg(service_aggregates()[3])


def delivery_performance_share(mart: DataFrame) -> DataFrame:
    """Rows and percent (2 decimals) of Early, On-Time and Late; always three rows."""
    counts = with_delivery_performance(mart).groupBy("delivery_performance").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = counts.agg(F.sum("rows").alias("_total"))
    classes = mart.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(DELIVERY_CLASSES)], "class string, _order int"
    )
    out = (classes.join(F.broadcast(counts), classes["class"] == counts["delivery_performance"], "left")
           .crossJoin(F.broadcast(total)))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select(
        "class", rows.alias("rows"),
        F.round(_pct(rows, F.col("_total")), 2).alias("percent"), "_order",
    ).orderBy("_order").drop("_order")


def review_score_by_delivery_class(mart: DataFrame) -> DataFrame:
    """Per delivery class: rows, mean review score and share of 1- and 2-star rows."""
    return with_delivery_performance(mart).groupBy("delivery_performance").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.try_divide(F.count_if(F.col("review_score").isin(1, 2)).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("low_score_share"),
    )


def delivery_by_state(mart: DataFrame) -> DataFrame:
    """Per customer state: orders, mean whole days to delivery and to the estimate, late percentage.

    Means and the late share weigh mart rows equally, as the dashboard cards do.
    """
    d = delivery_days_columns()
    return (mart.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg(d[0].cast("double")).alias("avg_delivery_days"),
        F.avg(d[1].cast("double")).alias("avg_estimated_days"),
        service_aggregates()[2]))


def review_answer_delay(reviews: DataFrame, mart: DataFrame) -> DataFrame:
    """Per review score: reviews of mart orders, mean and longest whole days from creation to answer.

    Each (review, order) pair counts once, however many mart rows it has.
    """
    orders = mart.select("order_id").distinct()
    pairs = (reviews.where(F.col("review_id").isNotNull() & F.col("review_score").isNotNull())
             .join(orders, "order_id", "left_semi")
             .select("review_id", "order_id", "review_score",
                     whole_days("review_creation_date", "review_answer_timestamp").alias("_days"))
             .dropDuplicates(["review_id", "order_id"]))
    return pairs.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("_days").cast("double")).alias("avg_answer_days"),
        F.max("_days").alias("max_answer_days"),
    )


def category_review_scores(mart: DataFrame) -> DataFrame:
    """Per English category: mart rows, mean review score and share of 1- and 2-star rows."""
    n = F.count(F.lit(1))
    return mart.where(F.col("product_category_name_english").isNotNull()).groupBy(
        "product_category_name_english").agg(
        n.alias("rows"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.try_divide(F.count_if(F.col("review_score").isin(1, 2)).cast("double"), n.cast("double"))
        .alias("low_score_share"),
    )
