"""Calendar trends: totals per period with empty periods filled as zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.timefn import period_end, period_label, period_start, period_step

PERIODS = ("Y", "Q", "M", "W")


def period_totals(
    df: DataFrame,
    period: str,
    ts_column: str = "order_purchase_timestamp",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct orders and payment sum per period (and ``keys``), without gap filling."""
    pe = period_end(F.to_date(F.col(ts_column)), period)
    return (
        df.select(pe.alias("period_end"), *keys, "order_id", "payment_value")
        .groupBy("period_end", *keys)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("payment_value").alias("total_sales"),
        )
    )


def fill_calendar(totals: DataFrame, period: str) -> DataFrame:
    """Add every period between the first and last occupied one, with zeros.

    Each occupied period adds the empty ones up to the next, found by a window
    over the per-period totals. These are bounded by the calendar, not by the
    data, and are computed once.
    """
    start = period_start(F.col("period_end"), period)
    following = period_start(F.lead("period_end").over(Window.orderBy("period_end")), period)
    money = totals.schema["total_sales"].dataType
    spans = totals.where(F.col("period_end").isNotNull()).select(
        "*", start.alias("_first"), F.coalesce(F.date_sub(following, 1), start).alias("_last"))
    filled = spans.select("*", F.explode(F.sequence("_first", "_last", period_step(period))).alias("_start"))
    own = F.col("_start") == F.col("_first")
    return filled.select(
        period_end(F.col("_start"), period).alias("period_end"),
        F.when(own, F.col("total_orders")).otherwise(0).cast("bigint").alias("total_orders"),
        F.coalesce(F.when(own, F.col("total_sales")), F.lit(0).cast(money)).cast(money).alias("total_sales"),
    ).select("period_end", period_label(F.col("period_end"), period).alias("order_purchase_timestamp"),
             "total_orders", "total_sales")


def sales_trend(df: DataFrame, period: str, ts_column: str = "order_purchase_timestamp") -> DataFrame:
    """Distinct orders and payment totals per period, empty periods as zeros.

    Periods are named by their last day (``period_end``) and labelled in the
    column ``order_purchase_timestamp``: ``2018``, ``Q2 2018``, ``Apr 18`` or
    ``W-01 2019``. Any other period name raises ``ValueError``.
    """
    period_step(period)
    return fill_calendar(period_totals(df, period, ts_column), period)


def daily_totals(df: DataFrame, ts_column: str = "order_purchase_timestamp") -> DataFrame:
    """One row per day, from which :func:`trend_of_days` makes the trend of any period.

    An order with rows on several days counts once per period. So each day has, for
    every kind of period, its orders without an earlier day in the same period; these
    add up to the period's distinct orders. The rows are shuffled once, by order.
    """
    orders = (df.select("order_id", F.to_date(ts_column).alias("day"), "payment_value").repartition("order_id")
              .groupBy("order_id", "day").agg(F.sum("payment_value").alias("payment_value")))
    earlier = orders.withColumn("earlier", F.lag("day").over(Window.partitionBy("order_id").orderBy("day")))

    def first_in(period: str):
        return F.col("order_id").isNotNull() & ~period_end(F.col("earlier"), period).eqNullSafe(period_end(F.col("day"), period))

    return earlier.groupBy("day").agg(F.sum("payment_value").cast("decimal(28,2)").alias("payment_value"),
                                      *[F.count_if(first_in(p)).alias(f"orders_{p}") for p in PERIODS])


def trend_of_days(days: DataFrame, period: str) -> DataFrame:
    """As :func:`sales_trend`, from the rows of :func:`daily_totals`."""
    totals = days.groupBy(period_end(F.col("day"), period).alias("period_end")).agg(
        F.sum(f"orders_{period}").alias("total_orders"), F.sum("payment_value").alias("total_sales"))
    return fill_calendar(totals, period)
