"""Reading recent months rightly, and what the coming weeks will bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.cleaning import drop_incomplete
from tradelens.plans.marts import PAYMENT_COLUMNS, UNKNOWN_PRODUCT_CATEGORY, clean_orders, complete_items
from tradelens.sources.tables import RawTables

AGES = (0, 7, 14, 30, 60)
#: Weeks that tell the level of sales, each category's part in them, and how long orders may take to be fully recorded.
LEVEL_WEEKS, SHARE_WEEKS, SETTLING_WEEKS = 8, 26, 8


def sales_completeness(t: RawTables, ages=AGES) -> DataFrame:
    """Per purchase month and age in days: how much of the month's sales the mart showed that long after its end.

    An order shows once it is approved, handed over, delivered and first reviewed.
    Ages that the data has not reached yet are left out. Every order is reduced to
    one row before months are summed, so payments and reviews never multiply lines.
    """
    purchase = F.col("order_purchase_timestamp")
    lines = complete_items(t.order_items).distinct().groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("sales"))
    paid = drop_incomplete(t.order_payments.select(*PAYMENT_COLUMNS), PAYMENT_COLUMNS).select("order_id")
    reviews = (t.order_reviews.groupBy("order_id").agg(F.min("review_creation_date").alias("reviewed"), F.count("review_id").alias("n"))
               .where("n > 0").drop("n"))
    orders = (clean_orders(t.market_orders).join(paid, "order_id", "left_semi").join(reviews, "order_id").join(lines, "order_id")
              .select("order_id", "sales", F.trunc(purchase, "month").alias("month_start"),
                      F.greatest("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "reviewed").alias("visible"))
              .groupBy("order_id", "month_start").agg(F.max("sales").alias("sales"), F.min("visible").alias("visible")))
    moment = lambda age: F.date_add(F.add_months("month_start", 1), age).cast("timestamp_ntz")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(29,2)")
    shown = lambda age: F.col("visible") <= moment(age)
    months = orders.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"), money("sales").alias("sales"),
        *[F.struct(F.lit(age).alias("age_days"), F.count_if(shown(age)).alias("visible_orders"),
                   money(F.when(shown(age), F.col("sales"))).alias("visible_sales")).alias(f"age_{k}") for k, age in enumerate(ages)])
    latest = t.market_orders.agg(F.max(purchase).alias("latest"))
    rows = (months.select("month_start", "orders", "sales", F.inline(F.array(*[f"age_{k}" for k in range(len(ages))])))
            .crossJoin(F.broadcast(latest)).where(moment(F.col("age_days")) <= F.col("latest")))
    return rows.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "age_days", "orders", "visible_orders", "sales", "visible_sales",
        F.try_divide(F.col("visible_sales").cast("double"), F.col("sales").cast("double")).alias("visible_share"))


def sales_forecast(t: RawTables, transactions: DataFrame, dimension: DataFrame, as_of: dt.date, weeks: int = 8) -> DataFrame:
    """Expected sales per category and week from the Monday ``as_of`` on, beside the actual ones where known.

    The level is the weekly mean of the latest weeks, shared out by each category's
    part in the last half year. Orders placed before ``as_of`` count whatever became
    of them, as that isn't known yet; the total is lowered by the part of sales that
    older orders lost because they were never fully recorded.
    """
    if as_of.weekday() != 0:
        raise ValueError(f"as_of must be a Monday, not {as_of:%A}")
    purchase, now = F.col("order_purchase_timestamp"), F.lit(str(as_of)).cast("timestamp_ntz")
    before = lambda n: purchase >= F.lit(str(as_of - dt.timedelta(weeks=n))).cast("timestamp_ntz")
    steps = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    recorded = F.coalesce(F.greatest(*[F.coalesce(F.col(c), now) for c in steps]) < now, F.lit(False))
    named = dimension.withColumnRenamed("product_category_name_english", "category")
    category = F.coalesce("category", F.lit(UNKNOWN_PRODUCT_CATEGORY)).alias("category")
    past = (t.market_orders.where(purchase < now).select("order_id", purchase, recorded.alias("recorded"))
            .join(t.order_items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).cast("double").alias("sales")), "order_id")
            .join(named, "product_id", "left"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("sales"))), F.lit(0.0))
    settled = before(SHARE_WEEKS + SETTLING_WEEKS) & ~before(SETTLING_WEEKS)
    known = past.groupBy(category).agg(
        total(before(LEVEL_WEEKS)).alias("level"), total(before(SHARE_WEEKS)).alias("part"), total(settled).alias("settled"),
        total(settled & F.col("recorded")).alias("kept"), F.min(purchase).alias("first"))
    span = F.least(F.lit(LEVEL_WEEKS), F.ceil(F.datediff(F.lit(as_of), F.min("first")) / 7))
    whole = known.agg(F.try_divide(F.sum("level"), span.cast("double")).alias("weekly"), F.sum("part").alias("parts"),
                      F.coalesce(F.try_divide(F.sum("kept"), F.sum("settled")), F.lit(1.0)).alias("kept_share"))
    expected = F.coalesce(F.try_divide(F.col("weekly") * F.col("kept_share") * F.col("part"), F.col("parts")), F.lit(0.0))
    ends = F.array(*[F.lit(as_of + dt.timedelta(days=7 * k + 6)) for k in range(weeks)])
    ahead = known.crossJoin(F.broadcast(whole)).select("category", expected.alias("forecast"), F.explode(ends).alias("week_end"))
    sold = (transactions.where((purchase >= now) & (purchase < F.lit(str(as_of + dt.timedelta(weeks=weeks))).cast("timestamp_ntz")))
            .join(named, "product_id", "left")
            .groupBy(category, F.date_add(F.lit(as_of), (F.floor(F.datediff(purchase, F.lit(as_of)) / 7) * 7 + 6).cast("int")).alias("week_end"))
            .agg(F.sum("sales").alias("sold")))
    latest = t.market_orders.agg(F.to_date(F.max(purchase)).alias("latest"))
    actual = F.when(F.col("week_end") <= F.col("latest"), F.coalesce("sold", F.lit(0)).cast("decimal(29,2)"))
    return ahead.join(sold, ["category", "week_end"], "left").crossJoin(F.broadcast(latest)).select("category", "week_end", "forecast", actual.alias("actual"))
