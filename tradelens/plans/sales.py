"""Sales reports: monthly item sales, peak-month categories, calendar trends,
KPIs, category rankings and distributions.

"Sales" has two meanings, kept apart on purpose: item sales (price plus
freight, from the transactions) answer the analysis questions, while the
dashboard's reports sum the payment values of sales-mart rows, where a
payment repeats once per item and review of its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.formatting import compact_currency, compact_number
from tradelens.functions.timefn import (
    month_label,
    month_year_label,
    quarter_label,
    week_label,
    year_label,
    year_range,
)
from tradelens.operators.topk import count_by, top_k, top_k_per_group
from tradelens.operators.trend import period_totals, sales_trend
from tradelens.plans.service import service_aggregates

PEAK_MONTHS = (3, 4, 5)


def monthly_sales(transactions_df: DataFrame, year: int = 2018) -> DataFrame:
    """Exact item sales per calendar month of ``year``; months without rows are absent."""
    return (
        transactions_df.where(year_range("order_purchase_timestamp", year))
        .groupBy(F.month("order_purchase_timestamp").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .select("month", month_label(F.make_date(F.lit(year), F.col("month"), F.lit(1))).alias("month_name"),
                "sales")
    )


def monthly_sales_vs_average(transactions_df: DataFrame, year: int = 2018) -> DataFrame:
    """Each month's item sales beside the mean of the monthly totals (a dozen rows at most)."""
    months = monthly_sales(transactions_df, year)
    return months.withColumn("average_sales", F.avg(F.col("sales").cast("double")).over(Window.partitionBy()))


def category_month_counts(product_sales_df: DataFrame, months=PEAK_MONTHS) -> DataFrame:
    """Item rows per (month, English category) over the given months."""
    return (
        product_sales_df.select(F.month("order_purchase_timestamp").alias("month"),
                                "product_category_name_english")
        .where(F.col("month").isin(*months))
        .groupBy("month", "product_category_name_english")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def top_categories_per_month(product_sales_df: DataFrame, months=PEAK_MONTHS, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most item rows in each of the months, ranked."""
    counts = category_month_counts(product_sales_df, months)
    return top_k_per_group(counts, "month", "product_category_name_english", "quantity", k).select(
        "month", "rank", "product_category_name_english", "quantity"
    )


def peak_top_categories(product_sales_df: DataFrame, months=PEAK_MONTHS, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most item rows over all the months together."""
    counts = category_month_counts(product_sales_df, months).groupBy("product_category_name_english").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    return top_k(counts, "product_category_name_english", "total_quantity", k).select(
        F.col("product_category_name_english").alias("product"), "total_quantity"
    )


def trend(mart: DataFrame, period: str) -> DataFrame:
    """Distinct orders and payment totals per period with empty periods as zeros."""
    return sales_trend(mart, period)


def category_sales_trend_monthly(mart: DataFrame) -> DataFrame:
    """Distinct orders and payment totals per (month, English category); no gap filling."""
    return period_totals(mart, "M", keys=("product_category_name_english",)).select(
        "period_end", "product_category_name_english", "total_orders", "total_sales"
    )


def sales_aggregates() -> list:
    """Total and mean payment, row count and rows per distinct customer id (one pass)."""
    n = F.count(F.lit(1))
    total = F.sum("payment_value")
    money = "decimal(28,2)"
    return [
        F.coalesce(total, F.lit(0).cast(money)).cast(money).alias("total_sales"),
        F.try_divide(total.cast("double"), n.cast("double")).alias("avg_sales"),
        n.cast("bigint").alias("total_orders"),
        F.try_divide(n.cast("double"), F.count_distinct("customer_id").cast("double")).alias("orders_per_customer"),
    ]


def sales_kpis(mart: DataFrame) -> DataFrame:
    """One row: total and average payment, row count and rows per customer id."""
    return mart.agg(*sales_aggregates())


def state_kpis(mart: DataFrame) -> DataFrame:
    """Sales and service KPIs per customer state, in one grouped pass."""
    svc = service_aggregates()
    return (
        mart.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(*sales_aggregates(), svc[0], svc[2], svc[3])
    )


def seller_scorecard(mart: DataFrame) -> DataFrame:
    """Per seller: rows, distinct orders, payments, mean review score and late percentage."""
    svc = service_aggregates()
    return mart.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_sales"),
        svc[3],
        svc[2].alias("late_rate"),
    )


def category_ranking(mart: DataFrame, k: int = 5, ascending: bool = False) -> DataFrame:
    """The ``k`` English categories with the most (or fewest) mart rows; ties by name."""
    counts = count_by(mart, "product_category_name_english", "quantity")
    return top_k(counts, "product_category_name_english", "quantity", k, ascending).select(
        F.col("product_category_name_english").alias("product_category"), "quantity"
    )


PREVIEW_COLUMNS = ["order_id", "order_item_id", "order_purchase_timestamp", "payment_type",
                   "payment_value", "review_id", "product_category_name_english"]


def latest_sales_preview(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest mart rows (each task keeps only its own ``n`` newest)."""
    return mart.select(*PREVIEW_COLUMNS).orderBy(
        F.col("order_purchase_timestamp").desc(), "order_id", "order_item_id", "payment_type",
        "payment_value", "review_id",
    ).limit(n)


def time_bounds(mart: DataFrame) -> DataFrame:
    """First and last purchase dates: the dashboard's default range."""
    return mart.agg(F.to_date(F.min("order_purchase_timestamp")).alias("first_date"),
                    F.to_date(F.max("order_purchase_timestamp")).alias("last_date"))


def distribution(mart: DataFrame, column: str) -> DataFrame:
    """Mart rows per non-null value of ``column``."""
    return count_by(mart, column, "rows")


def payment_type_distribution(mart: DataFrame) -> DataFrame:
    """Rows per payment type, flagging types with at least half the largest count."""
    counts = distribution(mart, "payment_type")
    largest = F.max("rows").over(Window.partitionBy())
    return counts.withColumn("at_least_half_max", F.col("rows") * 2 >= largest)


def state_sales_labels(mart: DataFrame, symbol: str = "R$") -> DataFrame:
    """Payment totals per customer state with their short currency label."""
    totals = mart.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.sum("payment_value").alias("total_sales")
    )
    return totals.withColumn("label", compact_currency("total_sales", symbol))


def monthly_sales_labels(mart: DataFrame) -> DataFrame:
    """Monthly payment totals with short axis labels."""
    return sales_trend(mart, "M").select("period_end", "total_sales",
                                         compact_number("total_sales").alias("label"))


def period_labels(orders: DataFrame) -> DataFrame:
    """Labels of month, quarter, year and week for every distinct purchase date."""
    dates = orders.select(F.to_date("order_purchase_timestamp").alias("purchase_date")).where(
        F.col("purchase_date").isNotNull()
    ).distinct()
    d = F.col("purchase_date")
    return dates.select(
        "purchase_date", month_label(d).alias("month_label"), month_year_label(d).alias("month_year_label"),
        quarter_label(d).alias("quarter_label"), year_label(d).alias("year_label"),
        week_label(d).alias("week_label"),
    )




def payment_installments_distribution(payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Payments of the mart's orders per (payment type, installments): count, orders and value.

    The mart drops installments, so the complete payment rows of the orders
    present in the mart are used; each payment counts once here, not once per
    item and review, and stored copies of a payment count once.
    """
    orders = mart.select("order_id").distinct()
    complete = payments.where(
        F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull()
        & F.col("payment_type").isNotNull() & F.col("payment_installments").isNotNull()
        & F.col("payment_value").isNotNull())
    return (complete.distinct().join(orders, "order_id", "left_semi")
            .groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").alias("total_value")))


def seller_state_flows(mart: DataFrame) -> DataFrame:
    """Mart rows, distinct orders, payment totals and late percentage per (seller state, customer state)."""
    svc = service_aggregates()
    return (mart.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").alias("total_sales"), svc[2]))
