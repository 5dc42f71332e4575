"""Invariants across reports, partitionings and session time zones."""

import pytest

from tradelens import jobs


@pytest.mark.parametrize("job", [jobs.sales_trend_yearly, jobs.sales_trend_quarterly,
                                 jobs.sales_trend_monthly, jobs.sales_trend_weekly])
def test_trend_totals_equal_kpi_total(spark, sf001, job):
    total = sum(r.total_sales for r in job(spark, sf001, "2017-03-01", "2018-05-15").collect())
    assert total == jobs.sales_kpis(spark, sf001, "2017-03-01", "2018-05-15").first().total_sales


def test_hexagon_counts_sum_to_located_rows(spark, sf001):
    cells = jobs.customer_hex_density(spark, sf001).collect()
    assert sum(r.points for r in cells) == jobs.customer_mart(spark, sf001).count()


def test_delivery_shares_sum_to_hundred(spark, sf001):
    rows = jobs.delivery_performance_share(spark, sf001).collect()
    assert [r["class"] for r in rows] == ["Early", "On-Time", "Late"]
    assert abs(sum(r.percent for r in rows) - 100) < 0.02
    assert sum(r.rows for r in rows) == jobs.sales_mart(spark, sf001).count()


def test_results_survive_partitioning_and_time_zone(spark, sf001):
    base = sorted(jobs.rfm_scores(spark, sf001).collect())
    late = jobs.delivery_late_rate(spark, sf001).first()[0]
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(jobs.rfm_scores(spark, sf001).collect()) == base
        assert jobs.delivery_late_rate(spark, sf001).first()[0] == late
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_kpi_cards_agree_with_their_reports(spark, sf001):
    cards = {r.metric: r for r in jobs.kpi_report(spark, sf001).collect()}
    k = jobs.sales_kpis(spark, sf001).first()
    assert cards["total_sales"].value == float(k.total_sales)
    assert cards["total_orders"].display == str(k.total_orders)
    assert cards["delivery_late_rate"].display.endswith("%")
    u = jobs.user_counts(spark, sf001).first()
    assert cards["total_customers"].value == u.total_customers


def test_empty_range_gives_zero_sums_and_null_ratios(spark, sf001):
    cards = {r.metric: r for r in jobs.kpi_report(spark, sf001, "2030-01-01", "2030-12-31").collect()}
    assert cards["total_sales"].value == 0 and cards["total_orders"].value == 0
    assert cards["avg_sales"].value is None and cards["delivery_late_rate"].value is None
    assert jobs.sales_trend_monthly(spark, sf001, "2030-01-01", "2030-12-31").count() == 0


def test_approximate_counts_are_close(spark, sf001):
    exact = jobs.user_counts(spark, sf001).first()
    approx = jobs.user_counts_approx(spark, sf001).first()
    assert abs(approx.total_customers - exact.total_customers) <= 0.05 * exact.total_customers
    assert abs(approx.total_sellers - exact.total_sellers) <= 0.05 * exact.total_sellers


def test_ranged_user_counts_and_cards_match_direct_counts(spark, sf001):
    from pyspark.sql import functions as F
    start, end = "2017-06-01", "2018-03-31"
    in_range = F.to_date("order_purchase_timestamp").between(start, end)
    persons = jobs.customer_mart(spark, sf001).where(in_range).select("customer_unique_id").distinct().count()
    sellers = jobs.seller_mart(spark, sf001).where(in_range).select("seller_id").distinct().count()
    got = jobs.user_counts(spark, sf001, start, end).first()
    assert (got.total_customers, got.total_sellers) == (persons, sellers)
    cards = {r.metric: r.value for r in jobs.kpi_report(spark, sf001, start, end).collect()}
    rows = jobs.sales_mart(spark, sf001).where(in_range).count()
    assert cards["total_orders"] == rows and cards["total_customers"] == persons
