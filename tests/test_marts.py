"""Grain and cleaning rules of the marts on hand-built tables."""

import datetime as dt

from tests.builders import T0, customer, item, order, payment, product, review, tables
from tradelens.plans import customers as cust
from tradelens.plans import marts as mk
from tradelens.plans import sales as sl


def _marts(t):
    sales = mk.sales_mart(t)
    centroids = mk.zip_centroids(t.geolocation)
    return sales, mk.customer_mart(sales, centroids), mk.seller_mart(sales, centroids)


def test_payments_fan_out_per_item(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1), item("o1", 2)],
               [payment("o1", 1, value="30.00"), payment("o1", 2, "voucher", "10.00")], [review("r1", "o1")])
    sales, _, _ = _marts(t)
    assert sales.count() == 4
    k = sl.sales_kpis(sales).first()
    assert (float(k.total_sales), k.avg_sales, k.total_orders, k.orders_per_customer) == (80.0, 20.0, 4, 4.0)
    assert sl.trend(sales, "M").first().total_orders == 1


def test_equal_payments_collapse_after_sequence_is_dropped(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1)],
               [payment("o1", 1, "voucher", "5.00"), payment("o1", 2, "voucher", "5.00")], [review("r1", "o1")])
    sales, _, _ = _marts(t)
    assert sales.count() == 1 and float(sl.sales_kpis(sales).first().total_sales) == 5.0


def test_customer_mart_keeps_duplicates(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1)], [payment("o1", 1, value="60.00")],
               [review("r1", "o1"), review("r2", "o1")])
    _, customer_mart, _ = _marts(t)
    assert customer_mart.count() == 2
    m = cust.rfm_metrics(customer_mart).first()
    assert (float(m.monetary), m.frequency, m.recency) == (120.0, 1, 1)


def test_cleaning_removes_incomplete_orders_and_reviewless_orders(spark):
    t = tables(spark, [order("o1", "c1", approved=False), order("o2", "c2")], [item("o1", 1), item("o2", 1)],
               [payment("o1", 1), payment("o2", 1)], [review("r1", "o1")])
    assert [r.order_id for r in mk.transactions(t.market_orders, t.order_items).collect()] == ["o2"]
    assert mk.sales_mart(t).count() == 0


def test_product_missing_weight_loses_its_category(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1)], [payment("o1", 1)], [review("r1", "o1")],
               products=[product("p1", weight=None)])
    sales = mk.sales_mart(t)
    assert sales.first().product_category_name_english == "unknown"
    dim = mk.product_dimension(t.products, t.category_translation)
    ps = mk.product_sales(mk.transactions(t.market_orders, t.order_items), dim, 2018)
    assert ps.first().product_category_name_english == "Unknown"


def test_item_sales_and_payment_sales_differ(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1, price="10.00", freight="2.00")],
               [payment("o1", 1, value="15.00")], [review("r1", "o1")])
    txn = mk.transactions(t.market_orders, t.order_items)
    assert float(sl.monthly_sales(txn, 2018).first().sales) == 12.0
    assert float(sl.trend(mk.sales_mart(t), "M").first().total_sales) == 15.0


def test_person_in_two_cities_counts_twice(spark):
    later = T0 + dt.timedelta(days=3)
    t = tables(spark, [order("o1", "c1"), order("o2", "c2", ts=later)], [item("o1", 1), item("o2", 1)],
               [payment("o1", 1), payment("o2", 1)], [review("r1", "o1"), review("r2", "o2")],
               customers=[customer("c1", "u1", 100, "alpha"), customer("c2", "u1", 100, "alpha ")])
    _, customer_mart, _ = _marts(t)
    assert cust.rfm_metrics(customer_mart).count() == 1
    seg = cust.customer_segments(customer_mart)
    assert sorted(r.customer_city for r in seg.collect()) == ["alpha", "alpha "]


def test_unlocated_rows_leave_customer_mart(spark):
    t = tables(spark, [order("o1", "c1")], [item("o1", 1)], [payment("o1", 1)], [review("r1", "o1")],
               customers=[customer("c1", "u1", 999)])
    sales, customer_mart, seller_mart = _marts(t)
    assert (sales.count(), customer_mart.count(), seller_mart.count()) == (1, 0, 1)
