"""Small hand-built raw tables for rule tests. All ids and values are made up."""

import datetime as dt
from decimal import Decimal

from tradelens.sources.schemas import RAW_SCHEMAS
from tradelens.sources.tables import RawTables

T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def order(oid, cust, ts=T0, status="delivered", approved=True, delivered_days=5, estimate_days=10):
    return (oid, cust, status, ts, ts + dt.timedelta(hours=1) if approved else None, ts + dt.timedelta(days=1),
            ts + dt.timedelta(days=delivered_days) if delivered_days is not None else None,
            dt.datetime.combine((ts + dt.timedelta(days=estimate_days)).date(), dt.time()))


def item(oid, n, pid="p1", sid="s1", price="10.00", freight="2.00"):
    return (oid, n, pid, sid, T0 + dt.timedelta(days=2), Decimal(price), Decimal(freight))


def payment(oid, seq, kind="credit_card", value="30.00"):
    return (oid, seq, kind, 1, Decimal(value))


def review(rid, oid, score=5):
    return (rid, oid, score, None, None, T0, T0)


def product(pid, cat="cat_a", weight=100):
    return (pid, cat, 10, 100, 1, weight, 10, 10, 10)


def customer(cid, person, zip_=100, city="alpha", state="AA"):
    return (cid, person, zip_, city, state)


def tables(spark, orders, items=(), payments=(), reviews=(), products=None, translation=None,
           customers=None, sellers=None, geolocation=None) -> RawTables:
    def df(name, rows):
        return spark.createDataFrame(list(rows), RAW_SCHEMAS[name])
    products = products if products is not None else [product("p1")]
    translation = translation if translation is not None else [("cat_a", "category_a")]
    customers = customers if customers is not None else [customer(o[1], "person_" + o[1]) for o in orders]
    sellers = sellers if sellers is not None else [("s1", 200, "beta", "BB")]
    geolocation = geolocation if geolocation is not None else [(100, -10.0, -40.0, "alpha", "AA"),
                                                               (200, -12.0, -42.0, "beta", "BB")]
    return RawTables(
        customers=df("customers", customers), sellers=df("sellers", sellers),
        market_orders=df("market_orders", orders), order_items=df("order_items", items),
        order_payments=df("order_payments", payments), order_reviews=df("order_reviews", reviews),
        products=df("products", products), category_translation=df("category_translation", translation),
        geolocation=df("geolocation", geolocation),
    )
