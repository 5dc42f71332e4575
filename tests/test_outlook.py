"""Forecasts, recommendations and the erasure of people."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import customer, item, order, payment, product, review, tables
from tests.conftest import rows_of_spark
from tests.test_plans import plan_text
from tradelens import jobs
from tradelens.plans import affinity, erasure, marts, outlook
from tradelens.plans.reports import MART_NAMES, mart_path
from tradelens.sources.tables import load_tables, table_path

MONDAY = dt.date(2018, 6, 4)


def _errors(rows, key):
    sums = {}
    for r in rows:
        forecast, actual = sums.get(r[key], (0, 0))
        sums[r[key]] = forecast + r.forecast, actual + float(r.actual)
    return sum(abs(f - a) for f, a in sums.values()) / sum(a for _, a in sums.values())


def test_forecast_comes_close(spark, sf01):
    rows = jobs.sales_forecast(spark, sf01, MONDAY).collect()
    assert len({(r.category, r.week_end) for r in rows}) == len(rows) and len({r.week_end for r in rows}) == 8
    assert all(r.forecast >= 0 and r.week_end.weekday() == 6 for r in rows)
    assert _errors(rows, "week_end") < 0.2 and _errors(rows, "category") < 0.3
    with pytest.raises(ValueError, match="Monday"):
        jobs.sales_forecast(spark, sf01, "2018-06-05")


def test_forecast_knows_nothing_later(spark, sf001):
    raw = load_tables(spark, sf001)
    now = F.lit(str(MONDAY)).cast("timestamp_ntz")
    steps = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    past = raw.market_orders.where(F.col("order_purchase_timestamp") < now).withColumns(
        {c: F.when(F.col(c) < now, F.col(c)) for c in steps} | {"order_status": F.lit(None).cast("string")})
    dimension = marts.product_dimension(raw.products, raw.category_translation)
    forecasts = []
    for orders in (raw.market_orders, past):
        t = marts.transactions(orders, raw.order_items)
        known = type(raw)(**{**dict(raw.items()), "market_orders": orders})
        forecasts.append({(r.category, r.week_end): r.forecast for r in outlook.sales_forecast(known, t, dimension, MONDAY).collect()})
    assert forecasts[0].keys() == forecasts[1].keys() and all(forecasts[1][k] == pytest.approx(v) for k, v in forecasts[0].items())


def test_forecast_of_a_young_shop(spark):
    orders = [order("a", "a", dt.datetime(2018, 5, 30)), order("b", "b", dt.datetime(2018, 6, 12))]
    t = tables(spark, orders, [item("a", 1), item("b", 1), item("b", 2, "p2")], products=[product("p1"), product("p2", "cat_x")])
    rows = outlook.sales_forecast(t, marts.transactions(t.market_orders, t.order_items), marts.product_dimension(t.products, t.category_translation),
                                  MONDAY, 3).orderBy("week_end").collect()
    assert [(r.category, r.forecast, r.actual) for r in rows] == [("category_a", 12, 0), ("category_a", 12, None), ("category_a", 12, None)]
    empty = tables(spark, [])
    assert outlook.sales_forecast(empty, marts.transactions(empty.market_orders, empty.order_items),
                                  marts.product_dimension(empty.products, empty.category_translation), MONDAY).count() == 0


def test_recommendations_hit_as_often_as_best_sellers(spark, sf01):
    m = jobs.Marts(spark, sf01)
    bought = affinity.purchases(m.transactions, m.raw.customers, m.dimension).collect()
    cutoff = max(r.order_purchase_timestamp for r in m.raw.market_orders.dropna().select("order_purchase_timestamp").collect()).date() - dt.timedelta(days=90)
    before, after, buyers = {}, {}, {}
    for r in bought:
        side = before if r.order_purchase_timestamp.date() < cutoff else after
        side.setdefault(r.customer_unique_id, set()).add(r.category)
    for owned in before.values():
        for c in owned:
            buyers[c] = buyers.get(c, 0) + 1
    offers = {}
    for r in jobs.category_recommendations(spark, sf01).collect():
        offers.setdefault(r.customer_unique_id, {})[r.rank] = r.category
    assert offers.keys() == before.keys()
    assert all(sorted(o) == [1, 2, 3, 4, 5] and len(set(o.values())) == 5 and not before[p] & set(o.values()) for p, o in offers.items())
    popular = sorted(buyers, key=lambda c: (-buyers[c], c))
    new = {p: (after[p] - owned) & buyers.keys() for p, owned in before.items() if p in after}
    hits = sum(len(c & set(offers[p].values())) for p, c in new.items())
    assert hits >= 0.9 * sum(len(c & set([x for x in popular if x not in before[p]][:5])) for p, c in new.items())


def test_recommendations_follow_what_goes_together(spark):
    bought = [(f"p{i}", c) for i in range(400) for c in (("tea", "cups") if i % 2 else ("nails", "hammer"))] + [("x", "tea"), ("y", "hammer"), ("z", "tea"), ("z", "cups")]
    bought += [("all", c) for c in ("tea", "cups", "nails", "hammer")]
    rows = affinity.recommendations(spark.createDataFrame(bought, "customer_unique_id string, category string")).collect()
    got = {(r.customer_unique_id, r["rank"]): r.category for r in rows}
    assert got["x", 1] == "cups" and got["y", 1] == "nails" and ("z", 2) in got and ("z", 3) not in got and ("all", 1) not in got


@pytest.fixture
def shop(spark, tmp_path):
    """A stored shop with its marts: one person with two records, one who shares an order's review id, one with nothing."""
    orders = [order(o, c) for o, c in (("o1", "c1"), ("o2", "c2"), ("o3", "c3"))]
    people = [customer("c1", "ann"), customer("c2", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c4", "cid"), (None, None, 1, "x", "y")]
    t = tables(spark, orders, [item(o[0], 1) for o in orders] + [item("o3", 2)], [payment(o[0], 1) for o in orders],
               [review("r", o[0]) for o in orders], customers=people)
    for name, df in t.items():
        df.write.parquet(table_path(str(tmp_path), name))
    jobs.mart_build(spark, str(tmp_path), str(tmp_path))
    return str(tmp_path)


def _counts(df):
    return {r.table_name: (r.rows_before, r.rows_erased, r.rows_after) for r in df.collect()}


def _assert_marts_fit(spark, folder):
    fresh = jobs.Marts(spark, folder)
    for mart in MART_NAMES:
        stored = spark.read.parquet(mart_path(folder, mart))
        assert sorted(map(str, rows_of_spark(stored)[0])) == sorted(map(str, rows_of_spark(getattr(fresh, mart))[0]))


def test_erased_people_are_gone(spark, shop, tmp_path):
    assert {v[1] for v in _counts(jobs.erase_persons(spark, shop, ["nobody"])).values()} == {0}
    counts = _counts(jobs.erase_persons(spark, shop))
    assert len(counts) == 12 and counts["customers"] == (6, 3, 3) and counts["order_reviews"] == (3, 2, 1)
    assert counts["order_items"] == (4, 2, 2) and counts["market_orders"] == (3, 2, 1) and counts["sellers"] == (1, 0, 1)
    _assert_marts_fit(spark, shop)
    assert not list((tmp_path / erasure.ASIDE).rglob("*.parquet"))
    assert {r.customer_unique_id for r in load_tables(spark, shop).customers.collect()} == {"bob", "cid", None}


def test_erasing_writes_each_row_once_and_shuffles_no_table(spark, shop, monkeypatch):
    written, whole = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if not path.endswith(("erased_records", "erased_orders")):
            written.append((self._df.count(), plan_text(self._df)))
        return whole(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    counts = _counts(jobs.erase_persons(spark, shop, ["ann"]))
    assert sum(rows for rows, _ in written) == sum(after for _, gone, after in counts.values() if gone)
    assert not any("hashpartitioning" in plan for _, plan in written)


def test_an_erasure_stopped_between_two_files_is_completed(spark, shop, monkeypatch):
    path = table_path(shop, "order_items")
    spark.read.parquet(path).repartition(3).write.parquet(f"{shop}/spread")
    spark.read.parquet(f"{shop}/spread").write.mode("overwrite").parquet(path)
    whole, moved = erasure._Erasure._rename, []

    def stopping(self, source, target):
        if ".moving/" in source:
            moved.append(source)
            if len(moved) == 2:
                raise InterruptedError
        whole(self, source, target)
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(erasure._Erasure, "_rename", stopping)
        jobs.erase_persons(spark, shop, ["ann"])
    counts = _counts(jobs.erase_persons(spark, shop, ["ann"]))
    assert counts["order_items"] == (2, 0, 2) and counts["order_payments"] == (3, 2, 1)
    _assert_marts_fit(spark, shop)


@pytest.mark.parametrize("stop_at", ["order_payments", "sales_mart", "market_orders", "customers"])
@pytest.mark.parametrize("half_written", [True, False])
def test_a_stopped_erasure_is_completed(spark, shop, monkeypatch, stop_at, half_written):
    whole = erasure._Erasure._rewrite

    def stopping(self, name, path, rows):
        if name != stop_at:
            return whole(self, name, path, rows)
        rows.write.mode("overwrite").parquet(self._aside(name))
        if half_written:
            rows.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(path)
        raise InterruptedError
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(erasure._Erasure, "_rewrite", stopping)
        jobs.erase_persons(spark, shop, ["ann"])
    counts = _counts(jobs.erase_persons(spark, shop, ["ann"]))
    assert {n: counts[n][2] for n in ("customers", "market_orders", "order_items", "order_payments", "order_reviews")} == {
        "customers": 3, "market_orders": 1, "order_items": 2, "order_payments": 1, "order_reviews": 1}
    _assert_marts_fit(spark, shop)
