"""Operators checked against brute force on small hand-built rows."""

import datetime as dt
import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from tradelens.operators.duplicates import duplicate_count, duplicate_members, expand_copies
from tradelens.operators.quantiles import describe_approx, describe_exact
from tradelens.operators.topk import top_k
from tradelens.operators.trend import sales_trend


def test_duplicate_count_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    assert duplicate_count(df).first()[0] == 1
    members = duplicate_members(df).collect()
    assert sorted((r.a, r.b, r.copies) for r in members) == [(1, None, 2), (1, None, 2)]


def test_expand_copies_spreads_big_groups(spark):
    groups = spark.createDataFrame([("x", 25), ("y", 3)], "k string, copies bigint")
    out = expand_copies(groups, "copies", chunk_rows=4)
    assert sorted((r.k, r.copies) for r in out.collect()) == sorted([("x", 25)] * 25 + [("y", 3)] * 3)


def test_exact_quartiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.choice([1, 1, 2, 3, 10, 250, 7])), float(rnd.randint(0, 50000)) / 100) for _ in range(3000)]
    rows += [(1.0, 1.0)] * 500  # a heavily repeated value
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.metric: r for r in describe_exact(df, ["a", "b"], accuracy=200).collect()}
    for i, m in enumerate(["a", "b"]):
        vals = np.array([r[i] for r in rows])
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert abs(getattr(got[m], name) - np.percentile(vals, p * 100)) < 1e-9
        assert abs(got[m].std - statistics.stdev(vals)) < 1e-6
        assert got[m].n == len(vals)


def test_small_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = describe_exact(df, ["v"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert abs(r.std - 4.0825) < 1e-4
    one = describe_exact(spark.createDataFrame([(5.0,)], "v double"), ["v"]).first()
    assert one.std is None and one.q50 == 5.0


def test_approx_quartiles_are_values_near_rank(spark):
    vals = [float(i) for i in range(1, 2001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = describe_approx(df, ["v"]).first()
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert q in vals and abs(vals.index(q) + 1 - np.ceil(p * len(vals))) <= 0.01 * len(vals)


def test_top_k_ties_break_by_name(spark):
    df = spark.createDataFrame([(c, 3) for c in "fedcba"], "name string, n bigint")
    assert [r.name for r in top_k(df, "name", "n", 5).collect()] == list("abcde")


def test_monthly_trend_fills_gaps(spark):
    df = spark.createDataFrame(
        [("o1", dt.datetime(2018, 1, 15), "10.00"), ("o2", dt.datetime(2018, 4, 30, 23), "5.00")],
        "order_id string, order_purchase_timestamp timestamp_ntz, v string",
    ).select("order_id", "order_purchase_timestamp", F.col("v").cast("decimal(18,2)").alias("payment_value"))
    rows = sales_trend(df, "M").orderBy("period_end").collect()
    assert [(r.order_purchase_timestamp, r.total_orders, float(r.total_sales)) for r in rows] == [
        ("Jan 18", 1, 10.0), ("Feb 18", 0, 0.0), ("Mar 18", 0, 0.0), ("Apr 18", 1, 5.0)]


def test_weekly_trend_around_new_year(spark):
    stamps = [dt.datetime(2017, 12, 31, 23, 59, 59), dt.datetime(2018, 1, 1), dt.datetime(2018, 12, 31)]
    df = spark.createDataFrame([(f"o{i}", t, "1.00") for i, t in enumerate(stamps)],
                               "order_id string, order_purchase_timestamp timestamp_ntz, v string"
                               ).withColumn("payment_value", F.col("v").cast("decimal(18,2)"))
    rows = sales_trend(df, "W").where("total_orders > 0").orderBy("period_end").collect()
    assert [r.order_purchase_timestamp for r in rows] == ["W-53 2017", "W-01 2018", "W-01 2019"]


def test_empty_range_gives_empty_trend(spark):
    df = spark.createDataFrame([], "order_id string, order_purchase_timestamp timestamp_ntz, "
                                   "payment_value decimal(18,2)")
    assert sales_trend(df, "Q").count() == 0


def test_restrict_keeps_rows_named_by_the_batch(spark):
    from tradelens.operators.joins import restrict
    table = spark.createDataFrame([(k, k * 10) for k in range(20)] + [(None, 0)], "k int, v int")
    batch = spark.createDataFrame([(3,), (3,), (7,), (None,), (99,)], "k int")
    assert sorted(r.k for r in restrict(table, "k", batch).collect()) == [3, 7]
