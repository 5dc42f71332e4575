"""Column expressions on small hand-built rows, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelens.functions.formatting import compact_currency, compact_number
from tradelens.functions.rfm import FREQUENCY_BINS, MONETARY_BINS, RECENCY_BINS, bin_score, segment
from tradelens.functions.timefn import parse_timestamp_strict, period_end, week_label, whole_days
from tradelens.operators.cleaning import filter_date_range


def test_whole_days_floor(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
         (dt.datetime(2018, 1, 2, 1), dt.datetime(2018, 1, 1, 23)),
         (dt.datetime(2018, 1, 1, 12), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1, None]


def test_whole_days_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2017, 10, 16, 0, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(whole_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_compact_currency(spark):
    df = spark.createDataFrame([(v,) for v in ("999", "1000", "999999", "1500000", "-1234.5", "2500000000")],
                               "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    got = [r[0] for r in df.select(compact_currency("v")).collect()]
    assert got == ["R$999", "R$1.00 K", "R$1000.00 K", "R$1.50 M", "R$-1,234", "R$2.50 B"]


def test_compact_number(spark):
    df = spark.createDataFrame([(v,) for v in ("0", "999", "1234", "999999", "2500000")], "v string")
    got = [r[0] for r in df.select(compact_number(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == ["0", "999", "1.2K", "1000.0K", "2.5M"]


def test_week_labels(spark):
    days = [dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 12, 31), dt.date(2018, 4, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(week_label("d"), period_end("d", "W")).collect()
    assert [r[0] for r in rows] == ["W-53 2017", "W-01 2018", "W-01 2019", "W-17 2018"]
    assert [r[1] for r in rows] == [dt.date(2017, 12, 31), dt.date(2018, 1, 7), dt.date(2019, 1, 6),
                                    dt.date(2018, 4, 29)]


def test_rfm_bin_edges(spark):
    rec = spark.createDataFrame([(v,) for v in (60, 61, 90, 91, 180, 181, -1)], "v int")
    assert [r[0] for r in rec.select(bin_score("v", RECENCY_BINS)).collect()] == [4, 3, 3, 2, 2, 1, None]
    freq = spark.createDataFrame([(v,) for v in (5, 6, 10, 11)], "v bigint")
    assert [r[0] for r in freq.select(bin_score("v", FREQUENCY_BINS)).collect()] == [2, 3, 3, 4]
    mon = spark.createDataFrame([(v,) for v in ("0", "100", "100.01", "500", "1000", "1000.01", "-1")], "v string")
    got = mon.select(bin_score(F.col("v").cast("decimal(18,2)"), MONETARY_BINS)).collect()
    assert [r[0] for r in got] == [1, 1, 2, 2, 3, 4, None]


def test_segments_on_thresholds(spark):
    df = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 2, 4), (None, 2, 2)], "r int, f int, m int")
    got = [x[0] for x in df.select(segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["Risk", "Potential", "Regular", "Super", None]


def test_strict_parse_fails_on_malformed(spark):
    df = spark.createDataFrame([("2018-01-01 10:00:00",), ("2018-02-30 10:00:00",)], "t string")
    with pytest.raises(Exception, match="malformed timestamp"):
        df.select(parse_timestamp_strict("t", "t")).collect()


def test_date_range_is_inclusive_and_validated(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 30, 23, 59, 59),), (dt.datetime(2018, 7, 1, 0, 0),)],
                               "order_purchase_timestamp timestamp_ntz")
    assert filter_date_range(df, "2018-06-01", "2018-06-30").count() == 1
    with pytest.raises(ValueError):
        filter_date_range(df, "2018-07-01", "2018-06-30")


def test_delivery_class_at_the_promised_day(spark):
    from tradelens.plans.service import with_delivery_performance
    bought, promised = dt.datetime(2018, 1, 1, 12), dt.datetime(2018, 1, 10)
    df = spark.createDataFrame(
        [(bought, d, promised) for d in (dt.datetime(2018, 1, 10, 11), dt.datetime(2018, 1, 10, 13), None)],
        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    got = [r.delivery_performance for r in with_delivery_performance(df).collect()]
    assert got == ["On-Time", "Late", "Late"]


def test_hexagon_radius_thresholds(spark):
    from tradelens.functions.hexgrid import radius_for
    df = spark.createDataFrame([(n,) for n in (999, 1000, 49999, 50000)], "n bigint")
    assert [r[0] for r in df.select(radius_for(F.col("n"))).collect()] == [15000, 12000, 12000, 10000]


def test_hexagon_cells_contain_their_centres(spark):
    import math
    from tradelens.functions.hexgrid import axial_cell
    s = 1000.0
    centres = [(q, r, s * math.sqrt(3) * (q + r / 2), 1.5 * s * r) for q in (-2, 0, 3) for r in (-1, 0, 2)]
    df = spark.createDataFrame([(q, r, x + 100.0, y - 80.0) for q, r, x, y in centres],
                               "q long, r long, x double, y double")
    cq, cr = axial_cell(F.col("x"), F.col("y"), F.lit(s))
    assert all(row[0] == row[2] and row[1] == row[3] for row in df.select("q", "r", cq, cr).collect())


def test_date_range_ignores_session_zone(spark):
    rows = [(dt.datetime(2018, 6, 30, 23, 30),), (dt.datetime(2018, 7, 1, 0, 30),), (dt.datetime(2018, 6, 1, 0, 0),)]
    df = spark.createDataFrame(rows, "order_purchase_timestamp timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r[0] for r in filter_date_range(df, "2018-06-01", "2018-06-30").collect())
            assert got == [dt.datetime(2018, 6, 1, 0, 0), dt.datetime(2018, 6, 30, 23, 30)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_zoned_timestamps_conform_to_utc_wall_clock(spark):
    from pyspark.sql import types as T
    from tradelens.sources.tables import conform
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        zoned = spark.createDataFrame([("2018-03-04 05:06:07.123456",), ("2017-10-15 00:30:00",)], "t string") \
            .select(F.col("t").cast("timestamp").alias("t"))
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = conform(zoned, T.StructType([T.StructField("t", T.TimestampNTZType())])).collect()
        assert [r.t for r in got] == [dt.datetime(2018, 3, 4, 5, 6, 7, 123456), dt.datetime(2017, 10, 15, 0, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_scaled_labels_are_rounded_once(spark):
    row = spark.sql("select cast(1234999.80 as decimal(18,2)) v").select(
        compact_currency("v").alias("a"), compact_number("v", 3).alias("b")).first()
    assert tuple(row) == ("R$1.23 M", "1.235M")
