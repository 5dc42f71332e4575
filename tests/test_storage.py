"""Text round trips, stored marts, dashboard refresh, stream restarts and the upsert store."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, rows_of_spark
from tradelens import jobs
from tradelens.operators.trend import PERIODS, daily_totals, sales_trend, trend_of_days
from tradelens.plans import marts as mk
from tradelens.plans import reports
from tradelens.plans.upsert import SalesMartStore
from tradelens.sources.schemas import MART_SCHEMAS, RAW_SCHEMAS
from tradelens.sources.tables import MissingColumnError, conform, load_tables, read_table, stream_location
from tradelens.sources.text import read_text_table, write_text_table
from tradelens.streaming import aggregates as stream_aggs


def _tmp():
    return tempfile.mkdtemp(prefix="tradelens-test-")


def test_text_round_trip_keeps_awkward_text(spark):
    # Review texts below are made up for the test.
    rows = [("r1", "o1", 5, None, 'said "great", then\r\nleft', dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)),
            ("r2", "o2", 1, "  spaced  ", "NA inside text", dt.datetime(2018, 1, 3), dt.datetime(2018, 1, 4)),
            ("r3", "o3", 3, "ação 👍", None, dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 6))]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    path = write_text_table(df, _tmp(), "reviews")
    back = read_text_table(spark, path, RAW_SCHEMAS["order_reviews"], multi_line=True)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_text_reader_binds_by_header_name_and_handles_bom_and_na(spark):
    folder = _tmp()
    # A raw export made up for the test: BOM, columns out of order, NA token, quoted line break.
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('\ufeff"b","a"\n"x, ""y""\nz","NA"\n"","7"\n')
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    got = read_text_table(spark, folder, schema, multi_line=True).collect()
    assert [(r.a, r.b) for r in got] == [(None, 'x, "y"\nz'), (7, None)]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("x",)], "order_id string")
    with pytest.raises(MissingColumnError):
        conform(df, RAW_SCHEMAS["market_orders"], "market_orders")


def test_mart_build_rerun_leaves_one_copy(spark, sf0001):
    root = _tmp()
    first = {r.mart: (r.rows, r.columns) for r in reports.build_marts(spark, load_tables(spark, sf0001), root).collect()}
    again = {r.mart: (r.rows, r.columns) for r in reports.build_marts(spark, load_tables(spark, sf0001), root).collect()}
    assert first == again
    assert {m: c for m, (_, c) in first.items()} == {"sales": 26, "customer": 14, "seller": 21}
    assert first["sales"][0] == jobs.sales_mart(spark, sf0001).count()


def test_dashboard_refresh_rejects_reversed_range_before_writing(spark, sf0001):
    out = os.path.join(_tmp(), "reports")
    with pytest.raises(ValueError):
        reports.refresh_dashboard(spark, "/nonexistent", out, "2018-05-01", "2018-01-01")
    assert not os.path.exists(out)


def test_dashboard_refresh_matches_direct_reports(spark, sf0001):
    root = _tmp()
    reports.build_marts(spark, load_tables(spark, sf0001), f"{root}/marts")
    counts = {r.report: r.rows for r in
              reports.refresh_dashboard(spark, f"{root}/marts", f"{root}/out", "2017-01-01", "2018-06-30").collect()}
    assert counts["sales_trend_monthly"] == jobs.sales_trend_monthly(spark, sf0001, "2017-01-01", "2018-06-30").count()
    assert counts["customer_segments"] == jobs.customer_segments(spark, sf0001, "2017-01-01", "2018-06-30").count()
    assert counts["kpi_report"] == 10 and len(counts) == 14


def _split(spark, df, folder, parts):
    ids = df.withColumn("_b", F.pmod(F.xxhash64("order_id"), F.lit(parts)))
    for b in range(parts):
        ids.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{b}")
    return [f"{folder}/tmp{b}" for b in range(parts)]


def _move_into(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src_dir, f), os.path.join(dst_dir, name + ".parquet"))


def test_streaming_monthly_sales_restart(spark, sf0001):
    work = _tmp()
    raw = load_tables(spark, sf0001)
    parts = _split(spark, raw.order_items, work, 3)
    inbox = f"{work}/inbox"
    _move_into(parts[0], inbox, "a")
    _move_into(parts[1], inbox, "b")
    args = (spark, inbox, raw.market_orders, f"{work}/stream")
    stream_aggs.run_monthly_sales(*args, max_files_per_trigger=1).collect()
    _move_into(parts[2], inbox, "c")
    got = stream_aggs.run_monthly_sales(*args, max_files_per_trigger=1)
    again = stream_aggs.run_monthly_sales(*args)
    expected = stream_aggs.monthly_item_sales(raw.order_items, mk.clean_orders(raw.market_orders))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(again.select(*expected.columns)), rows_of_spark(expected))


def test_streaming_status_counts_any_arrival_order(spark, sf0001):
    work = _tmp()
    raw = load_tables(spark, sf0001)
    parts = _split(spark, raw.market_orders, work, 2)
    inbox = f"{work}/inbox"
    _move_into(parts[1], inbox, "a")
    args = (spark, inbox, f"{work}/stream")
    stream_aggs.run_order_status_counts(*args).collect()
    _move_into(parts[0], inbox, "b")
    got = stream_aggs.run_order_status_counts(*args)
    expected = stream_aggs.order_status_counts(raw.market_orders)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_upsert_replaces_restated_orders_and_skips_reruns(spark, sf0001):
    raw = load_tables(spark, sf0001)
    store = SalesMartStore(spark, _tmp(), raw)

    def batch(cond, bump=False):
        out = [df.where(cond(F.col("order_id"))) for df in
               (raw.market_orders, raw.order_items, raw.order_payments, raw.order_reviews)]
        if bump:
            out[2] = out[2].withColumn("payment_value", F.col("payment_value") + Decimal("1.00"))
        return out

    half = lambda c: F.pmod(F.xxhash64(c), F.lit(2)) == 0
    assert store.apply("one", *batch(half))
    assert store.apply("restated", *batch(lambda c: half(c) & c.endswith("1"), bump=True))
    assert not store.apply("one", *batch(half))
    assert store.apply("two", *batch(lambda c: ~half(c) | c.endswith("1")))
    assert store.applied() == {"one", "restated", "two"}
    assert_same_rows(rows_of_spark(store.current()), rows_of_spark(mk.sales_mart(raw)))
    reopened = SalesMartStore(spark, store.root, raw)
    assert reopened.applied() == {"one", "restated", "two"} and not reopened.apply("two", *batch(half))


def test_upsert_finishes_a_stopped_batch_first(spark, sf0001, monkeypatch):
    raw = load_tables(spark, sf0001)
    tables = (raw.market_orders, raw.order_items, raw.order_payments, raw.order_reviews)
    half = lambda k: [df.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == k) for df in tables]
    store = SalesMartStore(spark, _tmp(), raw, buckets=8)
    store.apply("one", *half(0))
    monkeypatch.setattr(SalesMartStore, "_finish", lambda self: None)
    store.apply("two", *half(1))
    monkeypatch.undo()
    assert store.applied() == {"one"}
    assert not store.apply("two", *half(1)) and store.applied() == {"one", "two"}
    assert_same_rows(rows_of_spark(store.current()), rows_of_spark(mk.sales_mart(raw)))


def test_upsert_rewrites_only_touched_buckets(spark, sf0001):
    raw = load_tables(spark, sf0001)
    root = _tmp()
    store = SalesMartStore(spark, root, raw, buckets=8)
    tables = (raw.market_orders, raw.order_items, raw.order_payments, raw.order_reviews)
    assert store.apply("all", *tables)
    one = raw.market_orders.select("order_id").orderBy("order_id").first().order_id
    batch = [df.where(F.col("order_id") == one) for df in tables]
    batch[2] = batch[2].withColumn("payment_value", (F.col("payment_value") + 1).cast("decimal(18,2)"))
    files = lambda: {(d, f) for d in os.listdir(f"{root}/mart") if d.startswith("bucket=") for f in os.listdir(f"{root}/mart/{d}")}
    before = files()
    assert store.apply("one order", *batch)
    assert len({d for d, _ in before ^ files()}) == 1
    expected = mk.sales_mart(raw).withColumn(
        "payment_value", F.when(F.col("order_id") == one, (F.col("payment_value") + 1).cast("decimal(18,2)"))
        .otherwise(F.col("payment_value")))
    assert_same_rows(rows_of_spark(store.current()), rows_of_spark(expected))


def test_upsert_goes_on_where_a_run_stopped_while_moving(spark, sf0001, monkeypatch):
    raw = load_tables(spark, sf0001)
    tables = (raw.market_orders, raw.order_items, raw.order_payments, raw.order_reviews)
    half = lambda k: [df.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == k) for df in tables]
    store = SalesMartStore(spark, _tmp(), raw, buckets=8)
    store.apply("one", *half(0))
    move, moved = SalesMartStore._move, []

    def stops(self, source, target):
        if len(moved) == 4:
            raise OSError("stopped on purpose")
        moved.append(target)
        move(self, source, target)

    monkeypatch.setattr(SalesMartStore, "_move", stops)
    with pytest.raises(OSError, match="on purpose"):
        store.apply("two", *half(1))
    monkeypatch.undo()
    reopened = SalesMartStore(spark, store.root, raw, buckets=8)
    assert not reopened.apply("two", *half(1)) and reopened.applied() == {"one", "two"}
    assert_same_rows(rows_of_spark(reopened.current()), rows_of_spark(mk.sales_mart(raw)))


def test_upsert_shuffles_no_stored_rows_until_files_are_many(spark, sf0001, monkeypatch):
    raw = load_tables(spark, sf0001)
    tables = (raw.market_orders, raw.order_items, raw.order_payments, raw.order_reviews)
    store = SalesMartStore(spark, _tmp(), raw, buckets=8)
    store.apply("one", *tables)
    one = raw.market_orders.select("order_id").limit(1)
    plan = lambda: store._kept(one, list(range(8)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan() and "hashpartitioning" not in plan()
    monkeypatch.setattr("tradelens.plans.upsert.BATCHES_OF_FILES", 0)
    assert "hashpartitioning" in plan()
    store.apply("again", *tables)
    assert_same_rows(rows_of_spark(store.current()), rows_of_spark(mk.sales_mart(raw)))


def test_text_export_reads_back_to_the_marts(spark, sf0001):
    m = jobs.Marts(spark, sf0001)
    marts = {"sales": m.sales, "customer": m.customer, "seller": m.seller}
    root = _tmp()
    counts = {r.mart: r.rows for r in reports.export_marts_text(spark, marts, root).collect()}
    for name, df in marts.items():
        back = reports.read_text_mart(spark, f"{root}/{name}", name)
        seconds = df.select(*[F.date_trunc("second", c).cast("timestamp_ntz").alias(c)
                              if t == "timestamp_ntz" else F.col(c) for c, t in df.dtypes])
        assert counts[name] == df.count()
        assert_same_rows(rows_of_spark(back), rows_of_spark(seconds))


def test_stream_and_scan_follow_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    """A table of several part files streams whole, and files added later in the session are read."""
    orders = load_tables(spark, sf0001).market_orders
    orders.repartition(3).write.parquet(str(tmp_path / "market_orders.parquet"))
    before = read_table(spark, str(tmp_path), "market_orders").count()
    folder, name = stream_location(spark, str(tmp_path), "market_orders")
    got = stream_aggs.run_order_status_counts(spark, folder, str(tmp_path / "work"), name)
    assert before > 0 and sum(r.orders for r in got.collect()) == before
    orders.write.mode("append").parquet(str(tmp_path / "market_orders.parquet"))
    assert read_table(spark, str(tmp_path), "market_orders").count() == 2 * before


def test_a_single_bound_outside_the_data_is_an_error(spark, sf0001):
    for kwargs in ({"start": "2030-01-01"}, {"end": "2001-01-01"}):
        with pytest.raises(ValueError):
            jobs.sales_kpis(spark, sf0001, **kwargs)


def test_malformed_timestamps_fail_without_ansi_mode(spark):
    rows = spark.createDataFrame([("o", "2018-02-30 00:00:00")], "order_id string, at string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed timestamp in at"):
            conform(rows, T.StructType([T.StructField("at", T.TimestampNTZType())])).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize("stream", [jobs.streaming_order_status_counts, jobs.streaming_monthly_sales])
def test_streams_resume_and_count_nothing_twice(spark, sf0001, stream):
    work = _tmp()
    first = stream(spark, sf0001, work).collect()
    assert sorted(stream(spark, sf0001, work).collect()) == sorted(first)


def test_streams_count_a_rewritten_table_once(spark, sf0001, tmp_path):
    for name in ("market_orders", "order_items"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    first = jobs.streaming_order_status_counts(spark, str(tmp_path)).collect()
    read_table(spark, sf0001, "market_orders").write.mode("overwrite").parquet(str(tmp_path / "market_orders.parquet"))
    assert sorted(jobs.streaming_order_status_counts(spark, str(tmp_path)).collect()) == sorted(first)


def test_two_results_of_one_mart_can_be_read(spark, sf0001):
    one, two = jobs.seller_mart(spark, sf0001), jobs.seller_mart(spark, sf0001)
    assert one.count() == two.count() > 0


def test_exported_marts_keep_line_breaks_and_the_city_na(spark):
    # The cities are made up for the test.
    cities = ["NA", "two\r\nlines", "", ' "quoted", ', "plain"]
    rows = [(f"o{k}", 1, dt.datetime(2018, 1, 1 + k), "p", "c", "c", "u", "card", Decimal("1.00"), 1, city, "AA", 1.5, -2.5)
            for k, city in enumerate(cities)]
    mart = spark.createDataFrame(rows, MART_SCHEMAS["customer"])
    back = reports.read_text_mart(spark, write_text_table(mart, _tmp(), "customer"), "customer")
    assert_same_rows(rows_of_spark(back), rows_of_spark(mart))


def test_dashboard_opens_text_marts_and_writes_the_same_reports(spark, sf0001):
    root = _tmp()
    jobs.mart_build(spark, sf0001, f"{root}/marts").collect()
    jobs.csv_sink(spark, sf0001, f"{root}/text").collect()
    days = ("2018-01-01", "2018-03-31")
    got = {r.mart: r for r in jobs.open_dashboard(spark, f"{root}/text", f"{root}/a", *days).collect()}
    assert sorted(got.values()) == sorted(jobs.open_dashboard(spark, f"{root}/marts", f"{root}/b", *days).collect())
    assert got["sales"].rows_in_range == jobs.filter_sales_by_date(spark, sf0001, *days).count() < got["sales"].rows
    for report in ("kpi_report", "sales_trend_weekly", "customer_segments", "map_center"):
        assert_same_rows(*(rows_of_spark(spark.read.parquet(f"{root}/{x}/{report}")) for x in "ab"))
    with pytest.raises(FileNotFoundError):
        jobs.open_dashboard(spark, {"sales": f"{root}/text/sales"}, f"{root}/c")
    with pytest.raises(ValueError):
        jobs.open_dashboard(spark, f"{root}/text", f"{root}/c", "2018-03-31", "2018-01-01")
    assert not os.path.exists(f"{root}/c")


def test_raw_import_keeps_every_row_and_rejects_wrong_values(spark, sf0001):
    root = _tmp()
    raw = load_tables(spark, sf0001)
    for name, df in raw.items():
        write_text_table(df.select(*reversed(df.columns)), root, f"{name}.csv")
    counts = {r.table_name: r for r in jobs.raw_import(spark, root, f"{root}/tables").collect()}
    for name, df in raw.items():
        assert counts[name].row_count == df.count()
    back = load_tables(spark, f"{root}/tables")
    assert_same_rows(rows_of_spark(back.order_items), rows_of_spark(raw.order_items))
    assert_same_rows(rows_of_spark(back.geolocation), rows_of_spark(raw.geolocation))
    # A price and a missing column made up for the test.
    write_text_table(raw.order_items.limit(3).withColumn("price", F.lit("12,5")), root, "order_items.csv")
    with pytest.raises(Exception, match="malformed decimal"):
        jobs.raw_import(spark, root, f"{root}/again")
    write_text_table(raw.order_items.drop("price"), root, "order_items.csv")
    with pytest.raises(MissingColumnError):
        jobs.raw_import(spark, root, f"{root}/never")
    assert not os.path.exists(f"{root}/never")


def test_raw_text_exports_give_the_same_marts(spark, sf0001):
    folder = _tmp()
    for name, df in load_tables(spark, sf0001).items():
        write_text_table(df, folder, f"{name}.csv")
    counts = [sorted(jobs.mart_build(spark, base).collect()) for base in (folder, sf0001)]
    assert counts[0] == counts[1]


def test_dashboard_reads_stored_marts(spark, sf0001):
    root = _tmp()
    reports.build_marts(spark, load_tables(spark, sf0001), root)
    got = jobs.dashboard_refresh(spark, "/nonexistent", "2018-01-01", "2018-03-31", marts=root)
    assert {r.report: r.rows for r in got.collect()}["kpi_report"] == 10


def test_trends_of_days_count_an_order_once_per_period(spark):
    # Made-up rows: order a was bought on three days of two months, one row has no order and one no time.
    day = lambda month, d: dt.datetime(2018, month, d, 12)
    rows = [("a", day(1, 30), Decimal("1.00")), ("a", day(1, 31), Decimal("2.00")), ("a", day(2, 1), Decimal("4.00")), ("b", day(1, 2), None),
            ("b", day(5, 2), Decimal("8.00")), (None, day(5, 3), Decimal("16.00")), ("c", None, Decimal("32.00")), ("c", day(5, 3), Decimal("64.00"))]
    mart = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(18,2)")
    days = daily_totals(mart)
    for period in PERIODS:
        assert_same_rows(rows_of_spark(trend_of_days(days, period)), rows_of_spark(sales_trend(mart, period)))


def test_dashboard_keeps_few_columns_of_compressed_text_marts_but_checks_all(spark, sf0001):
    root = _tmp()
    jobs.mart_build(spark, sf0001, root).collect()
    marts = {m: reports.read_mart(spark, root, m) for m in reports.MART_NAMES}
    places = {m: write_text_table(df, f"{root}/text", m, "gzip") for m, df in marts.items()}
    for m, df in reports.open_marts(spark, places).items():
        assert set(df.columns) == set(reports.REPORT_COLUMNS[m])
        assert_same_rows(rows_of_spark(df), rows_of_spark(marts[m].select(*df.columns)))
    # The item number is made up for the test; no report reads it.
    wrong = marts["seller"].limit(3).withColumn("order_item_id", F.lit("first"))
    with pytest.raises(Exception, match="malformed int"):
        reports.open_marts(spark, places | {"seller": write_text_table(wrong, f"{root}/wrong", "seller")})
