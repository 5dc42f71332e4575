"""Plan shape: no Python in report plans, filters and columns pushed to scans,
and the sales mart's distinct reusing the order partitioning."""

import contextlib
import io
import tempfile

import pytest

from tradelens import jobs
from tradelens.plans import reports
from tradelens.plans import sales as sl
from tradelens.operators.cleaning import filter_date_range
from tradelens.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
NOT_PLANNED = {"Marts", "validate_range", "mart_build", "csv_sink", "dashboard_refresh", "open_dashboard", "raw_import", "erase_persons",
               "city_names",  # no column function takes accents off; only distinct spellings reach Python
               "streaming_order_status_counts", "streaming_monthly_sales", "DataFrame", "SparkSession",
               "RawTables", "load_tables", "date_range_bounds", "dataset_tag", "new_run_id", "reuse",
               "shared_path", "complete_rows", "filter_date_range", "duplicate_members",
               "count_by", "top_k", "year_range", "cached_property"}


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _report_jobs():
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and n not in NOT_PLANNED and getattr(getattr(jobs, n), "__module__", "") == "tradelens.jobs")


@pytest.mark.parametrize("name", _report_jobs())
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text


@pytest.fixture(scope="module")
def stored_marts(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tradelens-plans-")
    reports.build_marts(spark, load_tables(spark, sf0001), root)
    return root


def test_date_range_reaches_the_scan(spark, stored_marts):
    sales = reports.read_mart(spark, stored_marts, "sales")
    text = plan_text(sl.sales_kpis(filter_date_range(sales, "2018-01-01", "2018-03-31")))
    pushed = [ln for ln in text.splitlines() if "PushedFilters" in ln]
    assert any("GreaterThanOrEqual(order_purchase_timestamp" in ln and "LessThan(order_purchase_timestamp" in ln
               for ln in pushed)


def test_only_needed_columns_are_read(spark, stored_marts):
    sales = reports.read_mart(spark, stored_marts, "sales")
    text = plan_text(sl.sales_kpis(sales))
    schema = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "payment_value" in schema and "customer_id" in schema and "seller_city" not in schema


def test_sales_mart_distinct_adds_no_shuffle(spark, sf0001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.Marts(spark, sf0001).sales, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [ln for ln in text.splitlines() if "Exchange hashpartitioning" in ln]
    assert exchanges and all("review_score" not in ln for ln in exchanges)
    assert sum("hashpartitioning(order_id" in ln for ln in exchanges) >= 4


@pytest.mark.parametrize("job", [jobs.sales_trend_monthly, jobs.sales_trend_weekly])
def test_trends_compute_the_mart_once(spark, sf0001, job):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, sf0001), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sum("Join [order_id" in ln for ln in text.splitlines()) == 3
