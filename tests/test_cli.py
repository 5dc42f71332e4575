"""The command-line runner stores a job's result under the output folder."""

import os
import tempfile

from tradelens.__main__ import available_jobs, main


def test_lists_jobs():
    names = available_jobs()
    assert "kpi_report" in names and "monthly_sales" in names and "Marts" not in names


def test_runs_a_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tradelens-cli-")
    assert main(["sales_kpis", sf0001, out]) == 0
    back = spark.read.parquet(os.path.join(out, "sales_kpis"))
    assert back.columns == ["total_sales", "avg_sales", "total_orders", "orders_per_customer"]
    assert back.count() == 1
