"""Queries without reference SQL, checked against plain-Python computations
over their own inputs collected from the small tables."""

import math
from decimal import Decimal

from tradelens import jobs
from tradelens.plans import customers as cust


def _compact(v: Decimal, decimals: int, sep: str, prefix: str) -> str:
    for threshold, suffix in ((10**9, "B"), (10**6, "M"), (10**3, "K")):
        if v >= threshold:
            return f"{prefix}{float(v / threshold):.{decimals}f}{sep}{suffix}"
    return f"{prefix}{float(v):,.0f}"


def test_currency_labels_match_python_formatting(spark, sf001):
    rows = jobs.compact_currency(spark, sf001).collect()
    assert rows and all(r.label == _compact(r.total_sales, 2, " ", "R$") for r in rows)


def test_axis_labels_match_python_formatting(spark, sf001):
    rows = jobs.compact_number(spark, sf001).collect()
    assert rows and all(r.label == _compact(r.total_sales, 1, "", "") for r in rows)


def test_kpi_display_texts(spark, sf001):
    cards = {r.metric: r for r in jobs.kpi_report(spark, sf001).collect()}
    assert cards["total_sales"].display == _compact(Decimal(str(cards["total_sales"].value)), 2, " ", "R$")
    assert cards["orders_per_customer"].display == f"{cards['orders_per_customer'].value:.1f}"
    assert cards["avg_delivery_days"].display == f"{cards['avg_delivery_days'].value:.0f}"
    assert cards["delivery_success_rate"].display == f"{cards['delivery_success_rate'].value:.2f}%"
    assert cards["delivery_late_rate"].display == f"{cards['delivery_late_rate'].value:.2f}%"
    assert cards["avg_review_score"].display == f"{cards['avg_review_score'].value:.2f}"
    assert cards["total_customers"].display == str(int(cards["total_customers"].value))


def test_approximate_quartiles_follow_the_rank_rule(spark, sf001):
    metrics = cust.rfm_metrics(jobs.Marts(spark, sf001).customer).collect()
    got = {r.metric: r for r in jobs.describe_numeric_approx(spark, sf001).collect()}
    for m in ("recency", "frequency", "monetary"):
        vals = sorted(float(getattr(r, m)) for r in metrics)
        n = len(vals)
        for p, q in ((0.25, got[m].q25), (0.5, got[m].q50), (0.75, got[m].q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (m, p, q)
        assert got[m].n == n and got[m].min == vals[0] and got[m].max == vals[-1]


def test_hex_density_against_nearest_centre(spark, sf001):
    rows = jobs.customer_mart(spark, sf001).select("geolocation_lat", "geolocation_lng").collect()
    cells = {(r.q, r.r): r.points for r in jobs.customer_hex_density(spark, sf001).collect()}
    s = 15000 if len(rows) < 1000 else 12000 if len(rows) < 50000 else 10000
    lat0 = round(sum(r.geolocation_lat for r in rows) / len(rows))
    counts = {}
    for r in rows:
        x = 6371000 * math.radians(r.geolocation_lng) * math.cos(math.radians(lat0))
        y = 6371000 * math.radians(r.geolocation_lat)
        rq = (x * math.sqrt(3) / 3 - y / 3) / s
        rr = (2 * y / 3) / s
        best = min(((q, k) for q in (math.floor(rq) - 1 + i for i in range(4))
                    for k in (math.floor(rr) - 1 + j for j in range(4))),
                   key=lambda c: (x - s * math.sqrt(3) * (c[0] + c[1] / 2)) ** 2 + (y - 1.5 * s * c[1]) ** 2)
        counts[best] = counts.get(best, 0) + 1
    assert counts == cells
