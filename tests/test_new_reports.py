"""Late-delivery risk, review words and segment moves on hand-built rows."""

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import item, order, payment, review, tables
from tests.test_plans import plan_text
from tradelens import jobs
from tradelens.plans import affinity, comments, customers, marts, places, risk
from tradelens.sources.tables import load_tables


def outranking(rows):
    """Share of pairs in which the late order has the higher risk, equal ones counting half."""
    late, fine = ([r.late_risk for r in rows if r.late == x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in late for b in fine) / (len(late) * len(fine))


def test_risk_ranks_late_orders_first(spark, sf001, tmp_path):
    rows = jobs.late_delivery_risk(spark, sf001, model=str(tmp_path / "model")).collect()
    assert len({r.order_id for r in rows}) == len(rows) > 100 and all(0 <= r.late_risk <= 1 for r in rows)
    assert outranking(rows) > 0.8
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 3


def test_risk_inputs_are_made_once(spark, sf0001, tmp_path):
    plan = plan_text(jobs.late_delivery_risk(spark, sf0001, model=str(tmp_path / "model")))
    assert "ExistingRDD" in plan and "Scan parquet" not in plan


def test_risk_knows_nothing_from_after_the_purchase(spark, sf0001):
    raw = load_tables(spark, sf0001)
    clean = marts.clean_orders(raw.market_orders)
    model = risk.fit(risk.facts(clean, raw), risk.late(clean))
    later = [c for c in clean.columns if c not in risk.KNOWN_AT_PURCHASE]
    assert later == ["order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    blind = clean.select(*[F.lit(None).cast(t).alias(c) if c in later else F.col(c) for c, t in clean.dtypes])
    scores = [{r.order_id: r.late_risk for r in risk.score(model, risk.facts(x, raw)).collect()} for x in (clean, blind)]
    assert scores[0].keys() == scores[1].keys() and all(scores[1][k] == pytest.approx(v) for k, v in scores[0].items())


def test_words_of_awkward_comments(spark):
    # Comments made up for the test.
    texts = ["\u00c9 \u00f3timo!\u00d3TIMO", "e\u0301 bom\r\nn\u00e3o-\u00e9", "\U0001f44d ok\U0001f44dok 10/10", "\u0301solto \u0662\u0663", "NA", "", None]
    rows = [(f"r{k}", f"o{k}", 1 + k % 5, "Bom" if k % 2 else None, t, None, None) for k, t in enumerate(texts)]
    frame = tables(spark, [], reviews=[*rows, rows[0]]).order_reviews
    want = {}
    for _, _, score, title, text, *_ in rows:
        letter = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
        found = set()
        for part in (title or "", text or ""):
            word = ""
            for c in part + " ":
                if letter(c) or word and unicodedata.category(c)[0] == "M":
                    word += c
                elif word:
                    found.add(word.lower())
                    word = ""
        for word in found:
            want.setdefault(word, []).append(score)
    got = {r.word: (r.reviews, r.avg_review_score, r.low_score_share) for r in comments.review_words(frame).collect()}
    assert got == {w: (len(s), pytest.approx(sum(s) / len(s)), pytest.approx(sum(x < 3 for x in s) / len(s))) for w, s in want.items()}


def test_spellings_share_one_city(spark):
    # City spellings made up for the test.
    spellings = ["S\u00e3o  Paulo ", "sao paulo", "SA\u0303O\tPAULO", "s\u00e3o paulo", "Rio", "rio\u00a0", "x", ""]
    people = [(f"c{k}", f"p{k}", 1, s, "AA" if s != "x" else "BB") for k, s in enumerate(spellings)]
    rows = places.city_names(tables(spark, [], customers=people, sellers=[("s", 1, "x", "AA")], geolocation=[])).collect()
    assert {r.city for r in rows if "p" in r.spelling.lower()} == {"s\u00e3o paulo"}
    assert sum(r.occurrences for r in rows) == 9 and {(r.state, r.city) for r in rows if r.spelling == "x"} == {("AA", "x"), ("BB", "x")}
    assert all(re.fullmatch(r"(\S+( \S+)*)?", r.city) for r in rows)


def test_moves_between_segments(spark):
    days = {"a": [1, 200], "b": [1], "c": [200], "d": [300]}
    orders = [order(f"{p}{n}", f"{p}{n}", dt.datetime(2018, 1, 1, 12) + dt.timedelta(days=n)) for p, ns in days.items() for n in ns]
    ids = [o[0] for o in orders]
    t = tables(spark, orders, [item(i, 1) for i in ids], [payment(i, 1, value="900.00") for i in ids], [review(i, i) for i in ids],
               customers=[(i, i[0], 100, "alpha", "AA") for i in ids])
    mart = marts.customer_mart(marts.sales_mart(t), marts.zip_centroids(t.geolocation))
    day = lambda n: dt.date(2018, 1, 1) + dt.timedelta(days=n)
    moves = customers.segment_migration(mart, day(100), day(200)).collect()
    assert sum(r.persons for r in moves) == 3 and sum(r.persons for r in moves if r.from_segment == "New") == 1
    one = lambda n: {r.customer_unique_id: r.segment for r in customers.rfm_scores(customers.rfm_metrics(mart.where(F.to_date("order_purchase_timestamp") <= day(n)))).collect()}
    before, after = one(100), one(200)
    want = sorted((before.get(p, "New"), s) for p, s in after.items())
    assert sorted((r.from_segment, r.to_segment) for r in moves for _ in range(r.persons)) == want


def test_affinity_counts_people_once(spark):
    bought = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", "x"), ("c", "x"), ("d", "z")]
    rows = affinity.category_affinity(spark.createDataFrame(bought, "customer_unique_id string, category string")).collect()
    assert [tuple(r) for r in rows] == [("x", "y", 2, 3, 2, pytest.approx(2 * 4 / 6))]
