"""Customer analytics over the customer mart: RFM metrics, scores, segments,
user counts and the summary statistics behind the bins.

The customer mart keeps duplicate rows on purpose, and they count toward
monetary value. Recency is measured against the filtered data itself: the
snapshot is the latest purchase in range plus one day, so the smallest
recency is 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.rfm import RFM_BINS, bin_label, bin_score, rating, segment
from tradelens.functions.timefn import whole_days
from tradelens.operators.cleaning import drop_incomplete
from tradelens.operators.profiling import value_counts
from tradelens.operators.quantiles import describe_approx, describe_exact
from tradelens.operators.topk import top_k
from tradelens.session import reuse

RFM_METRICS = ["recency", "frequency", "monetary"]


def _per_person(customer_rows: DataFrame, *extra) -> DataFrame:
    """Per-person latest purchase, distinct orders and payment sum, plus ``extra`` aggregates,
    with recency against the snapshot (latest purchase of all plus one day).

    The narrow rows are stored once, so the snapshot doesn't compute the mart again.
    """
    people = reuse(customer_rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("payment_value").alias("monetary"),
        *extra,
    ))
    snapshot = people.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
    return people.crossJoin(F.broadcast(snapshot)).select(
        "customer_unique_id",
        whole_days("_last", "_snapshot").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        *[c for c in people.columns if c not in ("customer_unique_id", "_last", "frequency", "monetary")],
    )


def rfm_metrics(customer_rows: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person.

    One grouped pass: the per-person latest purchase, distinct orders and
    payment sum are partially aggregated in every task, so a person with a
    very large number of rows costs one row per task in the shuffle. The
    snapshot is a one-row aggregate of those per-person rows, broadcast back.
    """
    return _per_person(customer_rows)


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Bin, score, rate and segment every person."""
    cols = ["customer_unique_id", *RFM_METRICS, *[c for c in metrics.columns if c.startswith("_")]]
    labels = [bin_label(spec.metric, spec).alias(spec.label_column) for spec in RFM_BINS]
    scores = [bin_score(spec.metric, spec).alias(spec.score_column) for spec in RFM_BINS]
    out = metrics.select(*cols, *labels, *scores)
    r, f, m = (F.col(spec.score_column) for spec in RFM_BINS)
    return out.select("*", rating(r, f, m).alias("cus_rating"), segment(r, f, m).alias("segment"))


SCORE_COLUMNS = ["customer_unique_id", "recency", "frequency", "monetary", "cus_status", "cus_activities",
                 "cus_value", "cus_status_score", "cus_activities_score", "cus_value_score", "cus_rating",
                 "segment"]
SEGMENT_COLUMNS = ["customer_unique_id", "customer_city", "customer_state", *SCORE_COLUMNS[1:]]


def rfm_bin_counts(scores: DataFrame) -> DataFrame:
    """Persons per metric and bin label, every one of the twelve bins shown (0 when empty)."""
    spark = scores.sparkSession
    bins = spark.createDataFrame(
        [(spec.metric, label, score, i * 10 + j) for i, spec in enumerate(RFM_BINS)
         for j, (label, score) in enumerate(zip(spec.labels, spec.scores))],
        "metric string, label string, score int, _order int",
    )
    per_label = scores.select(F.explode(F.array(*[
        F.struct(F.lit(spec.metric).alias("metric"), F.col(spec.label_column).alias("label"))
        for spec in RFM_BINS
    ])).alias("x")).select("x.*").where(F.col("label").isNotNull()).groupBy("metric", "label").agg(
        F.count(F.lit(1)).alias("persons")
    )
    return (bins.join(F.broadcast(per_label), ["metric", "label"], "left")
            .select("metric", "label", "score",
                    F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"), "_order")
            .orderBy("_order").drop("_order"))


def customer_segments(customer_rows: DataFrame) -> DataFrame:
    """Segment of every person, once per (city, state) they ordered from.

    The distinct places are gathered in the same per-person aggregation as
    the RFM metrics (a set bounded by the number of cities, deduplicated in
    every task), so scores and places never need a join of their own.
    """
    places = F.collect_set(F.struct("customer_city", "customer_state")).alias("_places")
    scored = rfm_scores(_per_person(customer_rows, places))
    rows = scored.select(*SCORE_COLUMNS, F.explode("_places").alias("_place"))
    return drop_incomplete(rows.select(
        "customer_unique_id", F.col("_place.customer_city").alias("customer_city"),
        F.col("_place.customer_state").alias("customer_state"), *SCORE_COLUMNS[1:]))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """(person, city, state) rows per segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))


def top_city_segments(segments: DataFrame, k: int = 5) -> DataFrame:
    """Segment breakdown of the ``k`` cities with the most segmented rows (city text exact)."""
    cities = segments.groupBy("customer_city").agg(F.count(F.lit(1)).alias("_n"))
    top = top_k(cities, "customer_city", "_n", k).select("customer_city")
    return (segments.join(F.broadcast(top), "customer_city", "left_semi")
            .groupBy("customer_city", "segment").agg(F.count(F.lit(1)).alias("rows")))


def segment_migration(customer_rows: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """People per segment on one date and on a later one, from one reading of the customer mart.

    Each segment rests on the purchases up to its date; recency counts from the
    latest of those plus one day. People who came later were ``New`` before.
    """
    purchased = F.col("order_purchase_timestamp")
    until = {name: purchased < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz") for name, day in (("from", earlier), ("to", later))}
    people = reuse(customer_rows.where(until["to"]).groupBy("customer_unique_id").agg(*[
        F.struct(F.max(F.when(u, purchased)).alias("last"), F.count_distinct(F.when(u, F.col("order_id"))).alias("frequency"),
                 F.sum(F.when(u, F.col("payment_value"))).cast("decimal(28,2)").alias("monetary")).alias(name)
        for name, u in until.items()]))
    now = people.agg(*[(F.max(f"{name}.last") + F.expr("INTERVAL 1 DAY")).alias(f"{name}_now") for name in until])

    def placed(name: str):
        values = [whole_days(f"{name}.last", f"{name}_now"), F.col(f"{name}.frequency"), F.col(f"{name}.monetary")]
        return F.when(F.col(f"{name}.last").isNotNull(), segment(*[bin_score(v, spec) for v, spec in zip(values, RFM_BINS)]))

    return (people.crossJoin(F.broadcast(now))
            .select(F.coalesce(placed("from"), F.lit("New")).alias("from_segment"), placed("to").alias("to_segment"))
            .where("to_segment is not null").groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("persons")))


def user_counts(customer_rows: DataFrame, seller_rows: DataFrame) -> DataFrame:
    """Distinct buying persons and distinct selling sellers."""
    c = customer_rows.agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    s = seller_rows.agg(F.count_distinct("seller_id").alias("total_sellers"))
    return c.crossJoin(s)


def user_counts_approx(customer_rows: DataFrame, seller_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons and sellers (HyperLogLog++, relative std. error ``rsd``).

    Memory per task is fixed whatever the data size; at ``rsd=0.01`` an
    estimate lies within 5% of the truth far more often than 95% of the time,
    and an empty input gives exactly 0.
    """
    c = customer_rows.agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("total_customers"))
    s = seller_rows.agg(F.approx_count_distinct("seller_id", rsd).cast("bigint").alias("total_sellers"))
    return c.crossJoin(s)


def describe_rfm(metrics: DataFrame) -> DataFrame:
    """n, mean, std, min, exact linear quartiles and max of recency, frequency and monetary value."""
    return describe_exact(metrics, RFM_METRICS)


def describe_rfm_approx(metrics: DataFrame) -> DataFrame:
    """As :func:`describe_rfm` with sketch quartiles (rank error under 1% of n)."""
    return describe_approx(metrics, RFM_METRICS)


def frequency_counts(metrics: DataFrame) -> DataFrame:
    """Persons per purchase frequency."""
    return value_counts(metrics, "frequency", "persons")


def repeat_purchase_rate(customer_rows: DataFrame) -> DataFrame:
    """Per month of a person's first purchase: persons, persons with more than one order, and their share."""
    people = customer_rows.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.count_distinct("order_id").alias("_orders"),
    )
    return people.groupBy(F.last_day(F.to_date("_first")).alias("first_month_end")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("_orders") > 1).alias("repeat_persons"),
    ).withColumn("repeat_rate", F.col("repeat_persons").cast("double") / F.col("persons").cast("double"))
