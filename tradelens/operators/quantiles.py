"""Summary statistics with exact, distributed quantiles.

Exact quantiles normally need all values of a group in one place. Here an
approximate sketch (``percentile_approx``, whose rank error is bounded by
``n / accuracy``) first brackets every wanted order statistic between two
values; values below the bracket are only counted, and just the distinct
values inside the bracket, a small fixed fraction of the data, are ranked.
A bracket that misses its target stops the job instead of returning an
inexact answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
EXACT_ACCURACY = 100_000
APPROX_ACCURACY = 1_000


def _names(probs) -> list[str]:
    return [f"q{int(round(p * 100)):02d}" for p in probs]


def _moments(vals: DataFrame, extra=()) -> DataFrame:
    return vals.groupBy("metric").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *extra,
    )


def _long(df: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                      for m in metrics])
    return df.select(F.explode(pairs).alias("x")).select("x.metric", "x.v").where(F.col("v").isNotNull())


def describe_exact(df: DataFrame, metrics: list[str], probs=QUARTILES,
                   accuracy: int = EXACT_ACCURACY) -> DataFrame:
    """Per metric column: n, mean, sample std, min, exact linear quantiles, max.

    The p-quantile sits at position p(n - 1) of the sorted values counted from
    0, interpolating linearly between neighbours, so 1, 2, 3, 10 give 1.75,
    2.5 and 4.75.
    """
    vals = _long(df, metrics)
    delta = 3.0 / accuracy
    fracs = sorted({min(1.0, max(0.0, p + s * delta)) for p in probs for s in (-1, 1)})
    stats = _moments(vals, [F.percentile_approx("v", fracs, accuracy).alias("sketch")])
    idx = {f: i for i, f in enumerate(fracs)}

    brackets = stats.select(
        "metric", "n",
        F.explode(F.array(*[
            F.struct(
                F.lit(p).alias("p"),
                F.col("sketch")[idx[min(1.0, max(0.0, p - delta))]].alias("lo"),
                F.col("sketch")[idx[min(1.0, max(0.0, p + delta))]].alias("hi"),
            ) for p in probs
        ])).alias("b"),
    ).select("metric", "n", "b.*")
    pos = F.col("p") * (F.col("n") - 1)
    brackets = brackets.select(
        "metric", "p", "lo", "hi",
        F.floor(pos).cast("bigint").alias("k0"),
        F.least(F.floor(pos).cast("bigint") + 1, F.col("n") - 1).alias("k1"),
        (pos - F.floor(pos)).alias("t"),
    )

    counts = vals.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("c"))
    joined = counts.join(F.broadcast(brackets), "metric")
    below = joined.groupBy("metric", "p").agg(
        F.sum(F.when(F.col("v") < F.col("lo"), F.col("c")).otherwise(F.lit(0))).alias("below")
    )
    w = Window.partitionBy("metric", "p").orderBy("v")
    cand = (joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
            .withColumn("cum", F.sum("c").over(w))
            .join(below, ["metric", "p"]))
    first = F.col("below") + F.col("cum") - F.col("c")
    last = F.col("below") + F.col("cum") - 1
    picked = cand.groupBy("metric", "p", "t").agg(
        F.max(F.when((first <= F.col("k0")) & (F.col("k0") <= last), F.col("v"))).alias("a"),
        F.max(F.when((first <= F.col("k1")) & (F.col("k1") <= last), F.col("v"))).alias("b"),
    )
    a, b, t = F.col("a"), F.col("b"), F.col("t")
    lerp = F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (1 - t))
    q = F.when(a.isNull() | b.isNull(),
               F.raise_error(F.lit("quantile bracket missed its target"))).otherwise(lerp)
    picked = picked.select("metric", "p", q.cast("double").alias("q"))
    wide = picked.groupBy("metric").agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(n) for p, n in zip(probs, _names(probs))]
    )
    out = stats.drop("sketch").join(wide, "metric", "left")
    return _ordered(out, metrics, probs)


def describe_approx(df: DataFrame, metrics: list[str], probs=QUARTILES,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`describe_exact`, but quartiles come straight from the sketch.

    Each quartile is a value of the data whose rank is within ``n / accuracy``
    of the target; one pass, memory independent of the data size.
    """
    vals = _long(df, metrics)
    stats = _moments(vals, [F.percentile_approx("v", list(probs), accuracy).alias("sketch")])
    out = stats.select("metric", "n", "mean", "std", "min", "max",
                       *[F.col("sketch")[i].cast("double").alias(n) for i, n in enumerate(_names(probs))])
    return _ordered(out, metrics, probs)


def _ordered(out: DataFrame, metrics: list[str], probs) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return out.select(
        "metric", F.col("n").cast("bigint").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", *_names(probs), "max")],
    ).orderBy(order)
