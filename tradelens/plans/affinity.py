"""Which product categories the same people buy, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import reuse


def purchases(transactions: DataFrame, customers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Person, category and time of every transaction whose customer and English category are known."""
    people = customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
    return (transactions.join(dimension, "product_id").join(people, "customer_id")
            .select("customer_unique_id", F.col("product_category_name_english").alias("category"), "order_purchase_timestamp"))


def category_affinity(bought: DataFrame) -> DataFrame:
    """Pairs of categories with the people who bought both, those who bought each, and the lift.

    Each person's categories are gathered in a set, at most as large as the lookup
    of categories, and people with equal sets are counted before pairs are formed.
    A set also counts for each single category and once as a whole, so everything
    comes from one pass and transactions are never joined to themselves.
    """
    sets = (bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category")).alias("c"))
            .groupBy("c").agg(F.count(F.lit(1)).alias("n")))
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    nothing = F.lit(None).cast("string")
    pairs = F.flatten(F.transform("c", lambda a: F.transform(F.filter("c", lambda b: b >= a), lambda b: pair(a, b))))
    counts = (sets.select("n", F.inline(F.concat(pairs, F.array(pair(nothing, nothing)))))
              .groupBy("a", "b").agg(F.sum("n").alias("n")))
    single = lambda side: F.max(F.when(F.col("a") == F.col("b"), F.col("n"))).over(Window.partitionBy(side))
    every = F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy(F.lit(0)))
    real = lambda c: F.col(c).cast("double")
    return (counts.select("a", "b", "n", single("a").alias("na"), single("b").alias("nb"), every.alias("people")).where("a < b")
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("persons"),
                    F.col("na").alias("persons_a"), F.col("nb").alias("persons_b"),
                    (real("n") * real("people") / (real("na") * real("nb"))).alias("lift")))


#: Buyers that a pair of categories needs before it outweighs how popular each is.
PRIOR = 100.0


def recommendations(bought: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` categories for every person who bought any, likeliest next purchase first, none already bought.

    A category's score is its number of buyers, raised or lowered by how often those
    who bought the person's categories also bought it; rare pairs hardly count. Scores
    are a table of categories by categories, so one row holds all of them and
    people are scored where they are.
    """
    pairs = reuse(category_affinity(bought))
    buyers = bought.groupBy("category").agg(F.count_distinct("customer_unique_id").cast("double").alias("n"))
    everyone = bought.agg(F.count_distinct("customer_unique_id").cast("double").alias("people"))
    both = pairs.select(F.col("category_a").alias("own"), F.col("category_b").alias("category"), "persons")
    both = both.unionByName(pairs.select(F.col("category_b").alias("own"), F.col("category_a").alias("category"), "persons"))
    by_chance = F.col("n") * F.col("own_n") / F.col("people")
    score = F.col("n") * (F.coalesce("persons", F.lit(0)) + PRIOR) / (by_chance + PRIOR)
    table = (buyers.crossJoin(F.broadcast(buyers.toDF("own", "own_n"))).crossJoin(F.broadcast(everyone)).join(both, ["own", "category"], "left")
             .groupBy("own").agg(F.sort_array(F.collect_list(F.struct("category", score.alias("score")))).alias("scores"))
             .agg(F.map_from_entries(F.collect_list(F.struct("own", "scores"))).alias("table")))

    owned = bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category")).alias("owned"))
    summed = F.aggregate(F.slice("owned", 2, F.size("owned")), F.col("table")[F.col("owned")[0]], lambda total, own: F.zip_with(
        total, F.col("table")[own], lambda x, y: F.struct(x["category"].alias("category"), (x["score"] + y["score"]).alias("score"))))
    fresh = F.filter(summed, lambda x: ~F.array_contains("owned", x["category"]))
    ranked = F.slice(F.sort_array(F.transform(fresh, lambda x: F.struct((-x["score"]).alias("score"), x["category"].alias("category")))), 1, k)
    offers = owned.crossJoin(F.broadcast(table)).select("customer_unique_id", ranked.alias("offers"))
    return offers.select("customer_unique_id", F.posexplode("offers").alias("position", "offer")).select(
        "customer_unique_id", (F.col("position") + 1).alias("rank"), F.col("offer.category").alias("category"))
