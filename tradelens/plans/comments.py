"""Words of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A letter or digit, and all letters, digits and combining marks that follow.
WORD = r"([\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*)"


def review_words(reviews: DataFrame) -> DataFrame:
    """Per lower-cased word: the reviews with it, their mean score and the share with one or two stars.

    A review is a pair of review and order id; stored copies count once. Title and
    message are read apart. Each review counts once for a word, before the shuffle,
    so a word that most reviews have costs one row for each task.
    """
    once = reviews.select("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message").dropDuplicates(
        ["review_id", "order_id"])
    found = lambda c: F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(1))
    words = F.transform(F.concat(found("review_comment_title"), found("review_comment_message")), F.lower)
    return (once.select("review_score", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_score_share")))
