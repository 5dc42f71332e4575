"""One name for each city, however it is spelled."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.tables import RawTables


def spaced(text: str) -> str:
    """Lower case, without outer white space and with single spaces inside."""
    return " ".join(text.lower().split())


def plain(text: str) -> str:
    """As ``spaced``, also without accents: what all spellings of a place share."""
    return spaced("".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M")))


def city_names(t: RawTables) -> DataFrame:
    """Every spelling of a city per state, how many rows have it, and the place's most frequent clean form.

    Ties go to the first form in code-point order. Rows are counted first, so only
    distinct spellings reach Python, which alone knows how to take accents off.
    Rows without a state or city are left out.
    """
    rows = reduce(DataFrame.union, [t.customers.select("customer_state", "customer_city"), t.sellers.select("seller_state", "seller_city"),
                                    t.geolocation.select("geolocation_state", "geolocation_city")]).toDF("state", "spelling")
    counted = rows.dropna().groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("occurrences"))

    @F.pandas_udf("form string, place string")
    def forms(spelling: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"form": spelling.map(spaced), "place": spelling.map(plain)})

    named = counted.withColumn("f", forms("spelling")).select("*", "f.form", "f.place")
    named = named.withColumn("n", F.sum("occurrences").over(Window.partitionBy("state", "place", "form")))
    best = F.min(F.struct(-F.col("n"), "form")).over(Window.partitionBy("state", "place"))
    return named.select("state", "spelling", "occurrences", best["form"].alias("city"))
