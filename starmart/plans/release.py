"""Counts that can be published without singling anyone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def public_arrival_counts(clean: DataFrame, smallest: int = 10) -> DataFrame:
    """Arrivals per residence country and state, and per country, without counts below ``smallest``.

    Where a country's total is shown and its hidden states add up to less than
    ``smallest``, subtracting would reveal them, so the smallest shown state is hidden too.
    """
    country, state = F.when(~F.isnan("i94res"), F.col("i94res")), F.col("i94addr")
    pairs = clean.groupBy(country.alias("country_code"), state.alias("state_code")).agg(F.count("*").alias("n"))
    of_country, small = Window.partitionBy("country_code"), F.col("n") < smallest
    pairs = pairs.withColumns(
        {
            "small": small,
            "total": F.sum("n").over(of_country),
            "kept_back": F.coalesce(F.sum(F.when(small, F.col("n"))).over(of_country), F.lit(0)),
            "place": F.row_number().over(of_country.orderBy(small, "n", F.asc_nulls_last("state_code"))),
        }
    )
    revealed = (F.col("total") >= smallest) & F.col("kept_back").between(1, smallest - 1)
    states = pairs.select("country_code", "state_code", F.lit(False).alias("is_total"), "n", (F.col("small") | (revealed & (F.col("place") == 1))).alias("hidden"))
    totals = pairs.where("place = 1").select(
        "country_code", F.lit(None).cast("string").alias("state_code"), F.lit(True).alias("is_total"), F.col("total").alias("n"), (F.col("total") < smallest).alias("hidden")
    )
    shown = F.when(~F.col("hidden"), F.col("n")).alias("arrivals")
    return states.unionByName(totals).select("country_code", "state_code", "is_total", shown, "hidden")
