"""City demographics reports. A city's population repeats on each of its race
rows, so city-level figures are taken once per city before summing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def city_totals(dim_demo: DataFrame) -> DataFrame:
    """One row per (city, state, state_code): largest total population and foreign-born."""
    return dim_demo.groupBy("city", "state", "state_code").agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
    )


def foreign_born_share_by_state(dim_demo: DataFrame) -> DataFrame:
    """Per state: cities, population, foreign-born and their share."""
    per_state = city_totals(dim_demo).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
    )
    share = F.when(F.col("population") != 0, F.col("foreign_born") / F.col("population"))
    return per_state.withColumn("share", share)


def race_share_by_city(dim_demo: DataFrame) -> DataFrame:
    """Each race row's count as a share of its city's total population."""
    share = F.when(
        F.col("total_population") != 0, F.col("count") / F.col("total_population")
    )
    return dim_demo.select("city", "state", "state_code", "race", "count", share.alias("share"))
