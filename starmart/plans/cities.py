"""Match city names of different sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_name
from starmart.operators.similar import similar_texts


def similar_city_names(demographics: DataFrame, readings: DataFrame, most: int = 2) -> DataFrame:
    """Cities of the demographics table with the cities of temperature readings spelt nearly alike.

    Names are compared without surrounding spaces and in upper case.
    """
    cities = demographics.select(normalize_name("City").alias("city"))
    measured = readings.select(normalize_name("City").alias("reading_city"))
    return similar_texts(cities, measured, "city", "reading_city", most).select("city", "reading_city", F.col("distance"))
