"""Shared pieces of the jobs: raw inputs and the cleaned tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import cleaning
from starmart.schemas import CLEAN_ARRIVALS, column_names
from starmart.sources.tables import read_raw


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_arrivals(raw(spark, root, "arrivals"))


def clean_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_temperatures(raw(spark, root, "city_temperatures"))


def clean_demographics(spark: SparkSession, root: str, how: str = "any") -> DataFrame:
    return cleaning.clean_demographics(raw(spark, root, "city_demographics"), how=how)


# ----------------------------------------------------- expected-result SQL

_ARRIVAL_DOUBLES = {
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate",
    "i94bir", "i94visa", "count", "biryear", "admnum",
}


def _missing_sql(column: str) -> str:
    q = f'"{column}"'
    return f"({q} IS NULL OR isnan({q}))" if column in _ARRIVAL_DOUBLES else f"{q} IS NULL"


CLEAN_COLUMNS = column_names(CLEAN_ARRIVALS)

# Cleaned arrivals as a DuckDB common table expression: sparse columns gone,
# rows empty everywhere gone, exact repeats collapsed.
CLEAN_ARRIVALS_CTE = (
    "clean AS (SELECT DISTINCT "
    + ", ".join(f'"{c}"' for c in CLEAN_COLUMNS)
    + " FROM arrivals WHERE NOT ("
    + " AND ".join(_missing_sql(c) for c in CLEAN_COLUMNS)
    + "))"
)

CLEAN_TEMPERATURES_CTE = """
clean_temps AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dt, City, Country
            ORDER BY AverageTemperature ASC NULLS LAST,
                     AverageTemperatureUncertainty ASC NULLS LAST,
                     Latitude ASC NULLS LAST, Longitude ASC NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
)"""


def sas_date_sql(x: str) -> str:
    """DuckDB form of the SAS day-number conversion."""
    return (
        f"CASE WHEN {x} BETWEEN -715509 AND 2936549 "
        f"THEN DATE '1960-01-01' + TRY_CAST(floor({x}) AS INTEGER) END"
    )


def normalize_sql(x: str) -> str:
    """DuckDB form of the name normalization; 'ß' is mapped by hand to match full case mapping."""
    return f"upper(replace(trim({x}), 'ß', 'ss'))"
