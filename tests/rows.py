"""Builders of small made-up input rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import ARRIVALS, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, CODEBOOK, COUNTRY_CODES

# A complete, made-up arrival record; tests override single fields.
ARRIVAL_DEFAULTS = {
    "cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 101.0, "i94res": 101.0,
    "i94port": "NYC", "arrdate": 20545.0, "i94mode": 1.0, "i94addr": "NY", "depdate": 20550.0,
    "i94bir": 30.0, "i94visa": 2.0, "count": 1.0, "dtadfile": "20160401", "visapost": None,
    "occup": None, "entdepa": "G", "entdepd": "O", "entdepu": None, "matflag": "M",
    "biryear": 1986.0, "dtaddto": "07012016", "gender": "M", "insnum": None, "airline": "AA",
    "admnum": 12345678901.0, "fltno": "00001", "visatype": "B2",
}


def arrivals(spark: SparkSession, *overrides: dict, empty: int = 0) -> DataFrame:
    rows = [tuple({**ARRIVAL_DEFAULTS, **o}[f.name] for f in ARRIVALS.fields) for o in overrides]
    rows += [tuple(None for _ in ARRIVALS.fields)] * empty
    return spark.createDataFrame(rows, ARRIVALS)


def temperatures(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Rows of (dt, temperature, uncertainty, city, country)."""
    full = [(d, t, u, c, k, "1.00N", "1.00E") for d, t, u, c, k in rows]
    return spark.createDataFrame(full, CITY_TEMPERATURES)


def demographics(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), CITY_DEMOGRAPHICS)


def country_codes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), COUNTRY_CODES)


def codebook(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), CODEBOOK)


def day(y: int, m: int, d: int) -> dt.date:
    return dt.date(y, m, d)
