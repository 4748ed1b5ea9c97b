"""Dimension and fact builders of the arrivals star schema.

Surrogate keys are functions of the natural key (``stable_key``,
``date_key``), so the fact computes its visa-type key from ``visatype``
directly instead of joining the dimension back: the keys agree by
construction, survive rebuilds and refreshes, and the largest table is
never shuffled to attach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import iso_week, sas_date
from starmart.functions.keys import date_key, stable_key
from starmart.functions.casting import truncate_to
from starmart.functions.text import normalize_name
from starmart.operators.aggregates import distinct_values
from starmart.operators.columns import rename_columns
from starmart.operators.joins import join_code_lookup
from starmart.schemas import column_names, DIM_DEMOGRAPHICS, FACT_IMMIGRATION


DEMOGRAPHICS_RENAMES = {
    "City": "city", "State": "state", "MedianAge": "median_age",
    "MalePopulation": "male_population", "FemalePopulation": "female_population",
    "TotalPopulation": "total_population", "NumberOfVeterans": "number_of_veterans",
    "ForeignBorn": "foreign_born", "AverageHouseholdSize": "average_household_size",
    "StateCode": "state_code", "Race": "race", "Count": "count",
}


def visa_type_key(visatype: Column) -> Column:
    """Key of a visa-type member; the NULL member has a key of its own."""
    return stable_key(visatype)


def dim_visatypes(clean: DataFrame) -> DataFrame:
    """Every observed ``visatype`` (exact text, NULL once) with its key."""
    members = distinct_values(clean, "visatype").withColumnRenamed("visatype", "visa_type")
    return members.withColumn("visa_type_key", visa_type_key(F.col("visa_type")))


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day, ISO week, month, calendar year and weekday (Sunday 1) of a date."""
    return {
        "arrival_day": F.dayofmonth(d),
        "arrival_week": iso_week(d),
        "arrival_month": F.month(d),
        "arrival_year": F.year(d),
        "arrival_weekday": F.dayofweek(d),
    }


def dim_calendar(clean: DataFrame) -> DataFrame:
    """One row per observed arrival date (NULL once), not gap-filled, with its parts and key."""
    dates = clean.select(sas_date("arrdate").alias("arrdate")).distinct()
    d = F.col("arrdate")
    return dates.withColumns(calendar_parts(d)).withColumn("id", date_key(d))


def under_labels(clean_temps: DataFrame, aliases: DataFrame) -> DataFrame:
    """Readings with the label in the place of a country name that ``aliases(alias, label)`` lists."""
    pairs = aliases.select(normalize_name("alias").alias("__alias"), normalize_name("label").alias("__label")).distinct()
    named = clean_temps.join(pairs, normalize_name("Country") == F.col("__alias"), "left")
    return named.withColumn("Country", F.coalesce("__label", "Country")).drop("__alias", "__label")


def country_mean_temperature(clean_temps: DataFrame, exact: bool = False) -> DataFrame:
    """Mean temperature and reading count per country name.

    Names are trimmed and upper-cased (full Unicode mapping) unless ``exact``.
    """
    name = F.col("Country") if exact else normalize_name("Country")
    return clean_temps.groupBy(name.alias("country")).agg(
        F.avg("AverageTemperature").alias("average_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def label_countries(
    codes: DataFrame, country_codes: DataFrame, clean_temps: DataFrame, exact: bool = False
) -> DataFrame:
    """Attach ``country_name`` and ``average_temperature`` to a frame keyed by
    ``country_code`` (one row per code; extra columns pass through).

    Temperatures are averaged per (normalized) name before the join, which
    keeps the right side unique; two codes with one label share its
    temperature. Both right sides are bounded by the number of countries.
    """
    named = join_code_lookup(codes, country_codes, "country_code", "code", "Name", "country_name")
    means = country_mean_temperature(clean_temps, exact=exact).select(
        F.col("country").alias("__country"), "average_temperature"
    )
    key = F.col("country_name") if exact else normalize_name("country_name")
    return named.join(means, key == F.col("__country"), "left").drop("__country")


def dim_countries(
    clean: DataFrame, country_codes: DataFrame, clean_temps: DataFrame, exact: bool = False
) -> DataFrame:
    """Each observed residence code (NULL once) with its label and mean temperature.

    Codes are reduced to distinct values before any join, so the lookups
    join a few hundred rows, not the arrivals.
    """
    codes = distinct_values(clean, "i94res").withColumnRenamed("i94res", "country_code")
    out = label_countries(codes, country_codes, clean_temps, exact=exact)
    return out.select("country_code", "country_name", "average_temperature")


def dim_demographics(clean_demo: DataFrame) -> DataFrame:
    """Cleaned city-and-race rows with snake-case names and a key of (city, state, state_code, race)."""
    df = rename_columns(clean_demo, DEMOGRAPHICS_RENAMES)
    df = df.withColumn("id", stable_key("city", "state", "state_code", "race"))
    return df.select(*column_names(DIM_DEMOGRAPHICS))


def fact_immigration(clean: DataFrame) -> DataFrame:
    """One row per cleaned arrival: model names, typed arrival date and visa-type key.

    ``i94res`` becomes ``country_residence_code``, ``i94addr`` ``state_code``;
    ``i94yr`` and ``i94mon`` become int (NaN to NULL); ``arrdate`` a DATE;
    ``visatype`` is replaced by its dimension key (NULL for NULL). Every other
    column keeps its source value and type.
    """
    derived = {
        "i94yr": truncate_to("i94yr", "int"),
        "i94mon": truncate_to("i94mon", "int"),
        "country_residence_code": F.col("i94res"),
        "arrdate": sas_date("arrdate"),
        "state_code": F.col("i94addr"),
        "visa_type_key": F.when(
            F.col("visatype").isNotNull(), visa_type_key(F.col("visatype"))
        ),
    }
    return clean.select(
        *[(derived[c] if c in derived else F.col(c)).alias(c) for c in column_names(FACT_IMMIGRATION)]
    )
