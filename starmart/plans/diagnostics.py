"""Data diagnostics over raw and cleaned inputs: counts, profiles, orphans,
duplicates, late records and name matching."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.functions.text import normalize_name
from starmart.operators.profiling import missing_profile
from starmart.plans.analytics import whole_number_text

# Arrival columns checked against code lists: column -> (codebook variable or
# None for the country lookup, numeric comparison).
CODED_COLUMNS = {
    "i94port": ("i94port", False),
    "i94addr": ("i94addr", False),
    "i94mode": ("i94mode", True),
    "i94visa": ("i94visa", True),
    "i94cit": (None, True),
    "i94res": (None, True),
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each table, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: missing count and percentage of the table's rows."""
    parts = [missing_profile(df, table_name=name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def number_text(c: Column) -> Column:
    """Numeric code as text: whole numbers without decimals ('999'), others as Spark prints them."""
    return F.coalesce(whole_number_text(c), c.cast("string"))


def orphan_code_report(
    clean: DataFrame, country_codes: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Coded arrival values that no code list knows, with their row counts.

    One pass: the six coded columns are unpacked per row and counted per
    (column, value) with partial aggregation, so only distinct values reach
    the anti-join against the known codes. Numbers compare numerically (1.0
    matches '1'); text compares exactly. NULL and NaN are not reported.
    """
    entries = []
    for name, (_, numeric) in CODED_COLUMNS.items():
        c = F.col(name)
        if numeric:
            value = F.when(~F.isnan(c), number_text(c))
        else:
            value = c
        entries.append(F.struct(F.lit(name).alias("column_name"), value.alias("code")))
    values = (
        clean.select(F.explode(F.array(*entries)).alias("__e"))
        .select("__e.*")
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known_parts = []
    for name, (variable, numeric) in CODED_COLUMNS.items():
        if variable is None:
            codes = country_codes.select(F.col("code").cast("double").alias("__n"))
            code = number_text(F.col("__n"))
        else:
            codes = codebook.where(F.col("variable") == variable)
            code = number_text(F.col("code").try_cast("double")) if numeric else F.col("code")
        known_parts.append(codes.select(F.lit(name).alias("column_name"), code.alias("code")))
    known = reduce(DataFrame.unionByName, known_parts).where(F.col("code").isNotNull()).distinct()
    return values.join(known, ["column_name", "code"], "left_anti")


def country_name_match_report(clean_temps: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Per distinct temperature country text: readings and how it matches a lookup label."""
    counts = clean_temps.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    exact = country_codes.select(F.col("Name").alias("__exact")).distinct()
    norm = country_codes.select(normalize_name("Name").alias("__norm")).distinct()
    joined = counts.join(exact, F.col("country") == F.col("__exact"), "left").join(
        norm, normalize_name("country") == F.col("__norm"), "left"
    )
    match = (
        F.when(F.col("__exact").isNotNull(), "exact")
        .when(F.col("__norm").isNotNull(), "normalized")
        .otherwise("none")
    )
    return joined.select("country", "readings", match.alias("match"))


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Record ids delivered more than once: rows, distinct versions, and whether they conflict.

    Two partial aggregations: identical rows collapse first (a group of copies
    never travels whole), then versions are counted per id.
    """
    ids = raw.where(F.col("cicid").isNotNull() & ~F.isnan("cicid"))
    copies = ids.groupBy(*ids.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = copies.groupBy("cicid").agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1).withColumn("conflicting", F.col("versions") > 1)


def late_record_report(clean: DataFrame) -> DataFrame:
    """Per file month: rows, rows that arrived before the month began, and the largest lag."""
    yr, mon = F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    start = F.when(
        mon.between(1, 12) & yr.between(1, 9999), F.make_date(yr, mon, F.lit(1))
    )
    arrival = sas_date("arrdate")
    lag = F.datediff(start, arrival)
    late = arrival < start
    return (
        clean.where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .groupBy(yr.alias("i94yr"), mon.alias("i94mon"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
        )
    )
