"""Preparation jobs: cleaning, de-duplication, typing, profiling, checks and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casting import truncate_to
from starmart.functions.dates import sas_date
from starmart.jobs.common import (
    CLEAN_ARRIVALS_CTE,
    CLEAN_COLUMNS,
    CLEAN_TEMPERATURES_CTE,
    clean_arrivals,
    clean_temperatures,
    normalize_sql,
    raw,
    sas_date_sql,
)
from starmart.operators import profiling, quality, rows
from starmart.operators.joins import join_code_lookup
from starmart.plans import cleaning, diagnostics, modeling
from starmart.plans.versions import merge_in_batches
from starmart.schemas import ARRIVALS, RAW_SCHEMAS, column_names
from starmart.session import new_work_dir
from starmart.sources.files import sink_parquet

RAW_TABLES = ("arrivals", "city_temperatures", "city_demographics", "country_codes", "codebook")
ALL_COLUMNS = column_names(ARRIVALS)


def _raw_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: raw(spark, root, name) for name in names}


# ---------------------------------------------------------------- cleaning


def clean_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned arrivals: sparse columns, empty rows and exact repeats removed."""
    return clean_arrivals(spark, root)


CLEAN_ARRIVALS_SQL = f"WITH {CLEAN_ARRIVALS_CTE} SELECT * FROM clean"


def clean_arrivals_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned arrivals with exactly one record per record id."""
    return cleaning.clean_arrivals_by_id(raw(spark, root, "arrivals"))


_BY_ID_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in CLEAN_COLUMNS if c != "cicid")
CLEAN_ARRIVALS_BY_ID_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in CLEAN_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {_BY_ID_ORDER}) AS rn
    FROM arrivals WHERE cicid IS NOT NULL AND NOT isnan(cicid)
) WHERE rn = 1
"""


def clean_temperatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings: one per month, city and country, temperature present."""
    return clean_temperatures(spark, root)


CLEAN_TEMPERATURES_SQL = f"WITH {CLEAN_TEMPERATURES_CTE} SELECT * FROM clean_temps"


def clean_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned demographics: rows missing any city measure dropped, one row per city and race."""
    return cleaning.clean_demographics(raw(spark, root, "city_demographics"), how="any")


def clean_demographics_all(spark: SparkSession, root: str) -> DataFrame:
    """Variant: drop a demographics row only when all five city measures are missing."""
    return cleaning.clean_demographics(raw(spark, root, "city_demographics"), how="all")


def _demographics_sql(how: str) -> str:
    measures = ["MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn"]
    missing = [f"{m} IS NULL" for m in measures] + [
        "(AverageHouseholdSize IS NULL OR isnan(AverageHouseholdSize))"
    ]
    joiner = " OR " if how == "any" else " AND "
    order = ", ".join(
        f"{c} ASC NULLS LAST"
        for c in ("MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
                  "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize", "Count")
    )
    return f"""
SELECT City, State, MedianAge, MalePopulation, FemalePopulation, TotalPopulation,
       NumberOfVeterans, ForeignBorn, AverageHouseholdSize, StateCode, Race, Count FROM (
    SELECT *, row_number() OVER (PARTITION BY City, State, StateCode, Race ORDER BY {order}) AS rn
    FROM city_demographics WHERE NOT ({joiner.join(missing)})
) WHERE rn = 1
"""


CLEAN_DEMOGRAPHICS_SQL = _demographics_sql("any")
CLEAN_DEMOGRAPHICS_ALL_SQL = _demographics_sql("all")


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows carrying at least one value, with their multiplicity."""
    return rows.drop_empty_rows(raw(spark, root, "arrivals"))


def _all_missing_sql() -> str:
    doubles = {f.name for f in ARRIVALS.fields if f.dataType.typeName() == "double"}
    parts = [
        f'("{c}" IS NULL OR isnan("{c}"))' if c in doubles else f'"{c}" IS NULL' for c in ALL_COLUMNS
    ]
    return " AND ".join(parts)


DROP_EMPTY_ROWS_SQL = f"SELECT * FROM arrivals WHERE NOT ({_all_missing_sql()})"


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct arrivals row over all 28 columns."""
    return rows.dedup_rows(raw(spark, root, "arrivals"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM arrivals"


def upsert_arrival_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each record id, merged batch by batch into a stored table.

    The cleaned arrivals are merged in two batches (first half of the file
    months, then the rest) into a table written under the shared folder; by
    construction the result equals a single merge of everything.
    """
    clean = clean_arrivals(spark, root)
    return merge_in_batches(spark, clean)


# ------------------------------------------------------------ typed views


def sas_date_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure day numbers converted to dates, one row per arrivals row."""
    a = raw(spark, root, "arrivals")
    return a.select(
        "cicid", "arrdate", sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
    )


SAS_DATE_CONVERSION_SQL = f"""
SELECT cicid, arrdate, {sas_date_sql('arrdate')} AS arrival_date,
       {sas_date_sql('depdate')} AS departure_date FROM arrivals
"""


def cast_arrival_codes(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records with whole-number codes as integers and day numbers as dates."""
    a = raw(spark, root, "arrivals")
    ints = ["i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94visa", "i94bir", "biryear"]
    return a.select(
        truncate_to("cicid", "bigint").alias("cicid"),
        *[truncate_to(c, "int").alias(c) for c in ints],
        truncate_to("admnum", "bigint").alias("admnum"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
    )


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable preview: the first 500 arrival records in record-id order."""
    return rows.limit_rows(raw(spark, root, "arrivals"), 500, ALL_COLUMNS)


def attach_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival record with the name of its residence country."""
    a = raw(spark, root, "arrivals").select("cicid", "i94res")
    return join_code_lookup(a, raw(spark, root, "country_codes"), "i94res", "code", "Name", "country_name")


ATTACH_COUNTRY_NAMES_SQL = """
SELECT a.cicid, a.i94res, k.Name AS country_name
FROM arrivals a LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = a.i94res AND NOT isnan(a.i94res)
"""


# -------------------------------------------------------------- profiling


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every arrival column, in one pass."""
    return profiling.missing_counts(raw(spark, root, "arrivals"))


MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f'CAST(count(*) FILTER (WHERE "{c}" IS NULL OR isnan("{c}")) AS BIGINT) AS "{c}"'
    if f.dataType.typeName() == "double"
    else f'CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS "{c}"'
    for f in ARRIVALS.fields
    for c in [f.name]
) + " FROM arrivals"


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival column: missing count and share of all rows."""
    return profiling.missing_profile(raw(spark, root, "arrivals"))


def trim_arrivals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Which arrival columns are over 90% missing, and the arrivals without those columns."""
    return profiling.drop_sparse_columns(raw(spark, root, "arrivals"), 0.9)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Store the arrivals without their mostly missing columns; returns the verdict per column."""
    report, trimmed = trim_arrivals(spark, root)
    sink_parquet(trimmed, f"{new_work_dir(spark, 'trimmed')}/arrivals")
    return report


def raw_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw table and column."""
    return diagnostics.raw_missing_profile(
        _raw_tables(spark, root, ("arrivals", "city_temperatures", "city_demographics"))
    )


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw input table."""
    return diagnostics.row_counts(_raw_tables(spark, root))


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in RAW_TABLES
)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of each cleaning step of the build.

    The counts are observed while the cleaned tables are computed (one pass
    each); the computation runs into Spark's no-op sink.
    """
    audit = profiling.CleaningAudit()
    cleaned = [
        cleaning.clean_arrivals(raw(spark, root, "arrivals"), audit),
        cleaning.clean_temperatures(raw(spark, root, "city_temperatures"), audit),
        cleaning.clean_demographics(raw(spark, root, "city_demographics"), audit=audit),
    ]
    for df in cleaned:
        df.write.format("noop").mode("overwrite").save()
    return audit.report(spark)


# ------------------------------------------------------------------ checks


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Each raw input table holds rows."""
    return quality.check_not_empty(_raw_tables(spark, root))


CHECK_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM {t}"
    for t in RAW_TABLES
)


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the arrivals fact; only ``cicid`` is required."""
    fact = modeling.fact_immigration(clean_arrivals(spark, root))
    return quality.check_nulls(fact, ["cicid"])


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each raw table's column names against its declared list."""
    declared = {name: column_names(RAW_SCHEMAS[name]) for name in RAW_TABLES}
    # Read with the files' own schemas: the check is about what the files hold.
    actual = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in RAW_TABLES}
    return quality.check_schema(spark, actual, declared)


# ------------------------------------------------------------- diagnostics


def orphan_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Coded arrival values unknown to the code lists."""
    return diagnostics.orphan_code_report(
        clean_arrivals(spark, root), raw(spark, root, "country_codes"), raw(spark, root, "codebook")
    )


def country_name_match_report(spark: SparkSession, root: str) -> DataFrame:
    """How temperature country names match the lookup labels."""
    return diagnostics.country_name_match_report(
        clean_temperatures(spark, root), raw(spark, root, "country_codes")
    )


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered more than once, exact repeats versus conflicting versions."""
    return diagnostics.duplicate_record_report(raw(spark, root, "arrivals"))


DUPLICATE_RECORD_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS n FROM arrivals
                WHERE cicid IS NOT NULL AND NOT isnan(cicid) GROUP BY ALL)
SELECT cicid, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions, count(*) > 1 AS conflicting
FROM copies GROUP BY cicid HAVING sum(n) > 1
"""


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: rows, late rows and the largest lag in days."""
    return diagnostics.late_record_report(clean_arrivals(spark, root))


LATE_RECORD_REPORT_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
l AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS y, CAST(trunc(i94mon) AS INTEGER) AS m,
             {sas_date_sql('arrdate')} AS a FROM clean WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL),
s AS (SELECT y, m, a, make_date(y, m, 1) AS start FROM l)
SELECT y AS i94yr, m AS i94mon, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE a < start) AS BIGINT) AS late_rows,
       CAST(max(datediff('day', a, start)) FILTER (WHERE a < start) AS INTEGER) AS max_lag_days
FROM s GROUP BY 1, 2
"""


def _trunc_sql(c: str, t: str) -> str:
    return f'TRY_CAST(trunc("{c}") AS {t}) AS "{c}"'


CAST_ARRIVAL_CODES_SQL = (
    "SELECT "
    + ", ".join(
        [_trunc_sql("cicid", "BIGINT")]
        + [_trunc_sql(c, "INTEGER") for c in
           ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94visa", "i94bir", "biryear")]
        + [_trunc_sql("admnum", "BIGINT")]
    )
    + f", {sas_date_sql('arrdate')} AS arrival_date, {sas_date_sql('depdate')} AS departure_date"
    + " FROM arrivals"
)

LIMIT_ROWS_SQL = (
    "SELECT * FROM arrivals ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS LAST' for c in ALL_COLUMNS)
    + " LIMIT 500"
)

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS cols,
       CAST(count(*) FILTER (WHERE {'"' + f.name + '" IS NULL OR isnan("' + f.name + '")' if f.dataType.typeName() == 'double' else '"' + f.name + '" IS NULL'}) AS BIGINT) AS "values",
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {'"' + f.name + '" IS NULL OR isnan("' + f.name + '")' if f.dataType.typeName() == 'double' else '"' + f.name + '" IS NULL'}) / count(*) END AS percent_of_missing
FROM arrivals"""
    for f in ARRIVALS.fields
)


def _number_text_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} = floor({x}) AND abs({x}) < 9.2e18 "
        f"THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"
    )


ORPHAN_CODE_REPORT_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
v AS (
    SELECT 'i94port' AS column_name, i94port AS code FROM clean
    UNION ALL SELECT 'i94addr', i94addr FROM clean
    UNION ALL SELECT 'i94mode', CASE WHEN NOT isnan(i94mode) THEN {_number_text_sql('i94mode')} END FROM clean
    UNION ALL SELECT 'i94visa', CASE WHEN NOT isnan(i94visa) THEN {_number_text_sql('i94visa')} END FROM clean
    UNION ALL SELECT 'i94cit', CASE WHEN NOT isnan(i94cit) THEN {_number_text_sql('i94cit')} END FROM clean
    UNION ALL SELECT 'i94res', CASE WHEN NOT isnan(i94res) THEN {_number_text_sql('i94res')} END FROM clean
),
known AS (
    SELECT variable AS column_name, code FROM codebook WHERE variable IN ('i94port', 'i94addr')
    UNION SELECT variable, {_number_text_sql('TRY_CAST(code AS DOUBLE)')} FROM codebook
          WHERE variable IN ('i94mode', 'i94visa') AND TRY_CAST(code AS DOUBLE) IS NOT NULL
    UNION SELECT 'i94cit', CAST(code AS VARCHAR) FROM country_codes
    UNION SELECT 'i94res', CAST(code AS VARCHAR) FROM country_codes
)
SELECT v.column_name, v.code, CAST(count(*) AS BIGINT) AS rows
FROM v WHERE v.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = v.column_name AND k.code = v.code)
GROUP BY 1, 2
"""

COUNTRY_NAME_MATCH_REPORT_SQL = f"""
WITH {CLEAN_TEMPERATURES_CTE},
c AS (SELECT Country AS country, count(*) AS readings FROM clean_temps GROUP BY 1)
SELECT country, CAST(readings AS BIGINT) AS readings,
       CASE WHEN EXISTS (SELECT 1 FROM country_codes k WHERE k.Name = c.country) THEN 'exact'
            WHEN EXISTS (SELECT 1 FROM country_codes k WHERE {normalize_sql('k.Name')} = {normalize_sql('c.country')})
            THEN 'normalized' ELSE 'none' END AS match
FROM c
"""
