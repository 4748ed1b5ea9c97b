"""Warehouse jobs: dimensions, fact, the whole build, quality report, refresh,
star query and CSV export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casting import truncate_to
from starmart.jobs.common import (
    CLEAN_ARRIVALS_CTE,
    CLEAN_TEMPERATURES_CTE,
    clean_arrivals,
    clean_demographics,
    clean_temperatures,
    normalize_sql,
    raw,
    sas_date_sql,
)
from starmart.plans import cleaning, history, modeling, publishing
from starmart.plans import warehouse as wh
from starmart.session import new_work_dir, table_path
from starmart.sources.files import read_parquet, sink_parquet
from starmart.sources.tables import read_raw


def inputs_under(root: str) -> wh.Inputs:
    """The four raw inputs of a build as Parquet files under ``root``."""
    return wh.Inputs(
        arrivals=table_path(root, "arrivals"),
        city_temperatures=table_path(root, "city_temperatures"),
        city_demographics=table_path(root, "city_demographics"),
        country_codes=table_path(root, "country_codes"),
    )


# ------------------------------------------------------------- dimensions


def dim_visatypes(spark: SparkSession, root: str) -> DataFrame:
    """Visa-type dimension: observed classes of admission with stable keys."""
    return modeling.dim_visatypes(wh.observed_members(raw(spark, root, "arrivals"), "visatype"))


DIM_VISATYPES_MEMBERS_SQL = f"WITH {CLEAN_ARRIVALS_CTE} SELECT DISTINCT visatype AS visa_type FROM clean"


def surrogate_key_stability(spark: SparkSession, root: str) -> DataFrame:
    """Visa-type keys computed from the member alone, independent of partitioning and load order."""
    return modeling.dim_visatypes(wh.observed_members(raw(spark, root, "arrivals"), "visatype"))


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension: one row per observed arrival date with its parts."""
    return modeling.dim_calendar(wh.observed_members(raw(spark, root, "arrivals"), "arrdate"))


DIM_CALENDAR_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
d AS (SELECT DISTINCT {sas_date_sql('arrdate')} AS arrdate FROM clean)
SELECT arrdate,
       CAST(day(arrdate) AS INTEGER) AS arrival_day,
       CAST(weekofyear(arrdate) AS INTEGER) AS arrival_week,
       CAST(month(arrdate) AS INTEGER) AS arrival_month,
       CAST(year(arrdate) AS INTEGER) AS arrival_year,
       CAST(dayofweek(arrdate) + 1 AS INTEGER) AS arrival_weekday,
       CAST(coalesce(year(arrdate) * 10000 + month(arrdate) * 100 + day(arrdate), 0) AS BIGINT) AS id
FROM d
"""


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension: observed residence codes with label and mean temperature."""
    return modeling.dim_countries(
        wh.observed_members(raw(spark, root, "arrivals"), "i94res"), raw(spark, root, "country_codes"), clean_temperatures(spark, root)
    )


def _dim_countries_sql(exact: bool) -> str:
    name = "Country" if exact else normalize_sql("Country")
    label = "k.Name" if exact else normalize_sql("k.Name")
    return f"""
WITH {CLEAN_ARRIVALS_CTE}, {CLEAN_TEMPERATURES_CTE},
c AS (SELECT DISTINCT i94res FROM clean),
t AS (SELECT {name} AS country,
             CAST(sum(CAST(AverageTemperature AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_temperature
      FROM clean_temps GROUP BY 1)
SELECT c.i94res AS country_code, k.Name AS country_name, t.average_temperature
FROM c LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = c.i94res
LEFT JOIN t ON t.country = {label}
"""


DIM_COUNTRIES_SQL = _dim_countries_sql(exact=False)
DIM_COUNTRIES_EXACT_SQL = _dim_countries_sql(exact=True)


def dim_countries_exact(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension matching temperature names to labels exactly."""
    return modeling.dim_countries(
        wh.observed_members(raw(spark, root, "arrivals"), "i94res"),
        raw(spark, root, "country_codes"),
        clean_temperatures(spark, root),
        exact=True,
    )


def dim_countries_aliased(spark: SparkSession, root: str, aliases: DataFrame) -> DataFrame:
    """Country dimension in which readings also count for the labels that ``aliases`` gives their country."""
    return modeling.dim_countries(
        wh.observed_members(raw(spark, root, "arrivals"), "i94res"),
        raw(spark, root, "country_codes"),
        modeling.under_labels(clean_temperatures(spark, root), aliases),
    )


def dim_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographics dimension: cleaned rows, snake-case names, keyed by city, state and race."""
    return modeling.dim_demographics(clean_demographics(spark, root))


def fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals fact: cleaned records, model names, typed arrival date, visa-type key."""
    return modeling.fact_immigration(clean_arrivals(spark, root))


# --------------------------------------------------------------- the build


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Whole build into a fresh folder under the shared folder; rows per written table."""
    result = wh.build_warehouse(spark, inputs_under(root), new_work_dir(spark, "warehouse"))
    return result.report


def build_from_sources(spark: SparkSession, inputs: wh.Inputs) -> DataFrame:
    """Whole build from inputs of any mix of formats; control totals of the written tables."""
    out = new_work_dir(spark, "warehouse")
    wh.build_warehouse(spark, inputs, out)
    return wh.control_totals(wh.read_warehouse(spark, out))


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then check the five written tables against their contracts."""
    result = wh.build_warehouse(spark, inputs_under(root), new_work_dir(spark, "warehouse"))
    return result.quality


def publish_checked_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build, set rows without a required value aside, publish the rest if every check passes;
    kept and quarantined rows per table."""
    return publishing.publish_warehouse(spark, inputs_under(root), new_work_dir(spark, "publication")).report


def warehouse_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Build the dimensions and prove every surrogate key is unique and non-NULL."""
    raw_tables = {
        name: read_raw(spark, root, name)
        for name in ("arrivals", "city_temperatures", "city_demographics", "country_codes")
    }
    return wh.key_uniqueness(wh.plan_tables(raw_tables))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The sample star query over the five tables of a fresh build."""
    out = new_work_dir(spark, "warehouse")
    wh.build_warehouse(spark, inputs_under(root), out)
    return wh.star_query(spark, wh.read_warehouse(spark, out))


def export_reload_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the five tables of a fresh build as CSV and reload them with declared types;
    returns the reloaded country dimension."""
    out = new_work_dir(spark, "warehouse")
    wh.build_warehouse(spark, inputs_under(root), out)
    export = f"{out}/csv"
    written = wh.read_warehouse(spark, out)
    wh.export_csv(written, export)
    reloaded = wh.reload_csv(spark, export)
    wh.verify_reload(written, reloaded)
    return reloaded["dim_countries"]


def load_all_months(spark: SparkSession, root: str) -> tuple[str, list[tuple[int, int]]]:
    """Load every file month of the arrivals one by one into a fresh warehouse: newest
    first, then the oldest month again, so order and repeats are exercised.
    Returns the warehouse root and the months."""
    out = new_work_dir(spark, "warehouse")
    raw_tables = {
        name: read_raw(spark, root, name)
        for name in ("arrivals", "city_temperatures", "city_demographics", "country_codes")
    }
    months = [
        (r["y"], r["m"])
        for r in raw_tables["arrivals"]
        .where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .select(truncate_to("i94yr", "int").alias("y"), truncate_to("i94mon", "int").alias("m"))
        .where(F.col("y").isNotNull() & F.col("m").isNotNull())
        .distinct()
        .orderBy("y", "m")
        .collect()
    ]
    wh.ensure_demographics(spark, raw_tables, out)
    for y, m in list(reversed(months)) + months[:1]:
        wh.load_month(spark, raw_tables, y, m, out)
    return out, months


def refresh_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly refresh of every file month into a fresh warehouse; rows, visa types and
    dates per loaded month."""
    out, months = load_all_months(spark, root)
    return wh.month_summary(spark, out, months)


REFRESH_MONTH_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
f AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
             visatype, {sas_date_sql('arrdate')} AS arrdate FROM clean
      WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND NOT isnan(i94yr) AND NOT isnan(i94mon))
SELECT i94yr, i94mon, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT visatype) AS BIGINT) AS visa_types,
       CAST(count(DISTINCT arrdate) AS BIGINT) AS dates
FROM f GROUP BY 1, 2
"""


def _latest_of_month(spark: SparkSession, clean: DataFrame, in_month: Column, root: str) -> DataFrame:
    """The rows of one month that are the latest version of their record, stored under ``root``.

    From the other months, only records that the month has too are compared. Their ids are
    stored first, so that Spark knows how few they are when it plans the comparison.
    """
    rows, others = clean.where(in_month), clean.where(~in_month)
    sink_parquet(rows.select("cicid").join(others.select("cicid"), "cicid", "left_semi").distinct(), f"{root}/shared_ids")
    rivals = others.join(read_parquet(spark, f"{root}/shared_ids"), "cicid", "left_semi")
    latest = cleaning.latest_arrival_versions(rows.unionByName(rivals))
    sink_parquet(latest.where(in_month), f"{root}/latest_of_month")
    return read_parquet(spark, f"{root}/latest_of_month")


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Load every file month as a version of its own, then the first month again without outdated records.

    Each load is first broken off after its facts are written, which no reader notices.
    Returns rows, visa types and dates per version and month.
    """
    out = new_work_dir(spark, "history")
    raw_tables = {name: read_raw(spark, root, name) for name in wh.INPUTS}
    year, month = F.col("year"), F.col("month")
    clean = cleaning.clean_arrivals(raw_tables["arrivals"])
    clean = clean.withColumns({"year": truncate_to("i94yr", "int"), "month": truncate_to("i94mon", "int")})
    clean.write.partitionBy("year", "month").parquet(f"{out}/clean_arrivals")
    clean = spark.read.parquet(f"{out}/clean_arrivals")
    periods = clean.select(year, month).where("year IS NOT NULL AND month IS NOT NULL").distinct()
    loads = [(tuple(p), clean.where((year == p[0]) & (month == p[1]))) for p in periods.orderBy(year, month).collect()]
    if loads:
        period = loads[0][0]
        in_month = F.coalesce((year == period[0]) & (month == period[1]), F.lit(False))
        loads.append((period, _latest_of_month(spark, clean, in_month, out)))
    for period, rows in loads:
        history.write_facts(rows, out)
        history.load_month(spark, rows, raw_tables, out, period)
    return history.version_summary(spark, out)
