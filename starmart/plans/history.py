"""Keep every monthly load as a numbered version of the warehouse.

Layout under one output root::

    <table>/load=<load>/    what one load added to a table
    versions/               for each version, the loads that make up its tables

A load first writes folders of its own, then appends the rows of the next version in
one file. Until that file is there, readers see the version before, so a load that
stops leaves nothing but unused folders. A version names, for each month, the load
that brought it last; dimensions collect the new members of every load. One load runs
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import cleaning, modeling
from starmart.plans.warehouse import DIMENSIONS, TABLES, new_countries, new_members
from starmart.schemas import WAREHOUSE_SCHEMAS
from starmart.sources.files import sink_parquet, table_exists

FACT = "fact_immigration"
VERSIONS = "version int, table_name string, i94yr int, i94mon int, load string"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The loads of each table in each version; the year and month are those of facts."""
    path = f"{root}/versions"
    if table_exists(spark, path):
        return spark.read.schema(VERSIONS).parquet(path)
    return spark.createDataFrame([], VERSIONS)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the latest version, 0 before the first load."""
    return versions(spark, root).agg(F.max("version")).first()[0] or 0


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The five tables of a version, by default the latest; empty tables before the first load."""
    number = current_version(spark, root) if version is None else version
    loads: dict[str, list[str]] = {name: [] for name in TABLES}
    for row in versions(spark, root).where(F.col("version") == number).collect():
        loads[row.table_name].append(f"{root}/{row.table_name}/load={row.load}")
    return {
        name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*paths)
        if paths
        else spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        for name, paths in loads.items()
    }


def write_facts(month: DataFrame, root: str) -> str:
    """Store the facts of one month of cleaned arrivals; the load that will hold them, not yet part of any version."""
    load = uuid.uuid4().hex
    sink_parquet(modeling.fact_immigration(month), f"{root}/{FACT}/load={load}")
    return load


def complete_load(
    spark: SparkSession, month: DataFrame, raw: Mapping[str, DataFrame], root: str, load: str, period: tuple[int, int]
) -> int:
    """Add the new dimension members of ``month`` and make the next version, with this load's facts for ``period``."""
    before = current_version(spark, root)
    tables = read_version(spark, root, before)
    members = {
        "dim_visatypes": new_members(modeling.dim_visatypes(month), tables["dim_visatypes"], "visa_type"),
        "dim_calendar": new_members(modeling.dim_calendar(month), tables["dim_calendar"], "arrdate"),
        "dim_countries": new_countries(month, tables["dim_countries"], raw["country_codes"], raw["city_temperatures"]),
    }
    if not before:
        members["dim_demographics"] = modeling.dim_demographics(cleaning.clean_demographics(raw["city_demographics"]))
    for name, table in members.items():
        sink_parquet(table.coalesce(1), f"{root}/{name}/load={load}")
    year, number = period
    replaced = (F.col("table_name") == FACT) & (F.col("i94yr") == year) & (F.col("i94mon") == number)
    kept = versions(spark, root).where((F.col("version") == before) & ~F.coalesce(replaced, F.lit(False)))
    added = [(before + 1, FACT, year, number, load)]
    added += [(before + 1, name, None, None, load) for name in DIMENSIONS if name in members]
    rows = kept.withColumn("version", F.lit(before + 1)).unionByName(spark.createDataFrame(added, VERSIONS))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return before + 1


def load_month(
    spark: SparkSession, month: DataFrame, raw: Mapping[str, DataFrame], root: str, period: tuple[int, int]
) -> int:
    """Load one file month of cleaned arrivals, replacing what was loaded for it; the new version's number.

    The facts of other months are neither read nor written.
    """
    return complete_load(spark, month, raw, root, write_facts(month, root), period)


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per version and month: fact rows, distinct visa-type keys and distinct arrival dates.

    Versions share stored months, so each is read once.
    """
    months = versions(spark, root).where(F.col("table_name") == FACT)
    if months.isEmpty():
        return spark.createDataFrame([], "version int, i94yr int, i94mon int, fact_rows bigint, visa_types bigint, dates bigint")
    facts = spark.read.parquet(f"{root}/{FACT}")
    counted = facts.groupBy("load").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("visa_type_key").alias("visa_types"),
        F.count_distinct("arrdate").alias("dates"),
    )
    return months.join(counted, "load").select("version", "i94yr", "i94mon", "fact_rows", "visa_types", "dates")
