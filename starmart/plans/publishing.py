"""Publish a warehouse only when it passes every quality check.

Layout under one publication root::

    runs/<run>/<table>/               rows with every required value
    runs/<run>/quarantine/<table>/    rows that lack one, unchanged
    publications/                     one row per published run

Readers take the tables of the last published run. One appended row so switches
all five tables at once, and a run that fails or stops leaves them as they were.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.missing import missing_flags
from starmart.plans import cleaning
from starmart.plans import warehouse as wh
from starmart.schemas import CLEAN_ARRIVALS, WAREHOUSE_REQUIRED, WAREHOUSE_SCHEMAS
from starmart.sources.files import read_parquet, sink_parquet, table_exists

PUBLICATIONS = "number bigint, run string"


@dataclass
class Publication:
    """Folder of a run, whether its tables were published, its rows per table and its quality verdicts."""

    run: str
    published: bool
    report: DataFrame
    quality: DataFrame


def _incomplete(name: str, table: DataFrame) -> Column:
    """Whether a row lacks a required value of table ``name``."""
    return reduce(Column.__or__, missing_flags(table, list(WAREHOUSE_REQUIRED[name])).values())


def _publications(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/publications"
    if table_exists(spark, path):
        return spark.read.schema(PUBLICATIONS).parquet(path)
    return spark.createDataFrame([], PUBLICATIONS)


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The five tables published last under ``root``, or None before the first publication."""
    last = _publications(spark, root).orderBy(F.desc("number"), F.desc("run")).first()
    return wh.read_warehouse(spark, f"{root}/runs/{last.run}") if last else None


def publish_warehouse(spark: SparkSession, inputs: wh.Inputs, root: str) -> Publication:
    """Build the five tables, set incomplete rows aside, and publish the rest if all checks pass.

    Each run writes its own folder, so a rerun neither repeats quarantined rows
    nor touches published ones. Facts without a residence code are complete.
    """
    run = uuid.uuid4().hex
    out = f"{root}/runs/{run}"
    raw = {name: inputs.read(spark, name) for name in wh.INPUTS}
    sink_parquet(cleaning.clean_arrivals(raw["arrivals"]), f"{out}/clean_arrivals")
    tables = wh.plan_tables(raw, clean=read_parquet(spark, f"{out}/clean_arrivals", CLEAN_ARRIVALS))
    # The fact is a projection of the stored arrivals; dimensions cost more to derive than to store.
    for name in wh.DIMENSIONS:
        sink_parquet(tables[name], f"{out}/members/{name}")
        tables[name] = read_parquet(spark, f"{out}/members/{name}", WAREHOUSE_SCHEMAS[name])

    wh.write_tables({name: table.where(~_incomplete(name, table)) for name, table in tables.items()}, out)
    quarantined = []
    for name, table in tables.items():
        sink_parquet(table.where(_incomplete(name, table)), f"{out}/quarantine/{name}")
        rows = read_parquet(spark, f"{out}/quarantine/{name}").agg(F.count("*").alias("quarantined_rows"))
        quarantined.append(rows.select(F.lit(name).alias("table_name"), "quarantined_rows"))

    quality = wh.quality_of(spark, wh.written_as_is(spark, out)).cache()
    published = quality.where(~F.coalesce("passed", F.lit(False))).isEmpty()
    if published:
        last = _publications(spark, root).agg(F.max("number")).first()[0] or 0
        spark.createDataFrame([(last + 1, run)], PUBLICATIONS).write.mode("append").parquet(f"{root}/publications")
    kept = quality.where("check_name = 'not_empty'").select("table_name", F.col("observed").alias("kept_rows"))
    report = kept.join(reduce(DataFrame.unionByName, quarantined), "table_name")
    return Publication(out, published, report.withColumn("published", F.lit(published)), quality)
