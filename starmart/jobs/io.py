"""Ingest, staging and sink jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import clean_arrivals, clean_temperatures
from starmart.plans import deliveries, modeling
from starmart.plans.warehouse import CALENDAR_PARTITIONS
from starmart.schemas import (
    ARRIVALS,
    CITY_DEMOGRAPHICS,
    CITY_TEMPERATURES,
    COUNTRY_CODES,
    DEMOGRAPHICS_FILE_HEADERS,
    DIM_CALENDAR,
)
from starmart.session import new_work_dir, table_path
from starmart.sources.files import (
    read_parquet,
    scan_csv,
    scan_delimited,
    sink_parquet,
    sink_parquet_partitioned,
)
from starmart.sources.sas import scan_sas
from starmart.sources.tables import read_table
from pyspark.sql import types as T


def scan_arrivals_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw arrival record files (a file, folder or glob) with the 28 declared columns."""
    return read_table(spark, path, ARRIVALS, "parquet")


def scan_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The raw arrival records under ``root``."""
    return scan_arrivals_files(spark, table_path(root, "arrivals"))


def stage_arrivals_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw arrivals once as Parquet (replacing an earlier copy) and read the copy."""
    staged = f"{new_work_dir(spark, 'staging')}/arrivals"
    sink_parquet(scan_arrivals(spark, root), staged)
    return read_parquet(spark, staged, ARRIVALS)


def sink_parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned temperatures twice to one location, the second replacing the first,
    and read the location back."""
    path = f"{new_work_dir(spark, 'roundtrip')}/clean_temperatures"
    temps = clean_temperatures(spark, root)
    sink_parquet(temps, path)
    sink_parquet(temps, path)
    return read_parquet(spark, path, CITY_TEMPERATURES)


def sink_calendar_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Store the calendar in year/month/week folders; read back July 2016 through the layout."""
    path = f"{new_work_dir(spark, 'calendar')}/dim_calendar"
    sink_parquet_partitioned(modeling.dim_calendar(clean_arrivals(spark, root)), path, CALENDAR_PARTITIONS)
    return read_calendar_month(spark, path, 2016, 7)


def read_calendar_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Calendar rows of one month; the filter prunes to that month's folders."""
    cal = spark.read.parquet(path).where(
        (F.col("arrival_year") == year) & (F.col("arrival_month") == month)
    )
    data_cols = [f.name for f in DIM_CALENDAR.fields if f.name not in CALENDAR_PARTITIONS]
    types = {f.name: f.dataType for f in DIM_CALENDAR.fields}
    return cal.select(
        *[F.col(c).cast(types[c]) for c in data_cols],
        *[F.col(c).cast(types[c]) for c in CALENDAR_PARTITIONS],
    )


def scan_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """City temperatures from comma CSV with a header, declared types, no inference scan."""
    return scan_csv(spark, path, CITY_TEMPERATURES)


def scan_demographics_semicolon(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from semicolon text whose headers hold spaces and hyphens.

    The header is checked against the source's spelling ('Median Age',
    'Foreign-born', ...) and the columns take the table's own names.
    """
    file_schema = T.StructType(
        [T.StructField(h, f.dataType, True) for h, f in zip(DEMOGRAPHICS_FILE_HEADERS, CITY_DEMOGRAPHICS.fields)]
    )
    df = scan_delimited(spark, path, ";", schema=file_schema, enforceSchema="false")
    return df.toDF(*[f.name for f in CITY_DEMOGRAPHICS.fields])


def scan_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Country code lookup from comma CSV; quoted labels keep their commas."""
    return scan_csv(spark, path, COUNTRY_CODES)


def ingest_sas_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Arrival records from SAS data files (a file, folder or glob), the form in which they are delivered."""
    return scan_sas(spark, path, ARRIVALS)


def accept_sas_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Check the delivered SAS files, stage the records of the sound ones, and report totals per file and column."""
    files = spark.read.parquet(table_path(root, "arrival_files"))
    return deliveries.delivery_report(*deliveries.stage_deliveries(files, new_work_dir(spark, "deliveries")))
