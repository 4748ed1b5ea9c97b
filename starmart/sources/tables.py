"""Read the raw inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import RAW_SCHEMAS
from starmart.session import table_path


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read one table (a file, folder or glob) in ``fmt``, with a declared schema when given."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw input ``name`` (arrivals, city_temperatures, ...) from ``<root>/<name>.parquet``.

    The declared schema is applied, so the scan needs no footer-driven
    inference and its column types are fixed.
    """
    return read_table(spark, table_path(root, name), RAW_SCHEMAS[name])
