"""Text and Parquet sources and sinks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Files whose quoted text spans lines are read whole, so exports keep them small.
CSV_ROWS_PER_FILE = 1_000_000


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read delimited text with a header. A declared ``schema`` avoids the inference scan.

    Quoted fields keep separators, doubled quotes and surrounding spaces; an empty
    unquoted field is NULL. By default the header names are not checked and
    the schema's columns are matched by position; pass
    ``enforceSchema="false"`` to require header names equal to the schema's.
    """
    settings = {
        "header": str(header).lower(),
        "sep": sep,
        "encoding": "UTF-8",
        "multiLine": "false",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
    }
    if schema is None:
        settings["inferSchema"] = "true"
    else:
        settings["enforceSchema"] = "true"
    settings.update(options)
    reader = spark.read.options(**settings)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_delimited(
    spark: SparkSession, path: str, sep: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """``scan_csv`` with another separator, e.g. ';' for the demographics file."""
    return scan_csv(spark, path, schema=schema, sep=sep, **options)


def sink_csv(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Write CSV with a header row, NULL as an empty field, replacing earlier output.

    Non-NULL empty strings are written quoted, so they stay distinct from NULL;
    leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the table at ``path``, one folder level per partition column.

    Rows are clustered by the partition columns first, so each task writes
    few folders instead of one file per partition value it happens to hold.
    """
    cols = list(partition_by)
    df.repartition(*cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


@contextmanager
def open_files_per_task(spark: SparkSession, files: int) -> Iterator[None]:
    """Tasks that write partitioned tables inside keep up to ``files`` files open, instead of sorting their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` the columns are read by name in that order."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


_ABSENT_MARKERS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``.

    Only a missing path (or a folder with no data files yet) counts as absent;
    any other failure to read is raised, so it is never mistaken for an empty table.
    """
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if any(marker in str(exc) for marker in _ABSENT_MARKERS):
            return False
        raise
