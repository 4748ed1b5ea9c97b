"""Check delivered SAS files of arrival records and stage the sound ones.

One pass over the files writes, under one output root::

    part=records/    the records of accepted files, 28 arrivals columns and the file id
    part=files/      one row per file: its id and, if it was set aside, the reason
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.functions.missing import missing_flags
from starmart.schemas import ARRIVALS
from starmart.sources.sas import DamagedFile, read_layout, record_batches, require_complete

FILE = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("reason", T.StringType())])
STAGED = T.StructType([*FILE.fields, T.StructField("part", T.StringType()), *ARRIVALS.fields])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of STAGED for each file: its verdict, then its records if it is sound."""
    schema, arrivals = to_arrow_schema(STAGED), to_arrow_schema(ARRIVALS)

    def rows(file_id: int, reason: str | None, part: str, records: pa.RecordBatch) -> pa.RecordBatch:
        n = records.num_rows
        own = [pa.array([value] * n, kind) for value, kind in zip((file_id, reason, part), schema.types)]
        return pa.RecordBatch.from_arrays([*own, *records.columns], schema=schema)

    verdict = pa.RecordBatch.from_arrays([pa.nulls(1, kind) for kind in arrivals.types], schema=arrivals)
    for batch in batches:
        for file_id, content in zip(*batch.columns):
            file, layout, reason = pa.BufferReader(content.as_buffer() or b""), None, None
            try:
                layout = read_layout(file)
                require_complete(file, layout)
            except DamagedFile as error:
                reason = str(error)
            yield rows(file_id.as_py(), reason, "files", verdict)
            if reason is None:
                for records in record_batches(file, layout, arrivals):
                    yield rows(file_id.as_py(), None, "records", records)


def stage_deliveries(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Stage ``files(file_id, content)`` under ``root``; the staged records, and the files with reasons of rejection.

    A file is set aside if its content is NULL, is no SAS data file or ends before
    its last declared record. The others do not depend on it.
    """
    spark = files.sparkSession
    staged = files.select("file_id", "content").mapInArrow(_read_files, STAGED)
    staged.write.mode("overwrite").partitionBy("part").parquet(root)
    records = T.StructType([FILE["file_id"], *ARRIVALS.fields])
    return _part(spark, root, "records", records), _part(spark, root, "files", FILE)


def _part(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, STAGED["part"]])).parquet(root)
    return rows.where(F.col("part") == part).drop("part")


def delivery_report(records: DataFrame, files: DataFrame) -> DataFrame:
    """Rows, missing values and a control total per accepted file and arrivals column; one row per rejected file.

    The total is the sum of a number column and the number of characters of a text
    column, NULL if every value is missing.
    """
    flags = missing_flags(records, ARRIVALS.names)
    totals = [
        F.struct(
            F.count_if(flags[f.name]).alias("missing"),
            F.sum(F.length(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)).cast("double").alias("control_total"),
        ).alias(f.name)
        for f in ARRIVALS.fields
    ]
    counted = records.groupBy("file_id").agg(F.count("*").alias("records"), *totals)
    columns = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(F.col(f"{name}.missing"), F.lit(0)).alias("missing"),
                F.col(f"{name}.control_total").alias("control_total"),
            )
            for name in ARRIVALS.names
        ]
    )
    accepted = files.where("reason IS NULL").join(counted, "file_id", "left")
    report = accepted.select("file_id", F.coalesce("records", F.lit(0)).alias("records"), F.inline(columns)).select(
        "file_id", "column_name", F.lit(True).alias("accepted"), "records", "missing", "control_total"
    )
    rejected = files.where("reason IS NOT NULL").select("file_id", F.lit(False).alias("accepted"))
    return report.unionByName(rejected, allowMissingColumns=True)
