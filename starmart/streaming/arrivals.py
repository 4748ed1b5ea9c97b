"""Streaming loads of arrival records.

Records arrive as files (one or more per monthly delivery) and are read
with the file stream source, a bounded number of files per micro-batch.
Each micro-batch is handled by ``foreachBatch``:

1. clean it (sparse columns, empty rows, repeats within the batch);
2. remove rows already loaded by an earlier batch. Exact repeats share
   their file month, so the anti-join reads only those months of the
   ``_seen`` store (partition pruning), never the whole history;
3. write the new rows under ``batch_id=N`` partitions: first the ``_seen``
   store, then, read back from there, new visa-type members and the fact
   (or the batch's partial counts).

Every write of batch N replaces the ``batch_id=N`` partitions it owns
(dynamic partition overwrite), and the anti-join only looks at batches
before N, so when a batch is replayed after a stop, its rerun produces the
same rows and replaces the first attempt: nothing is lost or repeated. The
checkpoint records which files each batch read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import sas_date
from starmart.plans import modeling
from starmart.plans.cleaning import clean_arrivals
from starmart.sources.files import table_exists
from starmart.schemas import (
    ARRIVALS,
    CLEAN_ARRIVALS,
    DIM_VISATYPES,
    FACT_IMMIGRATION,
    column_names,
)

CLEAN_COLUMNS = column_names(CLEAN_ARRIVALS)
FACT_COLUMNS = column_names(FACT_IMMIGRATION)
SEEN = T.StructType([*CLEAN_ARRIVALS.fields, T.StructField("file_month", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def file_month(df: DataFrame):
    """yyyymm of the delivering file, -1 when unknown: the partition of the ``_seen`` store."""
    yr, mon = F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    return F.coalesce(yr * 100 + mon, F.lit(-1))


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class ArrivalBatchLoader:
    """``foreachBatch`` handler that de-duplicates across batches and appends per batch."""

    def __init__(self, target: str, mode: str = "fact") -> None:
        if mode not in ("fact", "port_counts"):
            raise ValueError("mode must be 'fact' or 'port_counts'")
        self.target = target.rstrip("/")
        self.mode = mode

    @property
    def seen_path(self) -> str:
        return f"{self.target}/_seen"

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Cleaned rows of this batch that no earlier batch loaded."""
        spark = batch.sparkSession
        cleaned = clean_arrivals(batch).withColumn("file_month", file_month(batch))
        if not table_exists(spark, self.seen_path):
            return cleaned
        # The batch has the months of its cleaned rows, and needs no cleaning to list them.
        months = [r[0] for r in batch.select(file_month(batch)).distinct().collect()]
        seen = self._seen(spark).where(F.col("file_month").isin(months) & (F.col("batch_id") < batch_id))
        if seen.isEmpty():
            return cleaned
        cond = _null_safe_match(cleaned, seen, ["file_month", *CLEAN_COLUMNS])
        return cleaned.join(seen, cond, "left_anti")

    def _seen(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SEEN).parquet(self.seen_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.new_rows(batch, batch_id).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(fresh, self.seen_path, ["file_month", "batch_id"])
        # The stored rows feed the other writes, which read only the columns they need.
        fresh = self._seen(spark).where(F.col("batch_id") == batch_id)
        if self.mode == "fact":
            self._append_visa_types(spark, fresh)
            fact = modeling.fact_immigration(fresh).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(fact, f"{self.target}/fact_immigration", ["i94yr", "i94mon", "batch_id"])
        else:
            counts = (
                fresh.groupBy("i94port", sas_date("arrdate").alias("arrival_date"))
                .agg(F.count(F.lit(1)).alias("arrivals"))
                .withColumn("batch_id", F.lit(batch_id))
            )
            _overwrite_partitions(counts, f"{self.target}/port_counts", ["batch_id"])

    def _append_visa_types(self, spark: SparkSession, fresh: DataFrame) -> None:
        path = f"{self.target}/dim_visatypes"
        members = modeling.dim_visatypes(fresh)
        if table_exists(spark, path):
            existing = spark.read.parquet(path)
            members = members.join(
                existing, members["visa_type"].eqNullSafe(existing["visa_type"]), "left_anti"
            )
        members.coalesce(1).write.mode("append").parquet(path)


def start_arrivals_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    mode: str = "fact",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Stream arrival files under ``source`` (a folder or glob) into ``target``.

    Runs until the files present now are processed (``availableNow``), in
    batches of at most ``max_files_per_trigger`` files, oldest first. Start
    it again with the same ``checkpoint`` to pick up new files or resume
    after a stop.
    """
    stream = (
        spark.readStream.schema(ARRIVALS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    return (
        stream.writeStream.foreachBatch(ArrivalBatchLoader(target, mode))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_streamed_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact loaded by the stream, in contract column order and types."""
    fact = spark.read.parquet(f"{target.rstrip('/')}/fact_immigration")
    types = {f.name: f.dataType for f in FACT_IMMIGRATION.fields}
    return fact.select(*[F.col(c).cast(types[c]).alias(c) for c in FACT_COLUMNS])


def read_streamed_visa_types(spark: SparkSession, target: str) -> DataFrame:
    dim = spark.read.parquet(f"{target.rstrip('/')}/dim_visatypes")
    return dim.select(*[F.col(f.name).cast(f.dataType) for f in DIM_VISATYPES.fields])


def read_port_counts(spark: SparkSession, target: str) -> DataFrame:
    """Arrivals per (port, arrival date): the sum of every batch's partial counts."""
    parts = spark.read.parquet(f"{target.rstrip('/')}/port_counts")
    return parts.groupBy("i94port", "arrival_date").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )
