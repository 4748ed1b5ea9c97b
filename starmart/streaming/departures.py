"""Pair departure notices with arrivals while both come in as streams.

Either notice of a traveller may come first, however late. Each micro-batch joins its
notices with those remembered from earlier batches, writes out the pairs that are now
complete, and remembers the rest. So what is remembered grows with the travellers in
the country, not with all who ever came.

Batch N reads what batch N-1 remembered and replaces what batch N-2 did, and its pairs
have a folder of their own. A batch that is repeated after a stop therefore replaces
its first attempt: nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.files import sink_parquet

ARRIVAL = "cicid double, arrival_date date, admitted_until date"
DEPARTURE = "cicid double, departure_date date"
PAIR = f"{ARRIVAL}, departure_date date"
DATES = ("arrival_date", "admitted_until", "departure_date")


def _remembered(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}/remembered/{batch_id % 2}"


def _pair_batch(notices: DataFrame, batch_id: int, target: str, checkpoint: str) -> None:
    """Write the pairs completed by ``notices``, then what is still to be remembered."""
    spark = notices.sparkSession
    if batch_id:
        notices = notices.unionByName(spark.read.schema(PAIR).parquet(_remembered(checkpoint, batch_id - 1)))
    travellers = notices.groupBy("cicid").agg(*[F.max(date).alias(date) for date in DATES]).persist()
    complete = F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
    sink_parquet(travellers.where(complete), f"{target}/batch_id={batch_id}")
    sink_parquet(travellers.where(~complete), _remembered(checkpoint, batch_id))
    travellers.unpersist()
    spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("append").parquet(f"{checkpoint}/batches")


def start_pairing(
    spark: SparkSession, arrivals: str, departures: str, target: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Pair the notices in the Parquet files under two folders into ``target``, until the files present now are read.

    Arrival notices have a date of arrival, departure notices one of departure; each
    traveller (``cicid``) has at most one of either. Start it again with the same
    ``checkpoint`` to take up new files or to go on after a stop.
    """
    read = lambda schema, path: spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    notices = read(ARRIVAL, arrivals).unionByName(read(DEPARTURE, departures), allowMissingColumns=True)
    return (
        notices.writeStream.foreachBatch(lambda batch, batch_id: _pair_batch(batch, batch_id, target, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def waiting(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Travellers of whom only one notice has come, as remembered by the last batch."""
    last = spark.read.parquet(f"{checkpoint}/batches").agg(F.max("batch_id")).first()[0]
    return spark.read.schema(PAIR).parquet(_remembered(checkpoint, last))


def traveller_status(spark: SparkSession, target: str, checkpoint: str, today: dt.date) -> DataFrame:
    """Every traveller heard of: departed, present, overdue since before ``today``, or departed without an arrival."""
    paired = spark.read.schema(PAIR).parquet(target).drop("batch_id").withColumn("status", F.lit("departed"))
    status = (
        F.when(F.col("arrival_date").isNull(), "no arrival")
        .when(F.col("admitted_until") < F.lit(today), "overdue")
        .otherwise("present")
    )
    return paired.unionByName(waiting(spark, checkpoint).withColumn("status", status))
