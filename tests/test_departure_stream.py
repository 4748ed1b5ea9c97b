"""Streamed pairs of notices, with late ones, a stop and a restart."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.streaming import departures as stream
from tests.rows import day

TODAY = day(2017, 6, 30)


def expected_status(arrival, departure):
    if arrival and departure:
        return "departed"
    if departure:
        return "no arrival"
    return "overdue" if arrival[1] and arrival[1] < TODAY else "present"


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart_give_the_batch_answer(spark, seed):
    rng = random.Random(seed)
    arrivals = {float(i): (day(2016, 1 + i % 12, 3), rng.choice([None, day(2016, 12, 1), day(2017, 6, 30)])) for i in range(0, 60)}
    departures = {float(i): day(2017, 1, 1 + i % 28) for i in range(40, 90)}
    root = new_work_dir(spark, "pairing-test")

    def deliver(part):
        for name, schema, rows in (
            ("arrivals", stream.ARRIVAL, [(i, *dates) for i, dates in arrivals.items()]),
            ("departures", stream.DEPARTURE, list(departures.items())),
        ):
            mine = [row for row in rows if zlib.crc32(f"{row[0]} {name} {seed}".encode()) % 2 == part]
            spark.createDataFrame(mine, schema).repartition(2).write.mode("append").parquet(f"{root}/{name}")
        query = stream.start_pairing(spark, f"{root}/arrivals", f"{root}/departures", f"{root}/pairs", f"{root}/checkpoint", 1)
        query.awaitTermination()

    deliver(0)
    deliver(1)
    got = {row.cicid: tuple(row)[1:] for row in stream.traveller_status(spark, f"{root}/pairs", f"{root}/checkpoint", TODAY).collect()}
    assert got == {
        i: (*arrivals.get(i, (None, None)), departures.get(i), expected_status(arrivals.get(i), departures.get(i)))
        for i in {*arrivals, *departures}
    }
    # Whoever has both notices is no longer remembered.
    assert {row.cicid for row in stream.waiting(spark, f"{root}/checkpoint").collect()} == {*arrivals} ^ {*departures}


def test_a_repeated_batch_replaces_its_first_attempt(spark):
    root = new_work_dir(spark, "pairing-test")
    came, until, left = day(2016, 1, 3), day(2016, 7, 1), day(2016, 2, 1)
    first = spark.createDataFrame([(1.0, came, until, None), (2.0, None, None, left)], stream.PAIR)
    second = spark.createDataFrame([(1.0, None, None, left), (3.0, came, None, None)], stream.PAIR)
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        stream._pair_batch(batch, batch_id, f"{root}/pairs", f"{root}/checkpoint")
    got = stream.traveller_status(spark, f"{root}/pairs", f"{root}/checkpoint", TODAY)
    assert sorted(map(tuple, got.collect())) == [
        (1.0, came, until, left, "departed"),
        (2.0, None, None, left, "no arrival"),
        (3.0, came, None, None, "present"),
    ]


def test_notices_are_paired_without_a_call_for_each_traveller(spark):
    # A hundred thousand travellers, each with both notices in one batch.
    root = new_work_dir(spark, "pairing-test")
    ids = spark.range(100_000).select(F.col("id").cast("double").alias("cicid"), F.lit(day(2016, 1, 3)).alias("day"))
    ids.select("cicid", F.col("day").alias("arrival_date"), F.col("day").alias("admitted_until")).write.parquet(f"{root}/arrivals")
    ids.select("cicid", F.col("day").alias("departure_date")).write.parquet(f"{root}/departures")
    query = stream.start_pairing(spark, f"{root}/arrivals", f"{root}/departures", f"{root}/pairs", f"{root}/checkpoint")
    assert query.awaitTermination(60)
    assert spark.read.parquet(f"{root}/pairs").count() == 100_000 and stream.waiting(spark, f"{root}/checkpoint").isEmpty()
