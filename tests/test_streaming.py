"""Streaming loader: de-duplication across batches and replay of a batch after a stop."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from starmart.plans import cleaning, modeling
from starmart.session import local_path, new_work_dir
from starmart.streaming.arrivals import (
    ArrivalBatchLoader,
    read_port_counts,
    read_streamed_fact,
    read_streamed_visa_types,
    start_arrivals_stream,
)
from tests.conftest import assert_same_bag, rows_of
from tests.rows import arrivals


def _batches(spark):
    first = arrivals(spark, {"cicid": 1.0, "i94mon": 1.0, "visatype": "B2"},
                     {"cicid": 2.0, "i94mon": 1.0, "visatype": None}, empty=1)
    # The second delivery re-sends record 1 exactly and brings a new version of 2.
    second = arrivals(spark, {"cicid": 1.0, "i94mon": 1.0, "visatype": "B2"},
                      {"cicid": 2.0, "i94mon": 1.0, "visatype": None, "airline": "ZZ"},
                      {"cicid": 3.0, "i94mon": 2.0, "visatype": "F1", "i94yr": None})
    return first, second


def test_replayed_batch_neither_loses_nor_repeats(spark):
    target = new_work_dir(spark, "test_stream")
    first, second = _batches(spark)
    loader = ArrivalBatchLoader(target)
    loader(first, 0)
    loader(second, 1)
    loader(second, 1)  # the same batch again, as after a stop before its commit
    fact = read_streamed_fact(spark, target)
    expected = modeling.fact_immigration(cleaning.clean_arrivals(first.unionByName(second)))
    assert_same_bag(rows_of(fact), rows_of(expected))
    visa = read_streamed_visa_types(spark, target)
    assert sorted((r["visa_type"] or "") for r in visa.collect()) == ["", "B2", "F1"]
    assert visa.select("visa_type_key").distinct().count() == 3


def test_port_counts_mode_sums_batches(spark):
    target = new_work_dir(spark, "test_stream_counts")
    first, second = _batches(spark)
    loader = ArrivalBatchLoader(target, mode="port_counts")
    loader(first, 0)
    loader(second, 1)
    loader(second, 1)
    got = {(r["i94port"], r["arrival_date"]): r["arrivals"] for r in read_port_counts(spark, target).collect()}
    assert got == {("NYC", dt.date(2016, 4, 1)): 4}


def test_file_stream_restart_picks_up_new_files(spark):
    work = new_work_dir(spark, "test_stream_files")
    first, second = _batches(spark)
    first.coalesce(1).write.parquet(f"{work}/in/a")
    q = start_arrivals_stream(spark, f"{work}/in/*", f"{work}/out", f"{work}/cp")
    q.awaitTermination()
    second.coalesce(1).write.parquet(f"{work}/in/b")
    q = start_arrivals_stream(spark, f"{work}/in/*", f"{work}/out", f"{work}/cp")
    q.awaitTermination()
    fact = read_streamed_fact(spark, f"{work}/out")
    assert fact.count() == 4
    assert fact.where(F.col("i94yr").isNull()).count() == 1


def test_a_batch_is_stored_once_and_may_bring_nothing(spark):
    target = new_work_dir(spark, "test_stream_once")
    first, second = _batches(spark)
    copies = Path(local_path(spark.sparkContext.getCheckpointDir()))
    before = set(copies.glob("rdd-*"))
    loader = ArrivalBatchLoader(target)
    loader(arrivals(spark, empty=2), 0)
    for number, batch in enumerate((first, second, first), 1):
        loader(batch, number)
    assert set(copies.glob("rdd-*")) == before
    assert read_streamed_fact(spark, target).count() == 4
