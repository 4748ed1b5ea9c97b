"""SAS data files: every delivered layout against another reader, page ranges, and damaged files."""

from __future__ import annotations

import io
import math
import os

import pandas as pd
import pytest
from pyspark.sql import types as T

from starmart.jobs.io import accept_sas_deliveries
from starmart.plans import deliveries
from starmart.schemas import ARRIVALS
from starmart.session import local_path, new_work_dir
from starmart.sources import sas
from tests.conftest import assert_same_bag, rows_of


@pytest.fixture(scope="module")
def files(spark, sf_small):
    """File id -> bytes of every delivered file that another reader can read to its end."""
    rows = spark.read.parquet(f"{sf_small}/arrival_files.parquet").collect()
    return {row.file_id: bytes(row.content) for row in rows if row.content and len(expected(row.content)) > 0}


def expected(content: bytes) -> list[tuple]:
    """Rows by pandas, as the declared columns; dates back to day numbers; empty if it cannot read the file."""
    encoding = "latin-1" if content[70] == 29 else "utf-8"
    try:
        table = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding=encoding)
    except Exception:
        return []
    table.columns = table.columns.str.lower()

    def value(x, number):
        if isinstance(x, pd.Timestamp):
            return float((x - pd.Timestamp("1960-01-01")).days)
        missing = x is None or x == "" or x is pd.NaT or (isinstance(x, float) and math.isnan(x))
        return None if missing else float(x) if number else x

    columns = [table[f.name] if f.name in table else [None] * len(table) for f in ARRIVALS.fields]
    numbers = [isinstance(f.dataType, T.DoubleType) for f in ARRIVALS.fields]
    return [tuple(value(x, n) for x, n in zip(row, numbers)) for row in zip(*columns)]


def written(spark, files) -> str:
    folder = local_path(new_work_dir(spark, "sas-test"))
    os.makedirs(folder)
    for file_id, content in files.items():
        with open(f"{folder}/{file_id} é.sas7bdat", "wb") as out:
            out.write(content)
    return folder


def test_every_layout_is_read_and_ranges_make_no_difference(spark, files, monkeypatch):
    rows = [row for content in files.values() for row in expected(content)]
    folder = written(spark, files)
    small = sas.scan_sas(spark, folder, ARRIVALS, bytes_per_task=20_000)
    assert small.rdd.getNumPartitions() > len(files)
    assert small.schema == ARRIVALS
    assert_same_bag(rows_of(small), rows)
    assert_same_bag(rows_of(sas.scan_sas(spark, f"{folder}/*.sas7bdat", ARRIVALS)), rows)
    one = next(iter(files))
    assert_same_bag(rows_of(sas.scan_sas(spark, f"{folder}/{one} é.sas7bdat", ARRIVALS)), expected(files[one]))
    monkeypatch.setattr(sas, "_opens", lambda path: False)  # as for a store that only Spark reads
    assert_same_bag(rows_of(sas.scan_sas(spark, folder, ARRIVALS)), rows)


def test_a_file_that_breaks_off_fails_the_scan(spark, files):
    content = max(files.values(), key=len)
    folder = written(spark, {1: content[:-16384]})
    with pytest.raises(Exception, match="ends before its last record"):
        sas.scan_sas(spark, folder, ARRIVALS).collect()


def test_damaged_files_are_set_aside_and_change_nothing_else(spark, files):
    content = max(files.values(), key=len)
    damaged = {101: None, 102: b"", 103: b"not a SAS file" * 99, 104: content[:-16384], 105: content[:2000]}
    rows = spark.createDataFrame(list({**files, **damaged}.items()), "file_id bigint, content binary")
    records, verdicts = deliveries.stage_deliveries(rows, new_work_dir(spark, "deliveries"))
    reasons = dict(verdicts.collect())
    assert {i for i, reason in reasons.items() if reason} == set(damaged) and set(reasons) == {*files, *damaged}
    assert_same_bag(rows_of(records.drop("file_id")), [row for c in files.values() for row in expected(c)])
    report = deliveries.delivery_report(records, verdicts)
    assert report.count() == 28 * len(files) + len(damaged)
    for row in report.where("accepted").collect():
        column = [r[ARRIVALS.names.index(row.column_name)] for r in expected(files[row.file_id])]
        present = [len(x) if isinstance(x, str) else x for x in column if x is not None]
        assert (row.records, row.missing) == (len(column), len(column) - len(present))
        assert row.control_total == (pytest.approx(sum(present)) if present else None)


def test_deliveries_without_files(spark):
    none = spark.createDataFrame([], "file_id bigint, content binary")
    assert deliveries.delivery_report(*deliveries.stage_deliveries(none, new_work_dir(spark, "deliveries"))).isEmpty()


def test_delivery_job_reports_each_file(spark, odd_dir):
    report = accept_sas_deliveries(spark, odd_dir)
    ids = {row.file_id for row in spark.read.parquet(f"{odd_dir}/arrival_files.parquet").select("file_id").collect()}
    assert {row.file_id for row in report.collect()} == ids
