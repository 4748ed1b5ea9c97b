"""Column functions: SAS dates, calendar parts, keys, casts, names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    iso_week,
    normalize_name,
    parse_mmddyyyy,
    sas_date,
    stable_key,
    truncate_to,
    week_start,
)


def test_sas_date_edges(spark):
    values = [0.0, -0.5, 20545.9, float("nan"), 1e12, None, -715509.0, 2936549.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(sas_date("x")).collect()]
    assert got == [
        dt.date(1960, 1, 1), dt.date(1959, 12, 31), dt.date(2016, 4, 1),
        None, None, None, dt.date(1, 1, 1), dt.date(9999, 12, 31), None,
    ]


def test_calendar_parts_match_snapshot_dates(spark):
    df = spark.createDataFrame([(20545.0,), (20551.0,), (20573.0,)], "x double")
    d = sas_date("x")
    got = df.select(
        F.dayofmonth(d), iso_week(d), F.month(d), F.year(d), F.dayofweek(d)
    ).collect()
    assert [tuple(r) for r in got] == [(1, 13, 4, 2016, 6), (7, 14, 4, 2016, 5), (29, 17, 4, 2016, 6)]


def test_iso_week_and_week_start_across_year_end(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2018, 12, 31),), (dt.date(2016, 1, 4),)], "d date")
    got = df.select(iso_week(F.col("d")), F.year("d"), week_start(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [
        (53, 2016, dt.date(2015, 12, 28)),
        (1, 2018, dt.date(2018, 12, 31)),
        (1, 2016, dt.date(2016, 1, 4)),
    ]


def test_parse_mmddyyyy_rejects_malformed(spark):
    df = spark.createDataFrame([("07012016",), ("D/S",), ("13012016",), ("0701201",), (None,), ("02302016",)], "s string")
    got = [r[0] for r in df.select(parse_mmddyyyy("s")).collect()]
    assert got == [dt.date(2016, 7, 1), None, None, None, None, None]


def test_truncate_to_handles_nan_and_range(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (float("nan"),), (1e20,), (None,)], "x double")
    got = [r[0] for r in df.select(truncate_to("x", "int")).collect()]
    assert got == [2, -2, None, None, None]


def test_stable_key_is_partition_independent_and_null_distinct(spark):
    vals = [("PV",), ("pv",), ("PV ",), (None,), ("B2",)]
    one = spark.createDataFrame(vals, "v string").coalesce(1)
    seven = spark.createDataFrame(vals, "v string").repartition(7)
    k1 = {r[0]: r[1] for r in one.select("v", stable_key("v")).collect()}
    k7 = {r[0]: r[1] for r in seven.select("v", stable_key("v")).collect()}
    assert k1 == k7
    assert len(set(k1.values())) == len(vals)
    assert all(v is not None for v in k1.values())
    more = spark.createDataFrame(vals + [("F1",)], "v string")
    k8 = {r[0]: r[1] for r in more.select("v", stable_key("v")).collect()}
    assert all(k8[m] == k for m, k in k1.items())


def test_composite_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(stable_key("x", "y")).collect()]
    assert len(set(keys)) == 3


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20160401, 0]


def test_normalize_name_full_case_mapping(spark):
    df = spark.createDataFrame([(" Straße ",), ("Lafáma",)], "s string")
    assert [r[0] for r in df.select(normalize_name("s")).collect()] == ["STRASSE", "LAFÁMA"]
