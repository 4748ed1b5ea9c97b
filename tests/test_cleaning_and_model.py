"""Cleaning recipes and dimension builders on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.columns import rename_columns
from starmart.operators.joins import decode_codes
from starmart.operators.profiling import CleaningAudit, missing_profile, sparse_column_report
from starmart.operators.quality import check_nulls, quality_report
from starmart.plans import analytics, cleaning, modeling
from starmart.plans.warehouse import plan_tables, star_query
from tests.rows import arrivals, codebook, country_codes, demographics, temperatures


def test_clean_arrivals_drops_sparse_empty_and_repeats(spark):
    raw = arrivals(
        spark,
        {"cicid": 1.0, "occup": "X"},
        {"cicid": 1.0, "occup": "Y"},  # differs only in a dropped column
        {"cicid": 2.0, "airline": "AA"},
        {"cicid": 2.0, "airline": "ZZ"},  # another version of the same id
        {**{k: None for k in ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate",
                               "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count",
                               "dtadfile", "visapost", "entdepa", "entdepd", "entdepu", "matflag",
                               "biryear", "dtaddto", "gender", "insnum", "airline", "admnum",
                               "fltno", "visatype")}, "occup": "only"},
        {"cicid": float("nan"), "depdate": float("nan")},
        {"cicid": float("nan"), "depdate": float("nan")},
        empty=2,
    )
    clean = cleaning.clean_arrivals(raw)
    assert clean.count() == 4
    assert "occup" not in clean.columns and len(clean.columns) == 25
    assert sorted(r["airline"] for r in clean.where(F.col("cicid") == 2.0).collect()) == ["AA", "ZZ"]
    assert cleaning.clean_arrivals(clean).count() == 4


def test_clean_arrivals_by_id_keeps_first_version(spark):
    raw = arrivals(spark, {"cicid": 2.0, "airline": "ZZ"}, {"cicid": 2.0, "airline": "AA"},
                   {"cicid": None}, {"cicid": 3.0, "i94yr": None}, {"cicid": 3.0, "i94yr": float("nan")},
                   {"cicid": 3.0, "i94yr": 2015.0})
    got = {r["cicid"]: r for r in cleaning.clean_arrivals_by_id(raw).collect()}
    assert set(got) == {2.0, 3.0}
    assert got[2.0]["airline"] == "AA"
    assert got[3.0]["i94yr"] == 2015.0  # numbers before NaN before NULL


def test_clean_temperatures_prefers_real_reading(spark):
    d = dt.date(2000, 1, 1)
    raw = temperatures(spark, (d, None, 0.1, "Rome", "Italy"), (d, 20.0, 0.5, "Rome", "Italy"),
                       (d, 10.0, 0.9, "Rome", "Italy"), (d, 5.0, 0.1, "Rome", "ITALY"),
                       (d, float("nan"), 0.1, "Oslo", "Norway"))
    out = {(r["Country"]): r["AverageTemperature"] for r in cleaning.clean_temperatures(raw).collect()}
    assert out == {"Italy": 10.0, "ITALY": 5.0}


def test_clean_demographics_any_versus_all(spark):
    row = ("A", "S", 30.0, 1, 1, 2, 1, 1, 2.5, "SS", "R", 5)
    partial = ("B", "S", 30.0, None, 1, 2, 1, 1, 2.5, "SS", "R", 5)
    none = ("C", "S", 30.0, None, None, 2, None, None, None, "SS", "R", 5)
    nan = ("D", "S", 30.0, None, None, 2, None, None, float("nan"), "SS", "R", 5)
    raw = demographics(spark, row, partial, none, nan, ("A", "S", 30.0, 1, 1, 2, 1, 1, 2.5, "SS", "R", 9))
    any_ = {r["City"]: r["Count"] for r in cleaning.clean_demographics(raw, "any").collect()}
    all_ = {r["City"]: r["Count"] for r in cleaning.clean_demographics(raw, "all").collect()}
    assert any_ == {"A": 5}
    assert all_ == {"A": 5, "B": 5}


def test_cleaning_audit_counts(spark):
    d = dt.date(2000, 1, 1)
    raw = temperatures(spark, (d, None, 0.1, "X", "Y"), (d, 1.0, 0.1, "X", "Y"), (d, 2.0, 0.1, "X", "Y"),
                       (d, 3.0, 0.1, "Z", "Y"), (dt.date(2000, 2, 1), 3.0, 0.1, "Z", "Y"))
    audit = CleaningAudit()
    cleaning.clean_temperatures(raw, audit).write.format("noop").mode("overwrite").save()
    assert audit.rows() == [("temperatures_drop_missing", 5, 4, 1), ("temperatures_dedup", 4, 3, 1)]


def test_latest_versions_independent_of_batching(spark):
    clean = cleaning.clean_arrivals(arrivals(
        spark,
        {"cicid": 1.0, "dtadfile": "20160101", "airline": "AA"},
        {"cicid": 1.0, "dtadfile": "20160201", "airline": "BB"},
        {"cicid": 1.0, "dtadfile": None, "airline": "CC"},
        {"cicid": 2.0, "dtadfile": None, "airline": "ZZ"},
        {"cicid": 2.0, "dtadfile": None, "airline": "YY"},
    ))
    whole = {r["cicid"]: r["airline"] for r in cleaning.latest_arrival_versions(clean).collect()}
    assert whole == {1.0: "BB", 2.0: "YY"}
    first = cleaning.latest_arrival_versions(clean.where(F.col("airline").isin("BB", "ZZ")))
    merged = cleaning.upsert_arrival_versions(first, clean.where(~F.col("airline").isin("BB", "ZZ")))
    assert {r["cicid"]: r["airline"] for r in merged.collect()} == whole


def test_rename_unknown_column_raises(spark):
    with pytest.raises(ValueError):
        rename_columns(arrivals(spark, {}), {"ccid": "record_id"})


def test_dim_countries_one_row_per_code_and_normalized_names(spark):
    clean = cleaning.clean_arrivals(arrivals(
        spark, {"cicid": 1.0, "i94res": 117.0}, {"cicid": 2.0, "i94res": 117.0}, {"cicid": 3.0, "i94res": 117.0},
        {"cicid": 4.0, "i94res": 999.0}, {"cicid": 5.0, "i94res": None}))
    codes = country_codes(spark, (117, "ITALY"), (118, "ITALY"))
    d = dt.date(2000, 1, 1)
    temps = cleaning.clean_temperatures(temperatures(spark, (d, 10.0, 0.1, "Rome", "Italy"),
                                                     (d, 20.0, 0.1, "Milan", " ITALY")))
    norm = {r[0]: (r[1], r[2]) for r in modeling.dim_countries(clean, codes, temps).collect()}
    assert norm == {117.0: ("ITALY", 15.0), 999.0: (None, None), None: (None, None)}
    exact = {r[0]: r[2] for r in modeling.dim_countries(clean, codes, temps, exact=True).collect()}
    assert exact[117.0] is None


def test_fact_and_visa_dimension_keys_agree(spark):
    clean = cleaning.clean_arrivals(arrivals(
        spark, {"cicid": 1.0, "visatype": "B2", "arrdate": 20545.0, "depdate": 20545.0},
        {"cicid": 2.0, "visatype": None}, {"cicid": 3.0, "visatype": "B2 "}))
    fact = modeling.fact_immigration(clean)
    dim = modeling.dim_visatypes(clean)
    assert dim.count() == 3 and dim.where(F.col("visa_type_key").isNull()).count() == 0
    joined = fact.join(dim, "visa_type_key", "left")
    rows = {r["cicid"]: r for r in joined.collect()}
    assert rows[1.0]["visa_type"] == "B2" and rows[3.0]["visa_type"] == "B2 "
    assert rows[2.0]["visa_type_key"] is None
    assert rows[1.0]["arrdate"] == dt.date(2016, 4, 1) and rows[1.0]["depdate"] == 20545.0
    assert fact.schema["i94yr"].dataType.typeName() == "integer"


def test_missing_profile_by_type_and_empty_table(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2000, 1, 1), float("nan")), (None, None, 1.0), ("NaN", dt.date(2000, 1, 2), None)],
        "s string, d date, x double",
    )
    got = {r["cols"]: (r["values"], r["percent_of_missing"]) for r in missing_profile(df).collect()}
    assert got["s"] == (1, 100 / 3) and got["d"] == (1, 100 / 3) and got["x"] == (2, 200 / 3)
    empty = {r["cols"]: r["percent_of_missing"] for r in missing_profile(df.limit(0)).collect()}
    assert set(empty.values()) == {None}


def test_sparse_columns_threshold_is_inclusive(spark):
    rows = [(None if i < 90 else 1, None if i < 91 else 1) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b int")
    kept = {r["cols"]: r["kept"] for r in sparse_column_report(df, 0.9).collect()}
    assert kept == {"a": True, "b": False}


def test_decode_codes_listed_unlisted_and_null(spark):
    df = spark.createDataFrame([("1",), ("7",), (None,)], "c string")
    lk = spark.createDataFrame([("1", "Air")], "code string, label string")
    got = [r["lbl"] for r in decode_codes(df, F.col("c"), lk, "lbl", "Other").orderBy(F.col("c").asc_nulls_last()).collect()]
    assert got == ["Air", "Other", None]


def test_check_nulls_only_required_fail(spark):
    df = spark.createDataFrame([(None, None), (1.0, "x")], "cicid double, gender string")
    got = {r["column_name"]: (r["observed"], r["passed"]) for r in check_nulls(df, ["cicid"]).collect()}
    assert got == {"cicid": (1, False), "gender": (1, True)}


def test_quality_report_schema_cases(spark):
    contracts = {"t1": ["a", "b"], "t2": ["a", "b"], "t3": ["a", "b"]}
    tables = {
        "t1": spark.createDataFrame([(1, 2)], "b int, a int"),
        "t2": spark.createDataFrame([(1,)], "a int"),
        "t3": spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"),
        "t4": spark.createDataFrame([(1,)], "a int"),
    }
    rep = quality_report(spark, tables, contracts, {"t1": ["a"]})
    schema = {r["table_name"]: (r["observed"], r["passed"]) for r in rep.where("check_name = 'schema'").collect()}
    assert schema == {"t1": (0, True), "t2": (1, False), "t3": (1, False), "t4": (None, False)}


def test_star_query_fans_out_on_state_only(spark):
    raw = {
        "arrivals": arrivals(spark, {"cicid": 1.0, "i94addr": "SS"}, {"cicid": 2.0, "i94addr": None}),
        "city_temperatures": temperatures(spark, (dt.date(2000, 1, 1), 1.0, 0.1, "X", "Y")),
        "city_demographics": demographics(
            spark, *[(c, "S", 30.0, 1, 1, 2, 1, 1, 2.5, "SS", r, 5) for c in ("A", "B") for r in ("R1", "R2", "R3")]),
        "country_codes": country_codes(spark, (101, "ALBANIA")),
    }
    tables = plan_tables(raw)
    out = star_query(spark, tables)
    assert sorted(r["unique_record_id"] for r in out.collect()) == [1.0] * 6 + [2.0]
    counts = analytics.arrivals_by_origin(cleaning.clean_arrivals(raw["arrivals"]), raw["country_codes"])
    assert counts.collect()[0]["arrivals"] == 2


def test_decode_travel_mode_keeps_groups_apart(spark):
    clean = cleaning.clean_arrivals(arrivals(
        spark, {"cicid": 1.0, "i94mode": 1.0}, {"cicid": 2.0, "i94mode": 9.0}, {"cicid": 3.0, "i94mode": 5.0},
        {"cicid": 4.0, "i94mode": None}, {"cicid": 5.0, "i94mode": float("nan")}, {"cicid": 6.0, "i94mode": 1.5}))
    cb = codebook(spark, ("i94mode", "1", "Air"), ("i94mode", "9", "Not reported"))
    got = {r[0]: r[1] for r in analytics.decode_travel_mode(clean, cb).collect()}
    assert got == {"Air": 1, "Not reported": 1, "Other": 2, None: 2}
