"""Whole build, monthly refresh, CSV export and reload, and text readers."""

from __future__ import annotations

import glob
import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.jobs import io, preparation, warehouse
from starmart.jobs.common import clean_arrivals, clean_demographics, clean_temperatures
from starmart.operators.quality import QUALITY_REPORT, QualityCheckFailed, require_passed
from starmart.plans import cleaning, modeling
from starmart.plans import warehouse as wh
from starmart.schemas import DEMOGRAPHICS_FILE_HEADERS, WAREHOUSE_SCHEMAS
from starmart.session import local_path, new_work_dir
from starmart.sources.files import read_parquet, sink_csv
from starmart.sources.tables import read_raw
from tests.conftest import assert_same_bag, rows_of
from tests.rows import arrivals, country_codes, day, demographics, temperatures


@pytest.fixture(scope="module")
def built(spark, sf_tiny):
    out = new_work_dir(spark, "test_build")
    result = wh.build_warehouse(spark, warehouse.inputs_under(sf_tiny), out)
    return out, result


def test_build_writes_five_tables_with_consistent_keys(spark, sf_tiny, built):
    out, result = built
    counts = {r["table_name"]: r["row_count"] for r in result.report.collect()}
    tables = wh.read_warehouse(spark, out)
    clean = clean_arrivals(spark, sf_tiny)
    assert counts["fact_immigration"] == clean.count()
    assert counts["dim_visatypes"] == clean.select("visatype").distinct().count()
    assert counts["dim_countries"] == clean.select("i94res").distinct().count()
    assert counts["dim_demographics"] == clean_demographics(spark, sf_tiny).count()
    fact, visa = tables["fact_immigration"], tables["dim_visatypes"]
    orphans = fact.where(F.col("visa_type_key").isNotNull()).join(visa, "visa_type_key", "left_anti")
    assert orphans.count() == 0
    for name, key in (("dim_visatypes", "visa_type_key"), ("dim_calendar", "id"), ("dim_demographics", "id")):
        assert tables[name].select(key).distinct().count() == tables[name].count()
    failed = [(r["table_name"], r["check_name"], r["column_name"], r["observed"])
              for r in result.quality.where(~F.col("passed")).collect()]
    # Only required columns can fail: record ids missing in the fact, and the
    # NULL residence-code member of the country dimension.
    expected = []
    missing_ids = clean.where(F.col("cicid").isNull() | F.isnan("cicid")).count()
    if missing_ids:
        expected.append(("fact_immigration", "nulls", "cicid", missing_ids))
    null_codes = tables["dim_countries"].where(F.col("country_code").isNull() | F.isnan("country_code")).count()
    if null_codes:
        expected.append(("dim_countries", "nulls", "country_code", null_codes))
    assert sorted(failed) == sorted(expected)
    steps = {r["step"]: r for r in result.audit.collect()}
    assert steps["arrivals_dedup"]["rows_out"] == counts["fact_immigration"]
    assert steps["arrivals_drop_empty"]["rows_out"] == steps["arrivals_dedup"]["rows_in"]


def test_build_layout_and_rerun(spark, sf_tiny, built):
    out, result = built
    base = local_path(out)
    assert glob.glob(f"{base}/dim_calendar/arrival_year=*/arrival_month=*/arrival_week=*")
    assert glob.glob(f"{base}/fact_immigration/i94yr=*/i94mon=*")
    before = rows_of(wh.read_warehouse(spark, out)["fact_immigration"])
    wh.build_warehouse(spark, warehouse.inputs_under(sf_tiny), out)
    assert_same_bag(rows_of(wh.read_warehouse(spark, out)["fact_immigration"]), before)


def test_gate_raises_before_writing(spark, sf_tiny):
    from starmart.operators.quality import QualityCheckFailed

    out = new_work_dir(spark, "test_gate")
    required = dict(wh.WAREHOUSE_REQUIRED)
    try:
        wh.WAREHOUSE_REQUIRED["fact_immigration"] = ("cicid", "visa_type_key")
        with pytest.raises(QualityCheckFailed):
            wh.build_warehouse(spark, warehouse.inputs_under(sf_tiny), out, gate=True)
    finally:
        wh.WAREHOUSE_REQUIRED.clear()
        wh.WAREHOUSE_REQUIRED.update(required)
    assert not os.path.exists(local_path(out))


def test_refresh_equals_fact_per_month(spark, sf_tiny):
    out, months = warehouse.load_all_months(spark, sf_tiny)
    summary = wh.month_summary(spark, out, months)
    tables = wh.read_warehouse(spark, out)
    # Dimensions hold each member once, with the same members as a full build
    # restricted to rows that have a file month.
    monthly = read_raw(spark, sf_tiny, "arrivals").where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
    members = cleaning.clean_arrivals(monthly)
    assert_same_bag(rows_of(tables["dim_visatypes"]), rows_of(modeling.dim_visatypes(members)))
    assert_same_bag(rows_of(tables["dim_calendar"]), rows_of(modeling.dim_calendar(members)))
    temps = clean_temperatures(spark, sf_tiny)
    assert_same_bag(rows_of(tables["dim_countries"]),
                    rows_of(modeling.dim_countries(members, read_raw(spark, sf_tiny, "country_codes"), temps)))
    fact = modeling.fact_immigration(clean_arrivals(spark, sf_tiny))
    expected = (
        fact.where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .groupBy("i94yr", "i94mon")
        .agg(F.count(F.lit(1)), F.count_distinct("visa_type_key"), F.count_distinct("arrdate"))
    )
    assert_same_bag(rows_of(summary), rows_of(expected))


def test_export_reload_keeps_country_dimension(spark, sf_tiny):
    reloaded = warehouse.export_reload_csv(spark, sf_tiny)
    assert_same_bag(rows_of(reloaded), rows_of(warehouse.dim_countries(spark, sf_tiny)))


def test_star_join_count_matches_fan_out(spark, sf_tiny):
    out = warehouse.star_join(spark, sf_tiny)
    fact = modeling.fact_immigration(clean_arrivals(spark, sf_tiny))
    demo = warehouse.dim_demographics(spark, sf_tiny).groupBy("state_code").agg(F.count(F.lit(1)).alias("rows"))
    expected = fact.join(demo, "state_code", "left").select(F.coalesce("rows", F.lit(1)).alias("n")).agg(F.sum("n"))
    assert out.count() == expected.collect()[0][0]


def test_sink_calendar_month_and_roundtrip(spark, sf_small):
    month = io.sink_calendar_partitioned(spark, sf_small)
    assert month.columns[-3:] == ["arrival_year", "arrival_month", "arrival_week"]
    cal = warehouse.dim_calendar(spark, sf_small).where("arrival_year = 2016 AND arrival_month = 7")
    assert_same_bag(rows_of(month.select(*cal.columns)), rows_of(cal))
    rt = io.sink_parquet_roundtrip(spark, sf_small)
    assert_same_bag(rows_of(rt), rows_of(clean_temperatures(spark, sf_small)))


def test_stage_and_scan_keep_every_row(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "arrivals")
    assert_same_bag(rows_of(io.stage_arrivals_parquet(spark, odd_dir)), rows_of(raw))
    assert_same_bag(rows_of(io.scan_arrivals(spark, odd_dir)), rows_of(raw))


def test_text_readers_round_trip(spark, odd_dir):
    work = new_work_dir(spark, "test_text")
    temps = read_raw(spark, odd_dir, "city_temperatures")
    sink_csv(temps, f"{work}/t")
    assert_same_bag(rows_of(io.scan_temperatures_csv(spark, f"{work}/t")), rows_of(temps))
    demo = read_raw(spark, odd_dir, "city_demographics")
    sink_csv(demo.toDF(*DEMOGRAPHICS_FILE_HEADERS), f"{work}/d", sep=";")
    assert_same_bag(rows_of(io.scan_demographics_semicolon(spark, f"{work}/d")), rows_of(demo))
    codes = read_raw(spark, odd_dir, "country_codes")
    sink_csv(codes, f"{work}/c")
    assert_same_bag(rows_of(io.scan_country_codes_csv(spark, f"{work}/c")), rows_of(codes))


def test_semicolon_reader_rejects_wrong_headers(spark, odd_dir):
    work = new_work_dir(spark, "test_text_bad")
    sink_csv(read_raw(spark, odd_dir, "city_demographics"), f"{work}/d", sep=";")
    with pytest.raises(Exception):
        io.scan_demographics_semicolon(spark, f"{work}/d").collect()


def test_key_uniqueness_passes_on_given_tables(spark, sf_small):
    got = {r["table_name"]: r for r in warehouse.warehouse_key_uniqueness(spark, sf_small).collect()}
    assert set(got) == {"dim_visatypes", "dim_calendar", "dim_demographics"}
    assert all(r["passed"] and r["rows"] > 0 for r in got.values())


def test_key_uniqueness_detects_duplicate_keys(spark):
    dim = spark.createDataFrame([("a", 1), ("b", 1)], "visa_type string, visa_type_key bigint")
    ok = spark.createDataFrame([(1,)], "id bigint")
    got = {r["table_name"]: r["passed"] for r in wh.key_uniqueness(
        {"dim_visatypes": dim, "dim_calendar": ok, "dim_demographics": ok}).collect()}
    assert got == {"dim_visatypes": False, "dim_calendar": True, "dim_demographics": True}


def small_inputs(spark, root, **formats):
    """Made-up inputs of a tiny build, each written in its own format."""
    rows = [{"cicid": float(i), "admnum": float(i), "i94mon": 4.0 + i % 2, "i94res": 101.0} for i in range(40)]
    tables = {
        "arrivals": arrivals(spark, *rows),
        "city_temperatures": temperatures(spark, (day(2000, 1, 1), 8.5, 0.1, 'The "Old" City, North', " albania ")),
        "city_demographics": demographics(spark, ("A; B", "New York", 30.0, 1, 2, 3, 4, 5, 2.5, "NY", 'say "hi"', 7)),
        "country_codes": country_codes(spark, (101, "ALBANIA"), (102, 'X, "Y"')),
    }
    sources = {}
    for name, df in tables.items():
        sep = formats.get(name)
        path = f"{root}/{name}"
        sink_csv(df, path, sep=sep) if sep else df.write.parquet(path)
        sources[name] = wh.Source(path, "csv", {"sep": sep}) if sep else path
    return wh.Inputs(**sources), tables


def test_build_from_mixed_text_and_parquet(spark):
    root = new_work_dir(spark, "test_mixed")
    mixed, _ = small_inputs(spark, f"{root}/a", city_temperatures=",", city_demographics=";", country_codes=",")
    plain, _ = small_inputs(spark, f"{root}/b")
    totals = []
    for inputs, out in ((mixed, f"{root}/m"), (plain, f"{root}/p")):
        built = wh.build_warehouse(spark, inputs, out)
        assert all(r["passed"] for r in built.keys.collect())
        totals.append(rows_of(wh.control_totals(wh.read_warehouse(spark, out))))
    assert_same_bag(*totals)
    race = [r for r in totals[0] if r[:2] == ("dim_demographics", "race")]
    assert race == [("dim_demographics", "race", 1, 0, 8.0)]


def test_schema_check_sees_added_and_removed_columns(spark):
    root = new_work_dir(spark, "test_schema")
    inputs, _ = small_inputs(spark, f"{root}/in")
    wh.build_warehouse(spark, inputs, f"{root}/out")
    written = wh.written_as_is(spark, f"{root}/out")
    written["dim_visatypes"].withColumn("extra", F.lit(1)).write.parquet(f"{root}/more/dim_visatypes")
    written["dim_countries"].drop("country_name").write.parquet(f"{root}/more/dim_countries")
    changed = {name: spark.read.parquet(f"{root}/more/{name}") for name in ("dim_visatypes", "dim_countries")}
    report = wh.quality_of(spark, {**written, **changed}).where("check_name = 'schema'").collect()
    assert {r["table_name"] for r in report if not r["passed"]} == {"dim_visatypes", "dim_countries"}


def test_month_reload_replaces_also_by_nothing_and_runs_in_parallel(spark):
    root = new_work_dir(spark, "test_reload")
    _, tables = small_inputs(spark, f"{root}/in")
    for month in (4, 5):
        wh.load_month(spark, tables, 2016, month, f"{root}/out")
    count = lambda: {(r["i94yr"], r["i94mon"]): r["fact_rows"] for r in wh.month_summary(spark, f"{root}/out", [(2016, 4), (2016, 5)]).collect()}
    assert count() == {(2016, 4): 20, (2016, 5): 20}
    gone = {**tables, "arrivals": tables["arrivals"].where("i94mon = 4")}
    wh.load_month(spark, gone, 2016, 5, f"{root}/out")
    assert count() == {(2016, 4): 20}
    # With small partitions asked for, one month is written by several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.load_month(spark, tables, 2016, 4, f"{root}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    fact = spark.read.parquet(f"{root}/out/fact_immigration").where("i94mon = 4")
    assert fact.select(F.input_file_name()).distinct().count() > 1


def test_hand_written_csv_with_doubled_quotes(spark, tmp_path):
    comma, semicolon = tmp_path / "codes.csv", tmp_path / "demo.csv"
    comma.write_text('code,Name\n1,"say ""hi"" now"\n2,"a ""b"", c"\n')
    assert rows_of(io.scan_country_codes_csv(spark, str(comma))) == [(1, 'say "hi" now'), (2, 'a "b", c')]
    semicolon.write_text(";".join(DEMOGRAPHICS_FILE_HEADERS) + '\n"A ""x""; B";S;1.5;1;2;3;4;5;2.5;NY;R;7\n')
    assert rows_of(io.scan_demographics_semicolon(spark, str(semicolon)))[0][0] == 'A "x"; B'


def test_verify_reload_parses_every_field(spark):
    root = new_work_dir(spark, "test_verify")
    spark.createDataFrame([("x", "not a number")], "country_code string, country_name string").selectExpr(
        "country_code", "country_name", "cast(null as double) average_temperature").write.option("header", True).csv(f"{root}/dim_countries")
    written = {"dim_countries": spark.createDataFrame([(1.0, "n", None)], wh.WAREHOUSE_SCHEMAS["dim_countries"])}
    with pytest.raises(Exception):
        wh.verify_reload(written, wh.reload_csv(spark, root, ["dim_countries"]))


def test_every_failed_check_is_reported(spark):
    report = spark.createDataFrame([("t", "nulls", f"c{i}", 1, False) for i in range(70)], QUALITY_REPORT)
    with pytest.raises(QualityCheckFailed) as error:
        require_passed(report)
    assert str(error.value).count("t.nulls") == 70


def test_trimmed_arrivals_lose_their_sparse_columns(spark, sf_tiny):
    report, trimmed = preparation.trim_arrivals(spark, sf_tiny)
    kept = {r["cols"] for r in report.collect() if r["kept"]}
    assert set(trimmed.columns) == kept and "occup" not in kept
    assert_same_bag(rows_of(preparation.drop_sparse_columns(spark, sf_tiny)), rows_of(report))


def fact_rows(spark, ids, month=4):
    """Facts of one state and month with the given record ids, all else NULL."""
    schema = WAREHOUSE_SCHEMAS["fact_immigration"]
    given = {"cicid": F.col("id").cast("double"), "i94yr": F.lit(2016), "i94mon": F.lit(month), "state_code": F.lit("NY")}
    return spark.range(*ids).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def test_facts_are_written_by_month_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(wh, "FACT_OPEN_FILES", 3)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    root = new_work_dir(spark, "test_facts")
    empty = {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    # More months than a task keeps files open for.
    months = F.when(F.col("cicid") == 0, None).otherwise(1 + F.col("cicid").cast("int") % 6)
    facts = fact_rows(spark, (0, 600, 1, 2)).withColumn("i94mon", months)
    wh.write_tables({**empty, "fact_immigration": facts}, root)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    written = read_parquet(spark, f"{root}/fact_immigration", WAREHOUSE_SCHEMAS["fact_immigration"])
    assert_same_bag(rows_of(written), rows_of(facts))
    # Both tasks wrote their own part of the month; gathered by a shuffle, so few rows would be one file.
    assert written.where("i94mon = 2").select(F.input_file_name()).distinct().count() == 2


def test_csv_export_is_compressed_text_with_header(spark):
    root = new_work_dir(spark, "test_export")
    countries = spark.createDataFrame([(1.0, 'A, "B"\nÅ', None), (2.0, None, 3.5)], WAREHOUSE_SCHEMAS["dim_countries"])
    wh.export_csv({"dim_countries": countries.coalesce(1)}, root)
    files = glob.glob(f"{local_path(root)}/dim_countries/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
    with gzip.open(files[0], "rt", encoding="utf-8") as text:
        assert text.readline() == "country_code,country_name,average_temperature\n"
    assert_same_bag(rows_of(wh.reload_csv(spark, root, ["dim_countries"])["dim_countries"]), rows_of(countries))


def test_star_query_spreads_facts_of_one_file_over_many_tasks(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    demo = WAREHOUSE_SCHEMAS["dim_demographics"]
    states = {"state_code": F.lit("NY")}
    tables["dim_demographics"] = spark.range(3).select(
        *[states.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in demo.fields]
    )
    tables["fact_immigration"] = fact_rows(spark, (0, 1000, 1, 1))
    out = wh.star_query(spark, tables).select("unique_record_id", F.spark_partition_id().alias("task")).collect()
    assert Counter(r["unique_record_id"] for r in out) == {float(i): 3 for i in range(1000)}
    rows = Counter(r["task"] for r in out)
    assert len(rows) >= 8 * spark.sparkContext.defaultParallelism
    assert max(rows.values()) <= 3 * 2 * 1000 / len(rows)
