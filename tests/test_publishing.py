"""Publication of checked warehouses: quarantine, replacement, and failed runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.jobs import warehouse
from starmart.plans import publishing
from starmart.plans import warehouse as wh
from starmart.session import new_work_dir
from starmart.sources.files import read_parquet
from tests.conftest import assert_same_bag, rows_of
from tests.rows import arrivals, country_codes, day, demographics, temperatures


def _inputs(spark, arrived) -> wh.Inputs:
    out = new_work_dir(spark, "test_inputs")
    tables = {
        "arrivals": arrived,
        "city_temperatures": temperatures(spark, (day(2000, 1, 1), 20.0, 0.1, "Lima", "Peru")),
        "city_demographics": demographics(
            spark, ("Reno", "Nevada", 35.0, 10, 11, 21, 1, 2, 2.5, "NV", "White", 20)
        ),
        "country_codes": country_codes(spark, (101, "PERU")),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
    return wh.Inputs(**{name: f"{out}/{name}" for name in tables})


def _report(publication) -> dict:
    return {r.table_name: (r.kept_rows, r.quarantined_rows, r.published) for r in publication.report.collect()}


def test_incomplete_rows_are_set_aside_and_the_rest_is_published(spark):
    root = new_work_dir(spark, "test_publication")
    assert publishing.published_tables(spark, root) is None
    rows = arrivals(spark, {}, {"cicid": 2.0, "i94res": None}, {"cicid": None}, {"cicid": float("nan")})
    inputs = _inputs(spark, rows)
    first = publishing.publish_warehouse(spark, inputs, root)
    assert _report(first) == {
        "fact_immigration": (2, 2, True),
        "dim_visatypes": (1, 0, True),
        "dim_calendar": (1, 0, True),
        "dim_countries": (1, 1, True),
        "dim_demographics": (1, 0, True),
    }
    fact = publishing.published_tables(spark, root)["fact_immigration"]
    assert sorted(r.cicid for r in fact.collect()) == [1.0, 2.0]

    again = publishing.publish_warehouse(spark, inputs, root)
    assert _report(again) == _report(first)
    for name in wh.TABLES:
        aside = [rows_of(read_parquet(spark, f"{p.run}/quarantine/{name}")) for p in (first, again)]
        assert_same_bag(*aside)


def test_failed_check_leaves_the_published_tables(spark):
    root = new_work_dir(spark, "test_publication")
    publishing.publish_warehouse(spark, _inputs(spark, arrivals(spark, {"cicid": 7.0})), root)
    for bad in (arrivals(spark), arrivals(spark, {"cicid": None})):
        failed = publishing.publish_warehouse(spark, _inputs(spark, bad), root)
        assert not failed.published
        assert _report(failed)["fact_immigration"] == (0, bad.count(), False)
    fact = publishing.published_tables(spark, root)["fact_immigration"]
    assert [r.cicid for r in fact.collect()] == [7.0]


def test_kept_and_quarantined_rows_add_up_to_the_build(spark, sf_tiny):
    report = warehouse.publish_checked_warehouse(spark, sf_tiny)
    assert report.columns == ["table_name", "kept_rows", "quarantined_rows", "published"]
    total = report.select("table_name", F.expr("kept_rows + quarantined_rows"))
    assert_same_bag(rows_of(total), rows_of(warehouse.build_warehouse(spark, sf_tiny)))
