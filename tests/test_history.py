"""Versions of the warehouse: whole or absent, and never changed by later loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.jobs.warehouse import _latest_of_month, refresh_history
from starmart.plans import history, modeling
from starmart.plans.cleaning import clean_arrivals, latest_arrival_versions
from starmart.session import new_work_dir
from tests import rows as made
from tests.conftest import assert_same_bag, rows_of


@pytest.fixture()
def raw(spark):
    return {
        "country_codes": made.country_codes(spark, (101, "ALPHA"), (102, "BETA")),
        "city_temperatures": made.temperatures(spark, (made.day(2000, 1, 1), 5.0, 0.1, "A", "Alpha")),
        "city_demographics": made.demographics(spark, ("A", "S", 30.0, 1, 1, 2, 1, 1, 2.0, "NY", "Any", 2)),
    }


def month(spark, number, *ids, **fields):
    return clean_arrivals(made.arrivals(spark, *[{"cicid": float(i), "i94mon": float(number), **fields} for i in ids]))


def test_a_stopped_load_changes_nothing_and_a_rerun_completes_it(spark, raw, monkeypatch):
    root = new_work_dir(spark, "history-test")
    assert history.current_version(spark, root) == 0
    assert all(table.isEmpty() for table in history.read_version(spark, root).values())
    history.load_month(spark, month(spark, 1, 1, 2), raw, root, (2016, 1))
    before = {name: rows_of(table) for name, table in history.read_version(spark, root).items()}

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    again = month(spark, 1, 7, 8, 9, visatype="F1", i94res=102.0)
    for step in ("new_countries", "complete_load"):
        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(history, step, stop)
            history.load_month(spark, again, raw, root, (2016, 1))
        assert history.current_version(spark, root) == 1
        assert {name: rows_of(table) for name, table in history.read_version(spark, root).items()} == before

    assert history.load_month(spark, again, raw, root, (2016, 1)) == 2
    now = history.read_version(spark, root)
    assert_same_bag(rows_of(now["fact_immigration"]), rows_of(modeling.fact_immigration(again)))
    assert {row.visa_type for row in now["dim_visatypes"].collect()} == {"B2", "F1"}
    assert {row.country_name for row in now["dim_countries"].collect()} == {"ALPHA", "BETA"}
    assert now["dim_demographics"].count() == 1
    assert {name: rows_of(table) for name, table in history.read_version(spark, root, 1).items()} == before


def test_other_months_keep_their_stored_facts(spark, raw):
    root = new_work_dir(spark, "history-test")
    assert history.version_summary(spark, root).isEmpty()
    history.load_month(spark, month(spark, 1, 1), raw, root, (2016, 1))
    history.load_month(spark, month(spark, 2, 2, 3), raw, root, (2016, 2))
    stored = history.versions(spark, root).where("table_name = 'fact_immigration' AND i94mon = 1")
    assert stored.count() == 2 and stored.select("load").distinct().count() == 1
    assert [tuple(r)[:4] for r in history.version_summary(spark, root).orderBy("version", "i94mon").collect()] == [
        (1, 2016, 1, 1), (2, 2016, 1, 1), (2, 2016, 2, 2),
    ]


def test_history_of_all_months(spark, odd_dir):
    clean = clean_arrivals(spark.read.parquet(f"{odd_dir}/arrivals.parquet"))

    def counts(rows):
        summary = {}
        for row in modeling.fact_immigration(rows).where("i94yr IS NOT NULL AND i94mon IS NOT NULL").collect():
            summary.setdefault((row.i94yr, row.i94mon), []).append((row.visa_type_key, row.arrdate))
        return {k: (len(v), len({x for x, _ in v} - {None}), len({d for _, d in v} - {None})) for k, v in summary.items()}

    loaded, corrected = counts(clean), counts(latest_arrival_versions(clean))
    months = sorted(loaded)
    expected = {(i + 1, *m): loaded[m] for i in range(len(months)) for m in months[: i + 1]}
    expected |= {(len(months) + 1, *m): loaded[m] for m in months}
    expected[(len(months) + 1, *months[0])] = corrected[months[0]]
    assert {tuple(row)[:3]: tuple(row)[3:] for row in refresh_history(spark, odd_dir).collect()} == expected


def test_latest_of_a_month_knows_versions_in_other_months(spark):
    clean = clean_arrivals(made.arrivals(
        spark,
        {"cicid": 1.0, "i94mon": 1.0}, {"cicid": 1.0, "i94mon": 2.0, "dtadfile": "20170101"},
        {"cicid": 2.0, "i94mon": 1.0}, {"cicid": 2.0, "i94mon": None, "dtadfile": "20170101"},
        {"cicid": 3.0, "i94mon": 1.0}, {"cicid": 3.0, "i94mon": 2.0, "dtadfile": None},
        {"cicid": 4.0, "i94mon": 1.0}, {"cicid": 4.0, "i94mon": 1.0, "airline": "ZZ"},
        {"cicid": 5.0, "i94mon": 2.0}, {"cicid": None, "i94mon": 1.0},
    ))
    in_month = F.coalesce(F.col("i94mon") == 1, F.lit(False))
    got = _latest_of_month(spark, clean, in_month, new_work_dir(spark, "history-test"))
    assert_same_bag(rows_of(got), rows_of(latest_arrival_versions(clean).where(in_month)))
    assert {row.cicid for row in got.collect()} == {3.0, 4.0}
