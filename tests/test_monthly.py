"""Stored monthly summaries: reports that add up, and drift between months, against plain recounts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from starmart.jobs import monthly as jobs
from starmart.plans import cleaning, monthly
from starmart.session import new_work_dir
from tests import rows as made
from tests.conftest import duck, duck_rows, rows_of


@pytest.mark.parametrize("root", ["sf_small", "odd_dir"])
def test_year_to_date_equals_a_full_recount(spark, request, root):
    root = request.getfixturevalue(root)
    expected = {row[:3]: row[3:] for row in duck_rows(duck(root), jobs.YEAR_TO_DATE_BY_ORIGIN_SQL)[1]}
    got = rows_of(jobs.year_to_date_by_origin(spark, root))
    assert len(got) == len(expected)
    for row in got:
        arrivals, stays, mean, travellers = expected[row[:3]]
        assert row[3:5] == (arrivals, stays)
        assert row[5] == (mean if mean is None else pytest.approx(mean))
        assert abs(row[6] - travellers) <= (0.05 * travellers if travellers >= 1000 else 10)


def test_adding_a_month_again_changes_nothing(spark):
    root = new_work_dir(spark, "monthly-test")
    for month in (1, 2, 1):
        clean = cleaning.clean_arrivals(made.arrivals(spark, *[{"cicid": float(i), "i94mon": float(month)} for i in range(3)]))
        monthly.store_summary(monthly.origin_summary(clean), root, (2016, month))
    report = monthly.year_to_date(monthly.read_summaries(spark, root))
    assert {(row.i94mon, row.arrivals, row.approx_travellers) for row in report.collect()} == {(1, 3, 1), (2, 6, 1)}


def expected_drift(rows):
    """Distances by comparing the shares of every value."""
    values = defaultdict(list)
    names = (*monthly.DRIFT_NUMBERS, *monthly.DRIFT_CATEGORIES)
    for row in rows:
        if not any(x is None or math.isnan(x) for x in (row.i94yr, row.i94mon)):
            given = row.asDict()
            given["stay_days"] = None if None in (row.depdate, row.arrdate) else row.depdate - row.arrdate
            for name in names:
                value = given[name]
                missing = value is None or (isinstance(value, float) and math.isnan(value))
                values[int(row.i94yr), int(row.i94mon), name].append(None if missing else value)
    months, out = sorted({key[:2] for key in values}), {}
    for before, now in zip(months, months[1:]):
        for name in names:
            new, old = ([v for v in values[*m, name] if v is not None] for m in (now, before))
            distance = None
            if new and old:
                change = {v: Counter(new)[v] / len(new) - Counter(old)[v] / len(old) for v in {*new, *old}}
                if name in monthly.DRIFT_NUMBERS:
                    total, distance = 0.0, 0.0
                    for v in sorted(change):
                        total += change[v]
                        distance = max(distance, abs(total))
                else:
                    distance = sum(map(abs, change.values())) / 2
            out[*now, name] = (distance, 1 - len(new) / len(values[*now, name]))
    return out


def test_drift_equals_comparing_every_value(spark, odd_dir):
    clean = cleaning.clean_arrivals(spark.read.parquet(f"{odd_dir}/arrivals.parquet"))
    expected = expected_drift(clean.collect())
    got = {tuple(row)[:3]: row for row in jobs.monthly_drift_check(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, (distance, missing) in expected.items():
        row = got[key]
        assert row.distance == (distance if distance is None else pytest.approx(distance, abs=1e-9))
        assert row.missing_share == pytest.approx(missing, abs=1e-12)
        assert row.passed == (row.distance is None or row.distance <= 0.1)


def test_a_shifted_month_fails_and_an_equal_one_passes(spark):
    root = new_work_dir(spark, "monthly-test")
    for month, age, gender in ((1, 30, "M"), (2, 30, "M"), (4, 45, None)):
        people = [{"cicid": float(i), "i94bir": float(age + i % 5), "gender": gender} for i in range(50)]
        monthly.store_summary(monthly.value_summary(cleaning.clean_arrivals(made.arrivals(spark, *people))), root, (2016, month))
    report = {(row.i94mon, row.column_name): row for row in monthly.drift(monthly.read_summaries(spark, root)).collect()}
    assert {month for month, _ in report} == {2, 4}
    assert all(row.passed and row.distance == 0 for (month, _), row in report.items() if month == 2)
    assert report[4, "i94bir"].distance == pytest.approx(1) and not report[4, "i94bir"].passed
    assert report[4, "gender"].distance is None and report[4, "gender"].missing_share == 1 and report[4, "gender"].passed
