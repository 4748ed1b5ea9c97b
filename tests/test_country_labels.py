"""Country labels over time: periods without gaps, repeats and contradictions."""

from __future__ import annotations

import pytest

from starmart.plans import country_labels
from starmart.plans.modeling import fact_immigration
from starmart.session import new_work_dir
from tests import rows as made
from tests.rows import day

JAN, FEB, MAR, APR = (day(2016, month, 1) for month in range(1, 5))


@pytest.fixture()
def root(spark):
    path = new_work_dir(spark, "labels-test")
    lists = {JAN: [(1, "A"), (2, "B")], FEB: [(1, "A"), (2, "C"), (3, None)], MAR: [(1, "X"), (3, None)], APR: [(1, "A"), (2, "C"), (3, "D")]}
    for date, codes in lists.items():
        country_labels.merge_delivery(spark, made.country_codes(spark, *codes), date, path)
    return path


HISTORY = {
    (1, "A", JAN, MAR), (1, "X", MAR, APR), (1, "A", APR, None),
    (2, "B", JAN, FEB), (2, "C", FEB, None), (3, None, FEB, APR), (3, "D", APR, None),
}


def periods(spark, root):
    rows = [tuple(row) for row in country_labels.read_history(spark, root).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_each_change_starts_a_period(spark, root):
    assert periods(spark, root) == HISTORY


def test_a_repeated_delivery_changes_nothing_and_a_contradicting_one_is_refused(spark, root):
    country_labels.merge_delivery(spark, made.country_codes(spark, (1, "A"), (2, "C"), (3, "D")), APR, root)
    country_labels.merge_delivery(spark, made.country_codes(spark, (1, "A"), (2, "B")), JAN, root)
    with pytest.raises(ValueError, match="contradicts"):
        country_labels.merge_delivery(spark, made.country_codes(spark, (1, "Z")), FEB, root)
    assert periods(spark, root) == HISTORY


def test_arrivals_count_under_the_label_of_their_day(spark, root):
    # 2016-01-01 is day 20454 of the SAS calendar.
    days = [(1, -400), (1, 0), (1, 59), (1, 60), (1, 200), (2, 30), (2, 31), (3, 5), (9, 5), (None, 5), (1, None)]
    people = [{"cicid": float(i), "i94res": c and float(c), "arrdate": None if d is None else 20454.0 + d} for i, (c, d) in enumerate(days)]
    report = country_labels.arrivals_by_label(country_labels.read_history(spark, root), fact_immigration(made.arrivals(spark, *people)))
    counts = {(row.country_code, row.valid_from): row.arrivals for row in report.collect()}
    assert counts == {(1, JAN): 3, (1, MAR): 1, (1, APR): 1, (2, JAN): 1, (2, FEB): 1, (3, FEB): 1, (3, APR): 0}


def test_nothing_is_known_before_the_first_delivery(spark):
    assert country_labels.read_history(spark, new_work_dir(spark, "labels-test")).isEmpty()
