"""Published counts: what is hidden, and that subtracting reveals nothing."""

from __future__ import annotations

from starmart.plans.release import public_arrival_counts
from tests import rows as made


def test_small_counts_stay_hidden_behind_a_shown_total(spark):
    counts = {(1.0, "NY"): 12, (1.0, "CA"): 12, (1.0, "TX"): 3, (2.0, "NY"): 4, (3.0, None): 10, (3.0, "NY"): 20, (4.0, "CA"): 6, (4.0, "NY"): 6, (None, None): 2}
    people = [{"i94res": country, "i94addr": state} for (country, state), n in counts.items() for _ in range(n)]
    got = {tuple(row)[:3]: tuple(row)[3:] for row in public_arrival_counts(made.arrivals(spark, *people)).collect()}
    assert got == {
        (1.0, "NY", False): (12, False), (1.0, "CA", False): (None, True), (1.0, "TX", False): (None, True), (1.0, None, True): (27, False),
        (2.0, "NY", False): (None, True), (2.0, None, True): (None, True),
        (3.0, None, False): (10, False), (3.0, "NY", False): (20, False), (3.0, None, True): (30, False),
        (4.0, "CA", False): (None, True), (4.0, "NY", False): (None, True), (4.0, None, True): (12, False),
        (None, None, False): (None, True), (None, None, True): (None, True),
    }
