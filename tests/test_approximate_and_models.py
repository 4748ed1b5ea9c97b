"""Approximate reports against brute-force answers, the forecast against a
direct least-squares fit, and the risk model on a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from starmart.jobs import models, reports
from starmart.jobs.common import clean_arrivals
from starmart.plans import analytics, forecast, risk
from tests.conftest import assert_same_bag, rows_of
from tests.rows import arrivals


def test_approx_distinct_within_tolerance(spark, sf_small):
    clean = clean_arrivals(spark, sf_small)
    adm = F.col("admnum")
    exact = {
        r[0]: r[1]
        for r in clean.where(F.col("i94res").isNotNull())
        .groupBy("i94res").agg(F.count_distinct(F.when(~F.isnan(adm), adm))).collect()
    }
    got = reports.approx_distinct_travellers_by_origin(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["country_code"]]
        limit = 0.05 * e if e >= 1000 else 10
        assert abs(r["approx_travellers"] - e) <= limit


def test_approx_stay_quantiles_rank_error(spark, sf_small):
    clean = clean_arrivals(spark, sf_small)
    stays = clean.select(F.col("visatype").alias("v"), analytics.stay_days(clean).alias("s")).where("s >= 0")
    by_type: dict = {}
    for r in stays.collect():
        by_type.setdefault(r["v"], []).append(r["s"])
    for r in reports.approx_stay_quantiles_by_visa(spark, sf_small).collect():
        values = sorted(by_type[r["visa_type"]])
        n = len(values)
        assert r["stays"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert got in values
            lo = np.searchsorted(values, got, "left")
            hi = np.searchsorted(values, got, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_ports_against_exact_counts(spark, sf_small):
    clean = clean_arrivals(spark, sf_small)
    n = clean.count()
    exact = {r[0]: r[1] for r in clean.groupBy("i94port").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in reports.approx_top_ports(spark, sf_small).collect()}
    for port, c in exact.items():
        if c >= 0.01 * n:
            assert port in got
        if c < 0.009 * n:
            assert port not in got
    for port, a in got.items():
        assert abs(a - exact[port]) <= 0.001 * n


def test_forecast_matches_direct_least_squares(spark):
    # Made-up monthly history of one series: 10, 12, 14, (no arrivals), 18 arrivals.
    rows = []
    months = [(2016, 1, 10), (2016, 2, 12), (2016, 3, 14), (2016, 5, 18)]
    cid = 0
    for y, m, k in months:
        for _ in range(k):
            cid += 1
            day = (dt.date(y, m, 15) - dt.date(1960, 1, 1)).days
            rows.append({"cicid": float(cid), "arrdate": float(day), "i94res": 101.0, "i94port": "NYC"})
    clean = arrivals(spark, *rows)
    hist = forecast.monthly_history(clean, ["i94res", "i94port"])
    counts = [r["arrivals"] for r in hist.orderBy("month").collect()]
    assert counts == [10, 12, 14, 0, 18]
    out = forecast.forecast_arrivals(hist, ["i94res", "i94port"], horizon=2).orderBy("forecast_month").collect()
    t = np.arange(-4, 1)
    slope, intercept = np.polyfit(t, np.array(counts, dtype=float), 1)
    assert [r["forecast_month"] for r in out] == [dt.date(2016, 6, 1), dt.date(2016, 7, 1)]
    for h, r in zip((1, 2), out):
        assert abs(r["forecast_arrivals"] - max(0.0, intercept + slope * h)) < 1e-9


def test_arrival_volume_forecast_covers_every_series(spark, sf_tiny):
    out = models.arrival_volume_forecast(spark, sf_tiny)
    series = clean_arrivals(spark, sf_tiny).where(F.col("arrdate").isNotNull()).select("i94res", "i94port").distinct().count()
    assert out.count() == 3 * series
    assert out.where(F.col("forecast_arrivals") < 0).count() == 0


def test_risk_model_learns_planted_signal(spark):
    # Made-up travellers: long planned stays overstay, short ones leave on time.
    rows = []
    base = (dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days
    for i in range(400):
        arr = base + i % 300
        long_stay = i % 2 == 0
        until = dt.date(1960, 1, 1) + dt.timedelta(days=arr + (200 if long_stay else 30))
        dep = arr + (260 if long_stay else 20)
        rows.append({"cicid": float(i), "arrdate": float(arr), "depdate": float(dep),
                     "dtaddto": until.strftime("%m%d%Y"), "admnum": float(i)})
    scored = risk.train_and_score(risk.labelled_travellers(arrivals(spark, *rows))).collect()
    assert scored
    pos = [r["risk_score"] for r in scored if r["overstayed"] == 1]
    neg = [r["risk_score"] for r in scored if r["overstayed"] == 0]
    assert pos and neg and min(pos) > max(neg)


def test_every_traveller_of_the_files_is_scored(spark, sf_tiny):
    scored = models.overstay_risk_model(spark, sf_tiny)
    travellers = risk.labelled_travellers(clean_arrivals(spark, sf_tiny))
    assert scored.count() == travellers.count()
    sides = {r["held_out"]: r["n"] for r in scored.groupBy("held_out").agg(F.count("*").alias("n")).collect()}
    assert sides[False] > sides[True] > 0
    assert scored.where("risk_score between 0 and 1").count() == scored.count()


def test_risk_scores_equal_the_fitted_model(spark, sf_tiny):
    travellers = risk.labelled_travellers(clean_arrivals(spark, sf_tiny))
    model = risk.risk_pipeline().fit(travellers.where("visatype <> 'B2' AND residence < '4'"))
    columns = ["cicid", "admnum", "arrival_date"]
    expected = model.transform(travellers).select(*columns, vector_to_array("probability")[1])
    assert_same_bag(rows_of(risk.risk_scores(travellers, model).select(*columns, "risk_score")), rows_of(expected))
