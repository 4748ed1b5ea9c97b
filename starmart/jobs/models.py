"""Forecasting and risk-model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import clean_arrivals
from starmart.plans import forecast, risk

SERIES_KEYS = ["i94res", "i94port"]


def arrival_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next three months' arrivals per residence country and port, from the monthly history."""
    history = forecast.monthly_history(clean_arrivals(spark, root), SERIES_KEYS)
    out = forecast.forecast_arrivals(history, SERIES_KEYS)
    return out.withColumnRenamed("i94res", "country_code")


def overstay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Overstay risk score of every traveller; the latest arrivals are held out from training."""
    return risk.train_and_score(risk.labelled_travellers(clean_arrivals(spark, root)))
