"""Monthly arrival forecasts per (residence country, port).

Each series is the monthly count of arrivals by arrival date, zero-filled
from its first month to the last month on record. A least-squares trend over
the whole history is extrapolated ``horizon`` months ahead and clipped at
zero; a single month has no trend and is repeated. Trend fits are algebraic aggregates (``regr_slope``,
``regr_intercept``), so a series is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.session import new_work_dir
from starmart.sources.files import sink_parquet


def monthly_history(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Zero-filled monthly counts: keys, ``month`` (first day), ``arrivals``.

    The counts are stored, so that all later steps read them and not the arrivals.
    """
    month = F.trunc(sas_date("arrdate"), "month")
    counts = (
        clean.where(month.isNotNull())
        .groupBy(*keys, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    path = f"{new_work_dir(clean.sparkSession, 'forecast')}/counts"
    sink_parquet(counts, path)
    counts = clean.sparkSession.read.schema(counts.schema).parquet(path)
    last = counts.agg(F.max("month")).scalar()
    spans = counts.groupBy(*keys).agg(F.min("month").alias("first"))
    grid = spans.select(
        *keys, F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    joined = grid.join(counts, [*keys, "month"], "left")
    return joined.select(*keys, "month", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"))


def forecast_arrivals(history: DataFrame, keys: list[str], horizon: int = 3) -> DataFrame:
    """Per series and future month: ``forecast_arrivals`` from a linear trend."""
    last = history.agg(F.max("month")).scalar()
    t = F.months_between("month", F.lit(last)).cast("int")  # 0 for the last month, negative before
    fits = history.withColumn("t", t).groupBy(*keys).agg(
        F.regr_slope("arrivals", "t").alias("slope"),
        F.regr_intercept("arrivals", "t").alias("intercept"),
        F.avg("arrivals").alias("mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    trend = F.col("intercept") + F.col("slope") * F.col("h")
    value = F.coalesce(trend, F.col("mean"))
    return ahead.select(
        *keys,
        F.add_months(F.lit(last), F.col("h")).alias("forecast_month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_arrivals"),
        F.col("history_months").cast("int").alias("history_months"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"),
    )
