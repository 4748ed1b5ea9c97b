"""Overstay risk model: logistic regression on arrival attributes.

Label: the traveller stayed beyond the admitted-until date, by departure
or, without a departure, by the ``as_of`` date. Travellers are split in
time: earlier arrivals train the model, the latest ``holdout`` share of
arrival dates is held out. All are scored, and say which side they are on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mmddyyyy, sas_date
from starmart.session import new_work_dir
from starmart.sources.files import read_parquet, sink_parquet

CATEGORICAL = ("visatype", "i94port", "gender", "mode", "visa", "residence")
NUMERIC = ("planned_stay", "age", "age_missing")


def labelled_travellers(clean: DataFrame, as_of: _dt.date = _dt.date(2017, 6, 30)) -> DataFrame:
    """Travellers with a valid admitted-until date and arrival date, features and label."""
    until = parse_mmddyyyy("dtaddto")
    arrival = sas_date("arrdate")
    departure = sas_date("depdate")
    age = F.when(F.col("i94bir").between(0, 120), F.col("i94bir"))
    rows = clean.select(
        "cicid",
        "admnum",
        arrival.alias("arrival_date"),
        until.alias("admitted_until"),
        departure.alias("departure_date"),
        F.coalesce(F.col("visatype"), F.lit("?")).alias("visatype"),
        F.coalesce(F.col("i94port"), F.lit("?")).alias("i94port"),
        F.coalesce(F.col("gender"), F.lit("?")).alias("gender"),
        F.coalesce(F.col("i94mode").cast("string"), F.lit("?")).alias("mode"),
        F.coalesce(F.col("i94visa").cast("string"), F.lit("?")).alias("visa"),
        F.coalesce(F.col("i94res").cast("string"), F.lit("?")).alias("residence"),
        F.coalesce(age, F.lit(-1.0)).alias("age"),
        age.isNull().cast("double").alias("age_missing"),
    ).where(F.col("arrival_date").isNotNull() & F.col("admitted_until").isNotNull())
    overstay = F.coalesce(F.col("departure_date"), F.lit(as_of)) > F.col("admitted_until")
    return rows.withColumns(
        {
            "planned_stay": F.datediff("admitted_until", "arrival_date").cast("double"),
            "label": overstay.cast("double"),
        }
    )


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def risk_scores(travellers: DataFrame, model: PipelineModel) -> DataFrame:
    """``travellers`` with the model's probability as ``risk_score``.

    The fitted weights are read out and applied as plain columns and small lookups, so the
    plan holds no model objects. Values unseen in training share the weight of unknown ones.
    """
    indexer, encoder, _, regression = model.stages
    weights = iter(regression.coefficients.toArray().tolist())
    score = F.lit(regression.intercept)
    for name in NUMERIC:
        score += F.col(name) * next(weights)
    for name, labels, size in zip(CATEGORICAL, indexer.labelsArray, encoder.categorySizes):
        own = [next(weights) for _ in range(size)]
        known = travellers.sparkSession.createDataFrame(list(zip(labels, own)), f"{name} string, {name}_weight double")
        travellers = travellers.join(known, name, "left")
        score += F.coalesce(f"{name}_weight", F.lit(own[len(labels)]))
    return travellers.withColumn("risk_score", 1 / (1 + F.exp(-score)))


def train_and_score(travellers: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Fit on earlier arrivals; score every traveller, with the latest ``holdout`` share of dates held out.

    The travellers are written to the shared folder once: training passes over
    them many times and must not repeat the cleaning behind them.
    """
    spark = travellers.sparkSession
    path = f"{new_work_dir(spark, 'risk')}/travellers"
    sink_parquet(travellers, path)
    travellers = read_parquet(spark, path)
    day = F.datediff("arrival_date", F.lit(_dt.date(1970, 1, 1)))
    cut = travellers.agg(F.percentile_approx(day, 1.0 - holdout, 10_000)).first()[0]
    held_out = F.lit(True) if cut is None else day >= cut
    model = risk_pipeline().fit(travellers.where(~held_out))
    return risk_scores(travellers, model).select(
        "cicid",
        "admnum",
        "arrival_date",
        "admitted_until",
        F.col("label").cast("int").alias("overstayed"),
        held_out.alias("held_out"),
        "risk_score",
    )
