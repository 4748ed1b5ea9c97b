"""Country labels with the dates on which they were valid.

The history is stored as one folder per delivery of the code list, ``as_of=<date>``, each
with all periods known by then: ``country_code, country_name, valid_from, valid_to``. Readers
take the latest finished one, so a stopped merge changes nothing. The table is small, as it
grows with the changes of a code list only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.files import sink_parquet, table_exists

HISTORY = "country_code int, country_name string, valid_from date, valid_to date"


def _deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/periods"
    return spark.read.schema(f"{HISTORY}, as_of date").parquet(path) if table_exists(spark, path) else None


def latest_delivery(spark: SparkSession, root: str) -> dt.date | None:
    stored = _deliveries(spark, root)
    return None if stored is None else stored.agg(F.max("as_of")).first()[0]


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods as of the latest delivery; an empty table before the first."""
    latest = latest_delivery(spark, root)
    if latest is None:
        return spark.createDataFrame([], HISTORY)
    return _deliveries(spark, root).where(F.col("as_of") == F.lit(latest)).drop("as_of")


def merge_delivery(spark: SparkSession, country_codes: DataFrame, delivered: dt.date, root: str) -> None:
    """Merge the code list ``(code, Name)`` delivered on a day into the history under ``root``.

    A changed label ends the period before and starts one; a code that a delivery lacks
    keeps its label. Codes are unique. Deliveries come in order of their dates. An earlier
    one, or the latest again, changes nothing if the history agrees with it, and is refused
    otherwise.
    """
    new = country_codes.select(F.col("code").cast("int").alias("code"), F.col("Name").alias("label")).where("code IS NOT NULL")
    history, latest, day = read_history(spark, root), latest_delivery(spark, root), F.lit(delivered)
    if latest is not None and delivered <= latest:
        known = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        same = (F.col("code") == F.col("country_code")) & F.col("label").eqNullSafe(F.col("country_name"))
        if not new.join(known, same, "left_anti").isEmpty():
            raise ValueError(f"the code list of {delivered} contradicts the history, which goes up to {latest}")
        return
    open_now = history.where("valid_to IS NULL")
    both = open_now.join(new, F.col("code") == F.col("country_code"), "full")
    changed = F.col("code").isNotNull() & (F.col("country_code").isNull() | ~F.col("label").eqNullSafe(F.col("country_name")))
    before = F.struct("country_code", "country_name", "valid_from", F.when(changed, day).alias("valid_to"))
    after = F.struct(F.col("code").alias("country_code"), F.col("label").alias("country_name"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    periods = both.select(F.explode(F.array(F.when(F.col("country_code").isNotNull(), before), F.when(changed, after))).alias("period"))
    periods = periods.where("period IS NOT NULL").select("period.*")
    merged = history.where("valid_to IS NOT NULL").unionByName(periods)
    sink_parquet(merged.coalesce(1), f"{root}/periods/as_of={delivered}")


def arrivals_by_label(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Each period with the arrivals of residents on its days; a code's first period covers earlier days too.

    Arrivals are counted per country and day first, so the join does not grow with them.
    Arrivals without a date count nowhere.
    """
    days = fact.groupBy(F.col("country_residence_code").alias("residence"), F.col("arrdate").alias("day")).agg(F.count("*").alias("n"))
    first = history.groupBy(F.col("country_code").alias("code")).agg(F.min("valid_from").alias("first"))
    periods = history.join(first, F.col("code") == F.col("country_code"))
    started = (F.col("day") >= F.col("valid_from")) | (F.col("valid_from") == F.col("first"))
    valid = started & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))) & F.col("day").isNotNull()
    counted = periods.join(days, (F.col("residence") == F.col("country_code").cast("double")) & valid, "left")
    return counted.groupBy("country_code", "country_name", "valid_from", "valid_to").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("arrivals")
    )
