"""Summaries stored per file month, so that a new month is never counted together with old records.

Each summary has one folder per month under its root, ``i94yr=YYYY/i94mon=M``.
Adding a month writes that folder only; adding it again replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.casting import truncate_to
from starmart.plans.analytics import DISTINCT_LG_K, stay_days
from starmart.schemas import ARRIVALS
from starmart.sources.files import sink_parquet

MONTH = ["i94yr", "i94mon"]
DRIFT_NUMBERS = ("i94bir", "stay_days")
DRIFT_CATEGORIES = ("i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype")


def file_months(arrivals: DataFrame) -> list[tuple[int, int]]:
    """Year and month of every delivered file, in order; rows without either belong to none."""
    months = arrivals.select(*[truncate_to(c, "int").alias(c) for c in MONTH]).dropna().distinct()
    return [tuple(row) for row in months.orderBy(*MONTH).collect()]


def split_by_month(arrivals: DataFrame, root: str) -> None:
    """Store arrivals that came in one table as one folder per file month."""
    months = arrivals.withColumns({"year": truncate_to("i94yr", "int"), "month": truncate_to("i94mon", "int")})
    months.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(root)


def read_month(spark: SparkSession, root: str, month: tuple[int, int]) -> DataFrame:
    """The arrivals of one file month; no other month is read."""
    return spark.read.schema(ARRIVALS).parquet(f"{root}/year={month[0]}/month={month[1]}")


def store_summary(summary: DataFrame, root: str, month: tuple[int, int]) -> None:
    sink_parquet(summary, f"{root}/i94yr={month[0]}/i94mon={month[1]}")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root)


def _present(column: str) -> Column:
    """A number column with NaN as NULL."""
    return F.when(~F.isnan(column), F.col(column))


# ------------------------------------------------------------ year to date


def origin_summary(clean: DataFrame) -> DataFrame:
    """Per residence country: counts, days of stay, and a sketch of the distinct admission numbers."""
    stay = F.when(stay_days(clean) >= 0, stay_days(clean))
    return clean.groupBy(_present("i94res").alias("country_code")).agg(
        F.count("*").alias("arrivals"),
        F.count(stay).alias("stays"),
        F.sum(stay).alias("days"),
        F.hll_sketch_agg(_present("admnum").cast("string"), DISTINCT_LG_K).alias("travellers"),
    )


def year_to_date(summaries: DataFrame) -> DataFrame:
    """Figures of each year up to and including each file month, per residence country seen by then."""
    months = summaries.select("i94yr", F.col("i94mon").alias("upto")).distinct()
    so_far = summaries.join(months, "i94yr").where("i94mon <= upto")
    return (
        so_far.groupBy("i94yr", F.col("upto").alias("i94mon"), "country_code")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("stays").alias("stays"),
            (F.sum("days") / F.nullif(F.sum("stays"), F.lit(0))).alias("mean_stay_days"),
            F.hll_sketch_estimate(F.hll_union_agg("travellers")).alias("approx_travellers"),
        )
    )


# ------------------------------------------------------------------- drift


def value_summary(clean: DataFrame) -> DataFrame:
    """Rows per value of each watched column; a missing value has neither number nor text."""
    rows = clean.withColumn("stay_days", F.col("depdate") - F.col("arrdate"))
    nothing = F.lit(None)
    values = [(name, _present(name), nothing) for name in DRIFT_NUMBERS]
    for name in DRIFT_CATEGORIES:
        number = clean.schema[name].dataType.typeName() == "double"
        values.append((name, nothing, _present(name) if number else F.col(name)))
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text")
        )
        for name, number, text in values
    ]
    return rows.select(F.inline(F.array(*structs))).groupBy("column_name", "number", "text").agg(F.count("*").alias("rows"))


def drift(summaries: DataFrame, most: float = 0.1) -> DataFrame:
    """Distance of each file month from the one before, per watched column; it passes up to ``most``.

    For numbers it is the largest difference between the shares of values up to any
    point, for categories half the sum of the differences of all shares.
    """
    order = Window.orderBy(*MONTH)
    months = summaries.select(*MONTH).distinct()
    months = months.select(*MONTH, F.lead(F.struct(*MONTH)).over(order).alias("next"), F.row_number().over(order).alias("place"))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = summaries.groupBy(*MONTH, "column_name").agg(
        F.sum(F.when(present, F.col("rows"))).alias("present"), F.sum("rows").alias("all")
    )
    shares = summaries.where(present).join(totals, [*MONTH, "column_name"]).join(months, MONTH)
    share = F.col("rows") / F.col("present")
    sides = F.array(
        F.struct(F.struct(*MONTH).alias("month"), share.alias("share")), F.struct(F.col("next").alias("month"), (-share).alias("share"))
    )
    sides = shares.select("column_name", "number", "text", F.inline(sides)).where("month IS NOT NULL")
    change = sides.groupBy("month", "column_name", "number", "text").agg(
        F.sum("share").alias("change"), F.max(F.col("share") > 0).alias("now"), F.max(F.col("share") < 0).alias("before")
    )
    up_to = Window.partitionBy("month", "column_name").orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    running = change.withColumn("up_to", F.when(F.col("number").isNotNull(), F.sum("change").over(up_to)))
    distance = F.coalesce(F.max(F.abs("up_to")), F.sum(F.abs("change")) / 2)
    distances = running.groupBy("month", "column_name").agg(
        F.when(F.max("now") & F.max("before"), distance).alias("distance")
    )
    later = totals.join(months.where("place > 1").select(*MONTH), MONTH).withColumn("month", F.struct(*MONTH))
    return later.join(distances, ["month", "column_name"], "left").select(
        *MONTH,
        "column_name",
        "distance",
        (1 - F.coalesce("present", F.lit(0)) / F.col("all")).alias("missing_share"),
        F.coalesce(F.col("distance") <= most, F.lit(True)).alias("passed"),
    )
