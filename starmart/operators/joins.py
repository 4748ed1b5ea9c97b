"""Lookups and code decoding.

Joins to code lists leave the strategy to Spark: a file scan under ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast by the planner, and adaptive execution re-plans shuffled joins
whose measured side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import col

def join_code_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left: str,
    code: str,
    label: str,
    out: str,
    numeric: bool = True,
) -> DataFrame:
    """Attach ``lookup.label`` as ``out`` where ``lookup.code`` equals ``df.left``.

    ``numeric`` compares as doubles, so 692.0 matches 692. Unknown, NULL and
    NaN codes keep a NULL label. The lookup must be unique on ``code``; rows of
    ``df`` never multiply.
    """
    key = F.col(code).cast("double") if numeric else F.col(code)
    lk = lookup.select(key.alias("__code"), F.col(label).alias(out))
    left_key = col(left).cast("double") if numeric else col(left)
    if numeric:
        left_key = F.when(~F.isnan(left_key), left_key)
    joined = df.withColumn("__lkey", left_key).join(
        lk, F.col("__lkey") == F.col("__code"), "left"
    )
    return joined.drop("__lkey", "__code")


def decode_codes(
    df: DataFrame,
    column: Column,
    lookup: DataFrame,
    out: str,
    other: Column | str | None = None,
) -> DataFrame:
    """Label a coded value from a (code, label) lookup.

    Listed codes get their label, unlisted non-NULL codes get ``other``
    (NULL when not given), and a NULL code stays NULL, distinct from both.
    ``lookup`` must be unique on code and hold columns ``code`` and ``label``.
    """
    other_col = F.lit(other) if isinstance(other, str) or other is None else other
    lk = lookup.select(F.col("code").alias("__code"), F.col("label").alias("__label"))
    joined = df.withColumn("__value", column).join(
        lk, F.col("__value") == F.col("__code"), "left"
    )
    labelled = joined.withColumn(
        out,
        F.when(F.col("__value").isNotNull(), F.coalesce(F.col("__label"), other_col)),
    )
    return labelled.drop("__value", "__code", "__label")
