"""Counts, means, distinct members and ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.missing import col


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row, one bigint column: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "rows") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*[col(k) if isinstance(k, str) else k for k in keys]).agg(
        F.count(F.lit(1)).alias(name)
    )


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Observed members of some columns; NULL is one member."""
    return df.select(*[col(c) for c in cols]).distinct()


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties need a tiebreak in ``order``).

    Meant for pre-aggregated input (one row per group member); Spark plans a
    partial WindowGroupLimit before the shuffle, so each task forwards at most
    ``k`` rows per group.
    """
    w = Window.partitionBy(*[col(g) for g in groups]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank; plans as TakeOrderedAndProject."""
    ranked = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ranked.withColumn(rank_name, F.row_number().over(w))
