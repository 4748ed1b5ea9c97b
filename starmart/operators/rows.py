"""Row filters, de-duplication and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.missing import col


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows missing in every column (NULL, or NaN in floating columns)."""
    return df.na.drop(how="all")


def drop_missing_any(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset))


def drop_missing_all(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing all of ``subset``."""
    return df.na.drop(how="all", subset=list(subset))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each identical row; NULL equals NULL and NaN equals NaN.

    Planned as a hash aggregate with a map-side partial step, so a group of
    copies holding a large share of the input collapses before the shuffle.
    """
    return df.distinct()


def _sortable(c: Column) -> list[Column]:
    # (is NULL, value): false sorts first, so NULLs go last; NaN sorts above numbers.
    return [c.isNull(), c]


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the first in ``order`` (each ascending, NULLs last).

    ``order`` defaults to every non-key column in schema order. Columns left
    out of ``order`` break any remaining tie, so the survivor is deterministic.
    NaN sorts above every number; text compares by code point.

    Implemented as ``min(struct(...))`` per key: the aggregate runs partially
    on each map task before the shuffle, so a key that holds a third of all
    rows is reduced to one row per task instead of landing whole in one
    window task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(rest if order is None else order)
    payload = [c for c in rest if c not in order]
    fields: list[Column] = []
    for i, name in enumerate(order):
        fields += [col(name).isNull().alias(f"n{i}"), col(name).alias(f"o{i}")]
    pick = F.struct(*fields, *[col(n).alias(f"p{i}") for i, n in enumerate(payload)])
    best = df.groupBy(*[col(k) for k in keys]).agg(F.min(pick).alias("__best"))
    out = {k: col(k) for k in keys}
    out.update({n: F.col(f"__best.o{i}") for i, n in enumerate(order)})
    out.update({n: F.col(f"__best.p{i}") for i, n in enumerate(payload)})
    return best.select(*[out[c].alias(c) for c in df.columns])


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest ``version`` (NULL oldest), remaining ties by
    ``order`` (each ascending, NULLs last; default every other column).

    A ``row_number() == 1`` filter plans as a partial WindowGroupLimit before
    the shuffle: each map task forwards at most one row per key, so a hot key
    never travels whole to one task.
    """
    keys = list(keys)
    if order is None:
        order = [c for c in df.columns if c not in keys and c != version]
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        col(version).desc_nulls_last(), *[col(c).asc_nulls_last() for c in order]
    )
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows. With ``order`` (ascending, NULLs last) the preview is repeatable.

    An ordered limit plans as TakeOrderedAndProject: each task keeps its own
    top ``n`` and only those reach the final merge.
    """
    if order is None:
        return df.limit(n)
    return df.orderBy(*[col(c).asc_nulls_last() for c in order]).limit(n)
