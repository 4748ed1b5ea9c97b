"""Surrogate keys that depend on the natural key alone.

A key computed from the member itself does not change with partitioning,
load order or the arrival of new members, so stored keys stay valid across
rebuilds and monthly refreshes, and no global sort or shuffle is needed to
assign them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u0001"


def _encode(c: Column) -> Column:
    # 'v' + text for values, 'n' for NULL: NULL never collides with any value.
    return F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n"))


def stable_key(*cols: Column | str) -> Column:
    """64-bit hash of the encoded natural key; never NULL.

    Composite keys are joined with a separator and a NULL marker, so
    ('a', NULL) and (NULL, 'a') differ. Collisions among a dimension's members
    are possible in principle (2^-64 per pair); build jobs verify uniqueness.
    """
    parts = [_encode(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.xxhash64(F.concat_ws(_SEP, *parts))


def date_key(d: Column | str) -> Column:
    """Exact key of a date: yyyymmdd as bigint, 0 for the NULL member."""
    d = F.col(d) if isinstance(d, str) else d
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint"),
        F.lit(0).cast("bigint"),
    )
