"""Safe numeric casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to(c: Column | str, dtype: str) -> Column:
    """Double -> integral type by truncation toward zero.

    NULL, NaN, infinities and out-of-range values give NULL instead of
    raising under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(dtype)
