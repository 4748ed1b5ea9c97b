"""Text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column | str) -> Column:
    """Trim surrounding spaces and upper-case with full Unicode mapping ('ß' -> 'SS')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
