"""Missing-value tests: NULL for every type, NaN as well for floating types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """A column reference that tolerates spaces, hyphens and dots in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a float or double column.

    ``isnan`` is applied only to floating types: on dates and non-numeric
    strings it would raise under ANSI mode.
    """
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame, columns: list[str] | None = None) -> dict[str, Column]:
    """Column name -> missing test, for the listed columns or all of them."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(types) if columns is None else list(columns)
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return {n: is_missing(n, types[n]) for n in names}
