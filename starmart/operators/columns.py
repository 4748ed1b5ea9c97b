"""Projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns old -> new. Unknown source names raise instead of passing silently."""
    unknown = [old for old in mapping if old not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename unknown columns: {unknown}")
    return df.withColumnsRenamed(dict(mapping))
