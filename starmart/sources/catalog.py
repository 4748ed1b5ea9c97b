"""Publish tables to SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a session temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
