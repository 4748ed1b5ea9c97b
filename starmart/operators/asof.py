"""Join each row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """``left`` with ``values`` of the latest row of ``right`` that has equal ``by`` and is not after ``at``.

    The search runs over the distinct ``(by, at)`` of both sides, so a key with many
    rows is never gathered in one task; the answers are joined back like a lookup.
    Rows of ``left`` stay as they are, with NULLs where ``by`` or ``at`` is NULL or
    nothing earlier exists. ``right`` is unique on ``(by, at)``.
    """
    keys = [*by, at]
    questions = left.select(*keys).dropna().distinct().withColumns({"__values": F.lit(None), "__asked": F.lit(True)})
    facts = right.dropna(subset=keys).select(*keys, F.struct(*values).alias("__values"), F.lit(False).alias("__asked"))
    so_far = Window.partitionBy(*by).orderBy(at, "__asked")
    latest = F.last("__values", ignorenulls=True).over(so_far)
    answers = facts.unionByName(questions).withColumn("__values", latest).where("__asked").select(*keys, "__values.*")
    return left.join(answers, keys, "left")
