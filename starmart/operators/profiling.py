"""Missing-value profiles, sparse-column detection and cleaning audits.

Every profile is a single aggregate pass over the table: one ``count_if`` per
column plus the row total, with partial aggregation on each task, so the
driver only ever receives one row per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import missing_flags


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of rows where it is missing.

    An empty table gives one row of zeros.
    """
    flags = missing_flags(df, None if columns is None else list(columns))
    return df.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])


def _missing_long(df: DataFrame) -> DataFrame:
    """One row per column: ``cols``, ``values`` (missing rows) and ``__rows`` (all rows),
    from a single aggregate pass."""
    flags = missing_flags(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(flag).alias(f"__m{i}") for i, flag in enumerate(flags.values())],
    )
    entries = [
        F.struct(F.lit(n).alias("cols"), F.col(f"__m{i}").alias("values"))
        for i, n in enumerate(flags)
    ]
    return wide.select("__rows", F.explode(F.array(*entries)).alias("__p")).select(
        "__p.cols", "__p.values", "__rows"
    )


def missing_profile(
    df: DataFrame, positive_only: bool = False, table_name: str | None = None
) -> DataFrame:
    """Per column: ``cols``, ``values`` = missing rows, ``percent_of_missing``.

    The percentage is NULL for an empty table. With ``positive_only`` only
    columns that have missing values are listed. With ``table_name`` a
    leading ``table_name`` column is added.
    """
    out = _missing_long(df).select(
        "cols",
        "values",
        F.try_divide(F.col("values") * 100.0, F.col("__rows")).alias("percent_of_missing"),
    )
    if positive_only:
        out = out.where(F.col("values") > 0)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def sparse_column_report(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per column: ``cols``, ``missing_fraction`` (NULL when empty), ``kept``.

    A column is kept when its missing fraction is at most ``threshold``; an
    empty table gives no evidence against any column, so all are kept.
    """
    frac = F.try_divide(F.col("values").cast("double"), F.col("__rows"))
    return _missing_long(df).select(
        "cols",
        frac.alias("missing_fraction"),
        F.coalesce(frac <= F.lit(threshold), F.lit(True)).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Drop columns missing in more than ``threshold`` of rows.

    Returns (report, trimmed table). The report is one row per column, so
    collecting it to decide what to drop is bounded by the schema width.
    """
    report = sparse_column_report(df, threshold).cache()
    dropped = [r["cols"] for r in report.where(~F.col("kept")).select("cols").collect()]
    return report, df.drop(*dropped)


class CleaningAudit:
    """Row counts before and after cleaning steps, filled by whatever action runs the plan.

    ``mark`` attaches an observation (a row count computed alongside the
    query, no extra pass) at a point of the pipeline; ``step`` names the
    transition between two marks. After an action (for example the write of
    the cleaned table), ``report`` returns one row per step.
    """

    def __init__(self) -> None:
        self._marks: dict[str, Observation] = {}
        self._steps: list[tuple[str, str, str]] = []

    def mark(self, df: DataFrame, label: str) -> DataFrame:
        obs = Observation(label)
        self._marks[label] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def step(self, name: str, before: str, after: str) -> None:
        self._steps.append((name, before, after))

    def rows(self) -> list[tuple[str, int, int, int]]:
        out = []
        for name, before, after in self._steps:
            rows_in = int(self._marks[before].get["rows"])
            rows_out = int(self._marks[after].get["rows"])
            out.append((name, rows_in, rows_out, rows_in - rows_out))
        return out

    def report(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("step", T.StringType()),
                T.StructField("rows_in", T.LongType()),
                T.StructField("rows_out", T.LongType()),
                T.StructField("rows_dropped", T.LongType()),
            ]
        )
        return spark.createDataFrame(self.rows(), schema)
