"""Data-quality checks that return verdicts as DataFrames instead of printing them.

Null and emptiness checks for one table are fused into a single aggregate
pass; schema checks compare metadata only and never touch the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import missing_flags


class QualityCheckFailed(RuntimeError):
    """Raised by ``require_passed`` when a check fails."""


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``observed`` row count, ``passed`` = count > 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("observed")).select(
            F.lit(name).alias("table_name"), "observed", (F.col("observed") > 0).alias("passed")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per column: missing count, whether it is required, and the verdict.

    Missing means NULL, or NaN in floating columns. Only required columns can fail.
    """
    flags = missing_flags(df)
    wide = df.agg(*[F.count_if(flag).alias(f"__m{i}") for i, flag in enumerate(flags.values())])
    req = set(required)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"__m{i}").alias("observed"),
                    F.lit(name in req).alias("required"),
                )
                for i, name in enumerate(flags)
            ]
        )
    )
    out = wide.select(rows.alias("__r")).select("__r.*")
    return out.withColumn("passed", (F.col("observed") == 0) | ~F.col("required"))


SCHEMA_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_differences(actual: Sequence[str], declared: Sequence[str]) -> list[tuple[str, str]]:
    """(column, status) for the union of names: 'ok', 'missing' (declared only) or
    'unexpected' (actual only). Names compare case-sensitively; order is ignored."""
    a, d = set(actual), set(declared)
    out = [(c, "ok") for c in declared if c in a]
    out += [(c, "missing") for c in declared if c not in a]
    out += [(c, "unexpected") for c in actual if c not in d]
    return out


def check_schema(
    spark: SparkSession, tables: Mapping[str, DataFrame], declared: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row per table and column name in the union of declared and actual names."""
    rows = [
        (name, column, status)
        for name, df in tables.items()
        for column, status in schema_differences(df.columns, declared[name])
    ]
    return spark.createDataFrame(rows, SCHEMA_STATUS)


QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _table_checks(
    name: str, df: DataFrame, contract: Sequence[str] | None, required: Sequence[str]
) -> DataFrame:
    """'not_empty' and per-column 'nulls' verdicts of one table in one aggregate pass."""
    present = [c for c in (contract or []) if c in df.columns]
    flags = missing_flags(df, present)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(flag).alias(f"__m{i}") for i, flag in enumerate(flags.values())],
    )
    req = set(required)
    entries = [
        F.struct(
            F.lit("not_empty").alias("check_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("__rows").alias("observed"),
            (F.col("__rows") > 0).alias("passed"),
        )
    ]
    for c in contract or []:
        if c in flags:
            observed = F.col(f"__m{present.index(c)}")
            passed = (observed == 0) | F.lit(c not in req)
        else:
            observed = F.lit(None).cast("bigint")
            passed = F.lit(c not in req)
        entries.append(
            F.struct(
                F.lit("nulls").alias("check_name"),
                F.lit(c).alias("column_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("__r")).select(
        F.lit(name).alias("table_name"), "__r.*"
    )


def quality_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    contracts: Mapping[str, Sequence[str]],
    required: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Emptiness, null and schema verdicts for each table against its column contract.

    Rows: (table_name, check_name, column_name, observed, passed). 'schema'
    observed counts contract columns absent plus actual columns not in the
    contract; a table with no contract gets one failing 'schema' row with
    NULL observed.
    """
    schema_rows = []
    for name, df in tables.items():
        contract = contracts.get(name)
        if contract is None:
            schema_rows.append((name, "schema", None, None, False))
            continue
        diffs = [s for _, s in schema_differences(df.columns, contract) if s != "ok"]
        schema_rows.append((name, "schema", None, len(diffs), not diffs))
    parts = [
        _table_checks(name, df, contracts.get(name), required.get(name, ()))
        for name, df in tables.items()
    ]
    parts.append(spark.createDataFrame(schema_rows, QUALITY_REPORT))
    return reduce(DataFrame.unionByName, parts)


def require_passed(report: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` listing every failed verdict of a report."""
    failed = report.where(~F.coalesce(F.col("passed"), F.lit(False))).collect()
    if failed:
        lines = ", ".join(
            f"{r['table_name']}.{r['check_name']}({r['column_name']})={r['observed']}" for r in failed
        )
        raise QualityCheckFailed(f"quality checks failed: {lines}")
