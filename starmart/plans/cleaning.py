"""Cleaning recipes for the three raw inputs.

Each recipe is a pure DataFrame -> DataFrame function. Passing a
``CleaningAudit`` records rows before and after each step alongside the
query that eventually runs, without extra counting passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.profiling import CleaningAudit
from starmart.operators.rows import (
    dedup_by_key,
    dedup_rows,
    drop_empty_rows,
    drop_missing_all,
    drop_missing_any,
    latest_by_key,
)
from starmart.schemas import ARRIVAL_SPARSE_COLUMNS, column_names, CLEAN_ARRIVALS

TEMPERATURE_KEY = ("dt", "City", "Country")
TEMPERATURE_ORDER = ("AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude")

DEMOGRAPHICS_KEY = ("City", "State", "StateCode", "Race")
DEMOGRAPHICS_MEASURES = (
    "MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize",
)
DEMOGRAPHICS_ORDER = (
    "MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
    "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize", "Count",
)


def _mark(audit: CleaningAudit | None, df: DataFrame, label: str) -> DataFrame:
    return audit.mark(df, label) if audit is not None else df


def clean_arrivals(raw: DataFrame, audit: CleaningAudit | None = None) -> DataFrame:
    """Drop occup, entdepu and insnum, then rows empty in every remaining column,
    then exact repeats (NULL equals NULL, NaN equals NaN).

    Records sharing a ``cicid`` but differing elsewhere all stay. Idempotent.
    """
    df = _mark(audit, raw, "arrivals_raw")
    df = drop_empty_rows(df.drop(*ARRIVAL_SPARSE_COLUMNS))
    df = _mark(audit, df, "arrivals_non_empty")
    df = _mark(audit, dedup_rows(df), "arrivals_clean")
    if audit is not None:
        audit.step("arrivals_drop_empty", "arrivals_raw", "arrivals_non_empty")
        audit.step("arrivals_dedup", "arrivals_non_empty", "arrivals_clean")
    return df


def clean_arrivals_by_id(raw: DataFrame) -> DataFrame:
    """Variant: drop the sparse columns and keep exactly one record per ``cicid``.

    Records without a ``cicid`` go; among versions the first by the other 24
    columns in source order (ascending, NULLs last) stays.
    """
    df = drop_missing_any(raw.drop(*ARRIVAL_SPARSE_COLUMNS), ["cicid"])
    order = [c for c in column_names(CLEAN_ARRIVALS) if c != "cicid"]
    return dedup_by_key(df, ["cicid"], order)


def latest_arrival_versions(clean: DataFrame) -> DataFrame:
    """One record per ``cicid``: the latest ``dtadfile`` (NULL oldest), remaining ties
    by the other columns ascending with NULLs last.

    The result does not depend on the order or batching of the input, so
    merging batches one after another gives the same table as one pass.
    """
    df = drop_missing_any(clean, ["cicid"])
    order = [c for c in df.columns if c not in ("cicid", "dtadfile")]
    return latest_by_key(df, ["cicid"], "dtadfile", order)


def upsert_arrival_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge re-sent records into a table keyed by ``cicid``: the latest version wins."""
    return latest_arrival_versions(current.unionByName(incoming))


def clean_temperatures(raw: DataFrame, audit: CleaningAudit | None = None) -> DataFrame:
    """Drop readings without a temperature, then keep one per (dt, City, Country).

    The survivor is the first by temperature, uncertainty, latitude and
    longitude (ascending, NULLs last). Text keys compare exactly.
    """
    df = _mark(audit, raw, "temperatures_raw")
    df = _mark(audit, drop_missing_any(df, ["AverageTemperature"]), "temperatures_measured")
    df = dedup_by_key(df, TEMPERATURE_KEY, TEMPERATURE_ORDER)
    df = _mark(audit, df, "temperatures_clean")
    if audit is not None:
        audit.step("temperatures_drop_missing", "temperatures_raw", "temperatures_measured")
        audit.step("temperatures_dedup", "temperatures_measured", "temperatures_clean")
    return df


def clean_demographics(
    raw: DataFrame, how: str = "any", audit: CleaningAudit | None = None
) -> DataFrame:
    """Drop rows missing ``how`` ('any' or 'all') of the five city measures, then keep
    one row per (City, State, StateCode, Race), the first by the measures ascending."""
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    df = _mark(audit, raw, "demographics_raw")
    drop = drop_missing_any if how == "any" else drop_missing_all
    df = _mark(audit, drop(df, DEMOGRAPHICS_MEASURES), "demographics_measured")
    df = dedup_by_key(df, DEMOGRAPHICS_KEY, DEMOGRAPHICS_ORDER)
    df = _mark(audit, df, "demographics_clean")
    if audit is not None:
        audit.step("demographics_drop_missing", "demographics_raw", "demographics_measured")
        audit.step("demographics_dedup", "demographics_measured", "demographics_clean")
    return df
