"""Column expressions: JVM-side, codegen-friendly building blocks."""

from starmart.functions.casting import truncate_to
from starmart.functions.dates import (
    iso_week,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_date,
    week_start,
)
from starmart.functions.keys import date_key, stable_key
from starmart.functions.missing import col, is_missing, missing_flags
from starmart.functions.text import normalize_name

__all__ = [
    "col",
    "date_key",
    "is_missing",
    "iso_week",
    "missing_flags",
    "normalize_name",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "sas_date",
    "stable_key",
    "truncate_to",
    "week_start",
]
