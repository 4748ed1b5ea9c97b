"""Date conversions used by the arrival records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS counts days from 1960-01-01. Day numbers outside [SAS_MIN_DAY, SAS_MAX_DAY]
# fall outside the years 1 to 9999 that a DATE can hold.
SAS_EPOCH = _dt.date(1960, 1, 1)
SAS_MIN_DAY = -715509
SAS_MAX_DAY = 2936549


def sas_date(c: Column | str) -> Column:
    """SAS day number (double) -> DATE: epoch plus floor(x) days.

    NULL, NaN, infinities and values outside years 1-9999 give NULL. The range
    guard also catches NaN, since NaN compares above every number.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.between(SAS_MIN_DAY, SAS_MAX_DAY),
        F.date_add(F.lit(SAS_EPOCH), F.floor(c).cast("int")),
    )


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (2016-01-01 is week 53)."""
    return F.weekofyear(d)


def week_start(d: Column) -> Column:
    """Monday on or before the date, so weeks spanning a year end stay whole."""
    # dayofweek: Sunday 1 ... Saturday 7; days back to Monday = (dow + 5) % 7.
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def _parse_fixed(c: Column, pattern: str, fmt: str) -> Column:
    return F.when(
        c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    )


def parse_mmddyyyy(c: Column | str) -> Column:
    """Text MMDDYYYY -> DATE; malformed text or impossible dates give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse_fixed(c, r"^[0-9]{8}$", "MMddyyyy")


def parse_yyyymmdd(c: Column | str) -> Column:
    """Text YYYYMMDD -> DATE; malformed text or impossible dates give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse_fixed(c, r"^[0-9]{8}$", "yyyyMMdd")
