"""Parsing rules for the landed drug-product file.

The functions take text columns whose missing-value tokens have already been
read as null (see ``codes.missing_to_null``), so each rule is applied once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions.codes import col_of

# MM/DD/YYYY, one-digit month or day allowed.
DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
INTEGER_SHAPE = r"^[+-]?\d+$"


def parse_us_date(text) -> Column:
    """Midnight of an ``MM/DD/YYYY`` real calendar date; null otherwise."""
    t = col_of(text)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "M/d/yyyy")).cast("timestamp_ntz")


def bad_date(text) -> Column:
    """Non-null text that is not a real ``MM/DD/YYYY`` date."""
    t = col_of(text)
    return t.isNotNull() & F.coalesce(~t.rlike(DATE_SHAPE) | F.try_to_date(t, "M/d/yyyy").isNull(), F.lit(True))


def implied_decimal(text, scale: int = 3, precision: int = 10) -> Column:
    """Integer text in units of 10^-scale as ``decimal(precision, scale)``; null when it is not
    an integer or does not fit."""
    t = F.trim(col_of(text))
    whole = F.when(t.rlike(INTEGER_SHAPE), t).try_cast("decimal(38,0)")
    whole = F.when(F.abs(whole) < 10 ** precision, whole).cast(f"decimal({precision},0)")
    return (whole / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})")


def bad_decimal(text, scale: int = 3, precision: int = 10) -> Column:
    t = col_of(text)
    return t.isNotNull() & implied_decimal(t, scale, precision).isNull()
