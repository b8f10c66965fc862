"""Code and value normalisation.

Source extracts do not normalise their codes: expect trailing blanks and lower
case.  Jobs compare codes after ``code()``; values are never rewritten in
place, so outputs can still show them as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a landed file uses for "no value"; these read as null.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Timestamp used for "never" by the history and usage audits.
NEVER = "1900-01-01 00:00:00"

# The open end of an effective-dated span.
OPEN_END = "9999-12-31 00:00:00"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """Blank-trimmed, upper-cased code for comparisons."""
    return F.upper(F.trim(col_of(c)))


def missing_to_null(c) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def as_int(c) -> Column:
    """Text read as a 32-bit integer (blanks, leading zeros and a sign allowed); else null."""
    return F.trim(col_of(c)).try_cast("int")


def never() -> Column:
    return F.lit(NEVER).cast("timestamp_ntz")


def ts_lit(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")
