"""Column functions that read numbers and flags out of exported sheet text.

All of them are plain Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the lenient reader keeps: digits, exponent letters, signs and the point.
LENIENT_KEEP = "[^0-9eE+.-]"
# A plain decimal number: optional sign, digits with at most one point (digits on at
# least one side of it), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Flag spellings read as true and as false (compared lower-cased, exactly).
TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0", "no"]
# Days in one month of the horizon grid.
DAYS_PER_MONTH = 30.4375


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_decimal(text: Column) -> Column:
    """Double of ``text`` when it is a plain decimal number, else null.

    ``regexp_extract`` yields the whole text on a match and ``''`` otherwise, and ``''``
    does not cast, so the text is scanned once per row.
    """
    return F.regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double")


def lenient_number(c: str | Column) -> Column:
    """Delete every character but digits, ``e E + - .``, then read a decimal number.

    ``'80 %'`` is 80, ``'G2'`` is 2, ``'1e3'`` is 1000; ``'Grade 2'`` (the ``e`` stays),
    ``'70-80'`` and ``'n/a'`` are null. Numeric input is read through its text form.
    """
    stripped = F.regexp_replace(_col(c).cast("string"), LENIENT_KEEP, "")
    return _parse_decimal(stripped)


def strict_number(c: str | Column) -> Column:
    """Read a value that, with surrounding spaces removed, is entirely a decimal number."""
    return _parse_decimal(F.trim(_col(c).cast("string")))


def is_strict_number(c: str | Column) -> Column:
    """True when the trimmed text is entirely a decimal number."""
    return F.coalesce(F.trim(_col(c).cast("string")).rlike(DECIMAL_PATTERN), F.lit(False))


def to_boolean(c: str | Column) -> Column:
    """Flag parser: lower-cased text exactly ``true/1/yes`` or ``false/0/no``; else null."""
    low = F.lower(_col(c).cast("string"))
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def months_to_days(c: str | Column | int | float) -> Column:
    """Horizon in months to days, at 30.4375 days a month."""
    base = F.lit(c) if isinstance(c, (int, float)) else _col(c)
    return base * F.lit(DAYS_PER_MONTH)


def nan_to_null(c: str | Column) -> Column:
    """Missing is null: NaN doubles become null so comparisons treat them as unknown."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def lenient_field(df, name: str) -> Column:
    """``lenient_number`` of column ``name`` of ``df``, short-cut for numeric columns.

    A numeric column's text form reads back as the same number, so it is only cast
    (NaN and infinities, whose text forms do not parse, become null).
    """
    from pyspark.sql import types as T

    from cohortspark.functions.names import col_of

    dtype = df.schema[name].dataType
    c = col_of(name)
    if isinstance(dtype, T.NumericType) and not isinstance(dtype, T.DecimalType):
        x = c.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return lenient_number(c)
