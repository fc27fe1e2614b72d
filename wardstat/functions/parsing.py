"""Rules for reading the text fields of delivered CSV lines.

All rules are built-in column expressions: regular-expression guards in front of `try_*` casts, so
a bad value becomes a flag or a null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.schema import DATE_LAYOUTS, MAX_TEXT_LENGTH, NULL_TOKENS

# A plain decimal number: optional sign, digits, optional fraction. No exponent, grouping or unit.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A whole number, as a patient key is written.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def c_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the field is null or exactly one of the NULL tokens."""
    c = c_(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def unblank(c: str | Column) -> Column:
    """The field's text, or null when it is blank."""
    c = c_(c)
    return F.when(~is_blank(c), c)


def parse_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd or M/d/yyyy; null for blank or other text.

    No NULL token matches a date layout, so the raw text is tested directly.
    """
    c = c_(c)
    return F.coalesce(
        *[F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for pattern, fmt in DATE_LAYOUTS]
    )


def bad_date(c: str | Column) -> Column:
    """Text that is neither blank nor a parseable date."""
    return parse_date(c).isNull() & ~is_blank(c)


def decimal_value(c: str | Column) -> Column:
    """The field as a decimal, or null when blank or not a plain decimal number."""
    c = c_(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,10)"))


def amount_value(c: str | Column) -> Column:
    """An amount rounded half away from zero to a 32-bit integer; null when blank, bad or out of range."""
    # Digits past the tenth are cut, not rounded, so that the amount is rounded once.
    r = F.round(decimal_value(F.regexp_replace(c_(c), r"([.][0-9]{10})[0-9]+$", "$1")), 0)
    return F.when((r >= F.lit(INT_MIN)) & (r <= F.lit(INT_MAX)), r.cast("int"))


def rating_value(c: str | Column) -> Column:
    return decimal_value(c).cast("float")


def bad_number(c: str | Column, amount: bool) -> Column:
    """Text that is not blank and either no decimal number or, for amounts, outside 32 bits."""
    parsed = amount_value(c) if amount else decimal_value(c)
    return parsed.isNull() & ~is_blank(c)


def key_value(c: str | Column) -> Column:
    """The patient key as a 64-bit integer; null when blank or not an integer that fits."""
    c = c_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def too_long(c: str) -> Column:
    """Text longer than its column allows (characters). NULL tokens are shorter than any limit."""
    return F.coalesce(F.length(F.col(c)) > F.lit(MAX_TEXT_LENGTH[c]), F.lit(False))


def normalized_header_name(name: str | Column) -> Column:
    """A header name as a column name: trimmed, lower-cased, spaces turned to underscores."""
    return F.regexp_replace(F.lower(F.trim(c_(name))), " ", "_")
