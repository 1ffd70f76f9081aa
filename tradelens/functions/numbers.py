"""Numeric expressions: lenient parsing, null-safe ratios and sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number as written in a flow file: optional sign, digits with an
#: optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: Column | str) -> Column:
    """True when trimmed text is a decimal number (:data:`DECIMAL_PATTERN`).

    Checked without a regular expression: only digits, sign, point and
    exponent characters may occur, and the text must parse as a double.
    """
    t = F.trim(as_col(text))
    return (F.translate(t, "0123456789.+-eE", "") == "") & t.try_cast("double").isNotNull()


def parse_decimal(text: Column | str) -> Column:
    """Parse text as a decimal number; null when empty, 'NA' or not a number."""
    t = F.trim(as_col(text))
    return F.when(F.translate(t, "0123456789.+-eE", "") == "", t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL, since NaN would sort above every number."""
    col = as_col(c)
    return F.when(~F.isnan(col), col)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision; NULL when den is 0 or either side is NULL."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def value_or_zero(c: Column | str = "value") -> Column:
    """The value with NULL read as 0, so that sums of missing values are 0."""
    return F.coalesce(as_col(c).cast("double"), F.lit(0.0))
