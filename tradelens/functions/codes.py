"""Product-code, file-name and white-space expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.numbers import as_col

#: Width of a six-digit product code.
HS6_WIDTH = 6


def pad_code(code: Column | str, width: int = HS6_WIDTH) -> Column:
    """Left-pad a code with '0' to ``width`` characters; longer codes stay whole.

    ``lpad`` alone would cut a seven-character code, so it only applies to
    shorter codes.
    """
    c = as_col(code)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def chapter(hs6: Column | str) -> Column:
    """The two-digit chapter (HS2) of a six-digit code."""
    return F.substring(as_col(hs6), 1, 2)


def product_at(hs6: Column | str, level: str) -> Column:
    """The product code at ``level``: 'hs2' for the chapter, 'hs6' for the code, 'all' for one basket of everything."""
    if level == "all":
        return F.lit("")
    if level == "hs2":
        return chapter(hs6)
    if level == "hs6":
        return as_col(hs6)
    raise ValueError(f"level must be 'hs2', 'hs6' or 'all', not {level!r}")


def _all_digits(text: Column) -> Column:
    return F.translate(text, "0123456789", "") == ""


def year_from_file_name(file_name: Column | str) -> Column:
    """The four digits after '_y' in a flow file's name, as an integer.

    The first '_y' is tried with plain string functions; only names where
    it is not followed by four digits fall back to a regular expression,
    which finds the first '_y' that is.
    """
    name = as_col(file_name)
    at = F.instr(name, "_y")
    four = F.substring(name, at + 2, 4)
    fast = F.when((at > 0) & (F.length(four) == 4) & _all_digits(four), four.cast("int"))
    digits = F.regexp_extract(name, r"_y([0-9]{4})", 1)
    return F.coalesce(fast, F.when(digits != "", digits.cast("int")))


def trim_ws(text: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` strips spaces only)."""
    return F.regexp_replace(as_col(text), r"(?U)^\s+|\s+$", "")


def is_ascii_digits(text: Column | str, min_len: int, max_len: int) -> Column:
    """True when the text is ``min_len`` to ``max_len`` ASCII digits."""
    return as_col(text).rlike(rf"^[0-9]{{{min_len},{max_len}}}\z")
