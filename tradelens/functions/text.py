"""Display texts for money and signed percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.numbers import as_col


def usd_text(value: Column | str) -> Column:
    """Compact dollars: 'US$ 1,500.0 bi' from 1e9, 'US$ 2.5 mi' from 1e6, else whole.

    The scale is chosen by absolute value and the sign is kept.
    ``format_number`` rounds half-even on the exact binary value.
    """
    v = as_col(value).cast("double")
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= 1e9, F.concat(F.lit("US$ "), F.format_number(v / 1e9, 1), F.lit(" bi")))
            .when(a >= 1e6, F.concat(F.lit("US$ "), F.format_number(v / 1e6, 1), F.lit(" mi")))
            .otherwise(F.concat(F.lit("US$ "), F.format_number(v, 0))))


def signed_pct_text(pct: Column | str) -> Column:
    """A percentage with explicit sign and one decimal: '+12.3%', '-inf%'.

    ``format_string('%+.1f')`` rounds the shortest decimal form half-up, so
    the magnitude goes through ``format_number`` instead.
    """
    p = as_col(pct).cast("double")
    sign = F.when(p < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = (F.when(F.abs(p) == float("inf"), F.lit("inf"))
                 .otherwise(F.regexp_replace(F.format_number(F.abs(p), 1), ",", "")))
    return F.when(p.isNotNull(), F.concat(sign, magnitude, F.lit("%")))
