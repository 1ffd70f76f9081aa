"""Row-level flow operators: typing, slicing and pair tagging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import chapter, pad_code, parse_decimal


def normalize_flows(raw: DataFrame) -> DataFrame:
    """Raw flows to typed flows: year, exporter_code, importer_code, hs6, value, qty.

    Product codes are padded to six characters (longer codes stay whole),
    values move from thousands to US dollars, and quantities that are empty,
    'NA' or not numbers become NULL. No row is dropped or merged.
    """
    return raw.select(
        F.col("year").cast("int").alias("year"),
        F.col("i").cast("int").alias("exporter_code"),
        F.col("j").cast("int").alias("importer_code"),
        pad_code("k").alias("hs6"),
        (F.col("v").cast("double") * 1000.0).alias("value"),
        parse_decimal("q").alias("qty"),
    )


def _members_filter(df: DataFrame, column: str, members: DataFrame | Iterable[str] | None) -> DataFrame:
    if members is None:
        return df
    if isinstance(members, DataFrame):
        keys = members.select(F.col(members.columns[0]).alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin(list(members)))


def slice_flows(fact: DataFrame, years: tuple[int, int] | int | None = None,
                countries: DataFrame | Iterable[str] | None = None,
                partners: DataFrame | Iterable[str] | None = None,
                side: str = "exporter") -> DataFrame:
    """Select fact rows by inclusive year range, countries on ``side`` and partners.

    ``countries`` and ``partners`` are iso3 lists or one-column DataFrames;
    the partner is the other end of the flow. The year filter reaches the
    Parquet scan, and on a stored star it prunes year folders.
    """
    other = "importer" if side == "exporter" else "exporter"
    out = fact
    if isinstance(years, int):
        out = out.where(F.col("year") == years)
    elif years is not None:
        out = out.where(F.col("year").between(years[0], years[1]))
    out = _members_filter(out, side, countries)
    return _members_filter(out, other, partners).select(*fact.columns)


def in_chapter(fact: DataFrame, code: str | None) -> DataFrame:
    """The fact rows of one two-digit chapter, or all of them without a ``code``."""
    return fact if code is None else fact.where(chapter("hs6") == code)


def pair_flows(fact: DataFrame, code: str | None = None) -> DataFrame:
    """Fact rows between two distinct members, keyed by the unordered pair.

    ``a`` < ``b`` in code-point order; ``direction`` is 'a_to_b' when the
    exporter is ``a``. Self-flows never appear. ``code`` keeps one chapter.
    """
    a = F.least("exporter", "importer")
    b = F.greatest("exporter", "importer")
    return (in_chapter(fact, code).where(F.col("exporter") != F.col("importer"))
            .select(a.alias("a"), b.alias("b"),
                    F.when(F.col("exporter") == a, "a_to_b").otherwise("b_to_a").alias("direction"),
                    "year", "exporter", "importer", "hs6", "value", "qty"))
