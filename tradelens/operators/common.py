"""Small helpers shared by the operators: sides, top-k and grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import value_or_zero

SIDES = ("exporter", "importer")


def by_side(fact: DataFrame, *extra: str) -> DataFrame:
    """Each fact row once per side: (side, country, partner, extra..., value).

    For side 'exporter' the country is the exporter and the partner the
    importer; for 'importer' the other way round. One scan feeds both sides
    through ``explode``, so a self-flow counts on both sides.
    """
    sides = F.array(
        F.struct(F.lit("exporter").alias("side"), F.col("exporter").alias("country"),
                 F.col("importer").alias("partner")),
        F.struct(F.lit("importer").alias("side"), F.col("importer").alias("country"),
                 F.col("exporter").alias("partner")),
    )
    return (fact.select(F.explode(sides).alias("_s"), *extra, value_or_zero("value").alias("value"))
            .select("_s.side", "_s.country", "_s.partner", *extra, "value"))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, ranked from 1.

    Spark plans this as a window group limit, so each partition keeps only
    its own top ``k`` per group before the final ranking.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """All combinations of two bounded dimension tables.

    Used only where the combinations are the output's grain (member by
    member, member by year, flow by year) and both sides are small,
    fixed-size dimensions, never trade rows.
    """
    return left.crossJoin(right)


def sum_value(col: str = "value", alias: str = "value") -> Column:
    """Sum of a value column with NULL read as 0."""
    return F.sum(value_or_zero(col)).alias(alias)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    For derived lookups whose size Spark cannot estimate (a join's estimate
    is the product of its inputs): the check reads at most ``max_rows + 1``
    rows; beyond the bound the table is returned unmarked and the planner
    picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
