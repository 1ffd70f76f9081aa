"""Figures of every year range a user can select, from one table of yearly sums.

A range is any first_year <= last_year, both years of the table. Yearly sums are
small (members x products x years), so each is counted once in every range that
covers it: one join with the ranges and one grouped sum serve them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import chapter, ratio
from tradelens.operators.bilateral import bilateral_balance
from tradelens.operators.common import by_side, top_k
from tradelens.operators.flows import pair_flows
from tradelens.operators.indicators import growth_aggregates, growth_columns

RANGE = ["first_year", "last_year"]
#: Chapter of rows that hold all products together.
ALL = "ALL"


def year_ranges(yearly: DataFrame) -> DataFrame:
    """The ranges of the table's years, one row for each year that a range covers."""
    years = yearly.select("year").where("year is not null").distinct()
    first, last = years.withColumnRenamed("year", "first_year"), years.withColumnRenamed("year", "last_year")
    ranges = first.join(last, F.col("first_year") <= F.col("last_year"))
    return ranges.join(years, F.col("year").between(F.col("first_year"), F.col("last_year")))


def in_ranges(yearly: DataFrame) -> DataFrame:
    """Each row once in every range that covers its year, with first_year and last_year.

    The ranges are broadcast: n years have n * (n + 1) * (n + 2) / 6 rows, 171,700 for a century.
    """
    return yearly.join(F.broadcast(year_ranges(yearly)), "year")


def overview_periods(sums: DataFrame) -> DataFrame:
    """Exports, imports, turnover, share, growth and ranks of every member in every range.

    ``sums`` holds year, exporter, importer and value. Members without a row in
    a range are left out of it; a self-flow counts on both sides. Ranks compare
    amounts to the cent, ties by iso3.
    """
    side = F.col("side") == "exporter"
    yearly = (by_side(sums, "year").groupBy("year", F.col("country").alias("iso3"))
              .agg(F.sum(F.when(side, F.col("value")).otherwise(0.0)).alias("exports"),
                   F.sum(F.when(side, 0.0).otherwise(F.col("value"))).alias("imports"))
              .withColumn("value", F.col("exports") + F.col("imports")))
    totals = (in_ranges(yearly).groupBy(*RANGE, "iso3")
              .agg(F.sum("exports").alias("exports"), F.sum("imports").alias("imports"), *growth_aggregates())
              .withColumn("cagr_pct", growth_columns()[-1])
              .withColumn("turnover", F.col("exports") + F.col("imports")))
    members = Window.partitionBy(*RANGE)

    def rank(amount: str):
        return F.row_number().over(members.orderBy(F.desc(F.round(amount, 2)), "iso3")).alias(f"{amount[:-1]}_rank")

    return totals.select(*RANGE, "iso3", "exports", "imports", "turnover",
                         (ratio("turnover", F.sum("turnover").over(members)) * 100.0).alias("share_pct"), "cagr_pct",
                         rank("exports"), rank("imports"))


def _leading(baskets: DataFrame, by: list[str], k: int, *extra) -> DataFrame:
    """The k largest products of each basket, with figures of the whole basket beside them."""
    basket = Window.partitionBy(*by)
    whole = (baskets.where(F.col("value") > 0)
             .withColumn("_total", F.sum("value").over(basket))
             .withColumn("n_products", F.count("*").over(basket))
             .withColumns({c: expr.over(basket) for c, expr in extra}))
    return (top_k(whole, by, [F.desc(F.round("value", 2)), F.asc("product")], k)
            .withColumn("share_pct", F.col("value") / F.col("_total") * 100.0))


def basket_periods(sums: DataFrame, k: int = 20) -> DataFrame:
    """Each member's ``k`` largest products and whole-basket concentration in every range.

    Both sides and both product levels come from the same yearly sums; only
    sums above 0 belong to a basket. n_products and hhi describe the whole
    basket. Products tie when equal to the cent.
    """
    codes = by_side(sums, "year", "hs6").groupBy("year", "side", "country", "hs6").agg(F.sum("value").alias("value"))
    chapters = (codes.groupBy("year", "side", "country", chapter("hs6").alias("product"))
                .agg(F.sum("value").alias("value")).withColumn("level", F.lit("hs2")))
    both = chapters.unionByName(codes.withColumnRenamed("hs6", "product").withColumn("level", F.lit("hs6")))
    by = ["level", *RANGE, "side", "country"]
    baskets = both.join(F.broadcast(year_ranges(sums)), "year").groupBy(*by, "product").agg(F.sum("value").alias("value"))
    squares = ("_squares", F.sum(F.col("value") * F.col("value")))
    return (_leading(baskets, by, k, squares)
            .select(*by, "rank", "product", "value", "share_pct", "n_products",
                    (F.col("_squares") / (F.col("_total") * F.col("_total"))).alias("hhi")))


def bilateral_periods(sums: DataFrame) -> DataFrame:
    """Trade each way, balance and asymmetry of every pair, chapter and range, and of all products together."""
    yearly = (pair_flows(sums.withColumn("qty", F.lit(None).cast("double")))
              .groupBy("a", "b", "direction", "year", chapter("hs6").alias("chapter"))
              .agg(F.sum("value").alias("value"))
              .withColumn("chapter", F.explode(F.array("chapter", F.lit(ALL)))))
    spread = yearly.join(F.broadcast(year_ranges(sums)), "year")
    return bilateral_balance(spread, ["a", "b", "chapter", *RANGE])


def bilateral_basket_periods(sums: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest products that one member sells another, by chapter and range.

    Level 'hs6' ranks six-digit codes within each chapter and within 'ALL',
    level 'hs2' ranks chapters within 'ALL'.
    """
    pair = [*RANGE, "exporter", "importer"]
    yearly = (sums.where(F.col("exporter") != F.col("importer"))
              .groupBy("year", "exporter", "importer", "hs6").agg(F.sum("value").alias("value")))
    codes = (yearly.join(F.broadcast(year_ranges(sums)), "year")
             .groupBy(*pair, "hs6").agg(F.sum("value").alias("value")))
    chapters = (codes.groupBy(*pair, chapter("hs6").alias("product")).agg(F.sum("value").alias("value"))
                .select(F.lit("hs2").alias("level"), *pair, F.lit(ALL).alias("chapter"), "product", "value"))
    products = codes.select(F.lit("hs6").alias("level"), *pair, F.explode(F.array(chapter("hs6"), F.lit(ALL)))
                            .alias("chapter"), F.col("hs6").alias("product"), "value")
    by = ["level", *pair, "chapter"]
    return (_leading(chapters.unionByName(products), by, k)
            .select(*by, "rank", "product", "value", "share_pct", "n_products"))
