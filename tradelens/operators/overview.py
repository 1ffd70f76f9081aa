"""Bloc overview: totals, series, matrix, turnover, shares, growth and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import ratio
from tradelens.operators.common import by_side, grid, sum_value
from tradelens.operators.dims import member_grid, members_of
from tradelens.operators.indicators import cagr, growth_aggregates, growth_columns


def yearly_totals(fact: DataFrame) -> DataFrame:
    """Intra-bloc trade per year, each flow counted once."""
    return fact.groupBy("year").agg(sum_value())


def exporter_series(fact: DataFrame) -> DataFrame:
    """Yearly intra-bloc exports of every member; years without rows stay absent."""
    return fact.groupBy("year", "exporter").agg(sum_value())


def trade_matrix(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Whole-period exporter-by-importer totals in long form, n * n cells.

    Cells without fact rows (normally the diagonal) are NULL. The long form
    stays narrow however large the membership; pivot it for display.
    """
    totals = fact.groupBy("exporter", "importer").agg(sum_value())
    return member_grid(members).join(totals, ["exporter", "importer"], "left")


def member_turnover(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Exports plus imports of each member over the whole period, with map attributes.

    A self-flow counts on both sides; a member without any fact row keeps
    its row with NULL turnover.
    """
    turnover = by_side(fact).groupBy(F.col("country").alias("iso3")).agg(F.sum("value").alias("turnover"))
    return (members.select("iso3", F.col("member_name").alias("name"), "lat", "lon",
                           F.col("accession").cast("int").alias("accession"))
            .join(turnover, "iso3", "left"))


def turnover_share(turnover: DataFrame) -> DataFrame:
    """Each member's share of summed turnover (twice the bloc total)."""
    t = turnover.where(F.col("turnover").isNotNull())
    return t.select("iso3", (ratio("turnover", F.sum("turnover").over(Window.partitionBy())) * 100.0)
                    .alias("share_pct"))


def member_cagr(fact: DataFrame) -> DataFrame:
    """Growth of each member's yearly turnover; members with an undefined rate are dropped."""
    series = by_side(fact, "year").groupBy(F.col("country").alias("iso3"), "year").agg(F.sum("value").alias("value"))
    return cagr(series, ["iso3"]).where(F.col("cagr_pct").isNotNull()).select("iso3", "cagr_pct")


def bloc_summary(fact: DataFrame, members: DataFrame) -> DataFrame:
    """One row: total, cagr_pct of the yearly totals, active and possible ordered pairs.

    Active pairs are distinct (exporter, importer) with any row, a member
    paired with itself included; possible pairs are n * (n - 1).
    """
    per_pair_year = fact.groupBy("year", "exporter", "importer").agg(sum_value())
    first_year_of_pair = F.row_number().over(Window.partitionBy("exporter", "importer").orderBy("year")) == 1
    yearly = (per_pair_year.withColumn("_new", F.when(first_year_of_pair, 1).otherwise(0))
              .groupBy("year").agg(F.sum("value").alias("value"), F.sum("_new").alias("_new")))
    headline = yearly.agg(F.sum("value").alias("total"), F.sum("_new").alias("active_pairs"),
                          *growth_aggregates()).select("total", "active_pairs", *growth_columns())
    n = members_of(members).agg(F.count("*").alias("_members"))
    return (grid(headline, n)
            .select(F.coalesce("total", F.lit(0.0)).alias("total"), "cagr_pct",
                    F.coalesce(F.col("active_pairs"), F.lit(0)).cast("long").alias("active_pairs"),
                    (F.col("_members") * (F.col("_members") - 1)).cast("long").alias("possible_pairs")))


def member_ranking(fact: DataFrame) -> DataFrame:
    """Members ranked by whole-period exports and, separately, imports; rank 1 is the largest."""
    totals = by_side(fact).groupBy("side", "country").agg(F.sum("value").alias("value"))
    w = Window.partitionBy("side").orderBy(F.desc("value"), F.asc("country"))
    return totals.withColumn("rank", F.row_number().over(w))

