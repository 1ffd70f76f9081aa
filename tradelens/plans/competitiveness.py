"""Competitiveness jobs: market share, comparative advantage, intra-industry trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import indicators, rankings
from tradelens.operators.common import by_side, grid
from tradelens.operators.dims import BLOC, members_of
from tradelens.plans.inputs import TradeData

#: Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def market_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's markets resolved to partner members."""
    return TradeData(spark, source_dir).markets


def market_share(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Market shares (of chapters by default) of every member in every market and year."""
    d = TradeData(spark, source_dir)
    if d.star:
        return indicators.market_share(d.fact, d.world_imports, d.markets, level)
    return indicators.market_share_from_flows(d.flows, d.member_map, level)


def market_share_hs6(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-digit market shares of every member in every market and year."""
    return market_share(spark, source_dir, "hs6")


def member_market_share_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's whole-basket share of the rest of the bloc's imports, per year."""
    d = TradeData(spark, source_dir)
    if d.star:
        bloc = d.markets.where(F.col("market") == BLOC)
        return indicators.yearly_changes(indicators.market_share(d.fact, d.world_imports, bloc, "all"))
    return indicators.member_market_share_series(d.flows, d.member_map)


def top_market_share(spark: SparkSession, source_dir: str, k: int = 15, level: str = "hs2") -> DataFrame:
    """The chapters with the highest market share per member, market and year."""
    return rankings.top_market_share(market_share(spark, source_dir, level), k)


def rca(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Revealed comparative advantage (of chapters by default) of every member and year."""
    d = TradeData(spark, source_dir)
    if d.star:
        return indicators.rca(d.world_exports, d.world_totals, level)
    return indicators.rca_from_flows(d.flows, d.member_map, level)


def rca_hs6(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-digit revealed comparative advantage of every member and year."""
    return rca(spark, source_dir, "hs6")


def rca_advantage_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relevant chapters and chapters with an advantage, per member and year."""
    return indicators.rca_advantage_count(rca(spark, source_dir))


def top_rca(spark: SparkSession, source_dir: str, k: int = 15, level: str = "hs2") -> DataFrame:
    """The relevant chapters with the highest comparative advantage."""
    return rankings.top_rca(rca(spark, source_dir, level), k)


def grubel_lloyd(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Intra-industry index (of chapters by default) per member, market and year."""
    d = TradeData(spark, source_dir)
    return indicators.grubel_lloyd(d.fact, d.markets, level)


def grubel_lloyd_hs6(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-digit intra-industry index per member, market and year."""
    return grubel_lloyd(spark, source_dir, "hs6")


def grubel_lloyd_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate intra-industry index at chapter and six-digit level, with bands."""
    d = TradeData(spark, source_dir)
    return indicators.grubel_lloyd_aggregate(d.fact, d.markets, ("hs2", "hs6"))


def gl_histogram(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Five-bin distribution of chapter indices per member, market and year."""
    return indicators.gl_histogram(grubel_lloyd(spark, source_dir, level)).select(
        "year", "country", "market", "bin", "n_products")


def top_grubel_lloyd(spark: SparkSession, source_dir: str, k: int = 15, level: str = "hs2") -> DataFrame:
    """The chapters with the highest index among those with relevant trade weight."""
    return rankings.top_grubel_lloyd(grubel_lloyd(spark, source_dir, level), k)


def product_cagr(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Growth of every member's exports per chapter."""
    return indicators.product_cagr(TradeData(spark, source_dir).fact, level)


def approx_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct six-digit products each member exports, per year."""
    we = TradeData(spark, source_dir).world_exports
    return (we.where(F.col("value") > 0).groupBy("year", "exporter")
            .agg(F.approx_count_distinct("hs6", APPROX_RSD).cast("long").alias("n_products_approx")))


def competitiveness_rankings(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` leading products of every member, market and year by each of the three indicators."""
    d = TradeData(spark, source_dir)
    sums, parts = d.sums(), []
    for level in ("hs2", "hs6"):
        parts.append(rankings.competitiveness_rankings(
            indicators.market_share(sums.fact, sums.world_imports, d.markets, level),
            indicators.rca(sums.world_exports, sums.world_totals, level),
            indicators.grubel_lloyd(sums.fact, d.markets, level), k).withColumn("level", F.lit(level)))
    return parts[0].unionByName(parts[1]).select("level", "indicator", "year", "country", "market", "rank", "product",
                                                 "figure", "amount")


def competitiveness_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chapter panel per member and year: world exports, RCA, bloc share, bloc index."""
    d = TradeData(spark, source_dir)
    sums = d.sums("hs2")
    keys = ["year", "country", "product"]
    bloc = d.markets.where(F.col("market") == BLOC)
    r = (indicators.rca(sums.world_exports, sums.world_totals)
         .select(*keys, F.col("exported").alias("exported_world"), "rca"))
    s = (indicators.market_share(sums.fact, sums.world_imports, bloc)
         .select(*keys, F.col("share_pct").alias("bloc_share_pct")))
    g = indicators.grubel_lloyd(sums.fact, bloc, "hs2").select(*keys, F.col("gl").alias("gl_bloc"))
    return (r.join(s, keys, "full").join(g, keys, "full")
            .select(*keys, "exported_world", "rca", "bloc_share_pct", "gl_bloc"))


def member_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly scorecard per member: exports, imports, balance, concentration, index, advantages."""
    d = TradeData(spark, source_dir)
    sums = d.sums("hs2")
    fact = sums.fact
    bloc = d.markets.where(F.col("market") == BLOC)
    years = fact.select("year").distinct()
    cells = grid(members_of(d.members), years)
    flows = (by_side(fact, "year").groupBy(F.col("country").alias("iso3"), "year")
             .agg(F.sum(F.when(F.col("side") == "exporter", F.col("value"))).alias("exports"),
                  F.sum(F.when(F.col("side") == "importer", F.col("value"))).alias("imports")))
    basket = indicators.product_basket(fact, "hs2", ("year", "exporter"))
    conc = (indicators.hhi(basket, ["year", "exporter"])
            .select(F.col("exporter").alias("iso3"), "year", F.col("hhi").alias("export_hhi")))
    gl = (indicators.grubel_lloyd_aggregate(fact, bloc, ("hs2",))
          .select(F.col("country").alias("iso3"), "year", F.col("gl").alias("gl_bloc")))
    adv = (indicators.rca_advantage_count(indicators.rca(sums.world_exports, sums.world_totals))
           .select(F.col("country").alias("iso3"), "year", "n_advantage"))
    out = (cells.join(flows, ["iso3", "year"], "left").join(conc, ["iso3", "year"], "left")
           .join(gl, ["iso3", "year"], "left").join(adv, ["iso3", "year"], "left"))
    exports = F.coalesce("exports", F.lit(0.0))
    imports = F.coalesce("imports", F.lit(0.0))
    return out.select("iso3", "year", exports.alias("exports"), imports.alias("imports"),
                      (exports - imports).alias("balance"), "export_hhi", "gl_bloc",
                      F.col("n_advantage").cast("long").alias("n_advantage"))
