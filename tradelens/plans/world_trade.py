"""Jobs on the members' trade with the whole world."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import world_trade
from tradelens.plans.inputs import TradeData


def supplier_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each member's imports of every product depend on few supplier countries."""
    d = TradeData(spark, source_dir)
    return world_trade.supplier_dependency(d.flows, d.member_map)


def export_price_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and volume indices of each member's yearly export growth."""
    d = TradeData(spark, source_dir)
    return world_trade.export_price_volume(d.flows, d.member_map)


def trade_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that one member sells and another buys beyond their trade with each other."""
    sums = TradeData(spark, source_dir).sums()
    return world_trade.trade_potential(sums.world_exports, sums.world_imports, sums.fact)


def revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each member's yearly export totals changed as rows landed month by month."""
    d = TradeData(spark, source_dir)
    return d.in_years(world_trade.revision_history(d.landed_flows, d.member_map))


def export_growth_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each member's yearly export change came from: world demand, products, markets or share."""
    d = TradeData(spark, source_dir)
    return world_trade.export_growth_sources(d.flows, d.member_map)


def accession_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more of the bloc's exports would stay inside with each outside country as a member."""
    d = TradeData(spark, source_dir)
    return world_trade.accession_candidates(d.flows, d.country_codes, d.member_map)


def trade_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade intensity, match of supply and demand, and rivalry of every ordered pair of members."""
    sums = TradeData(spark, source_dir).sums()
    return world_trade.trade_affinity(sums.world_exports, sums.world_imports, sums.world_totals, sums.fact)
