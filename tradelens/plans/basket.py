"""Product-basket jobs: baskets, top products, concentration and technology mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import dims, indicators, periods, rankings, technology
from tradelens.plans.inputs import TradeData


def basket_periods(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Each member's largest products and basket concentration in every year range, at both levels."""
    return periods.basket_periods(TradeData(spark, source_dir).fact_sums, k)


def product_basket(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Positive sums per year, exporter, importer and product."""
    return indicators.product_basket(TradeData(spark, source_dir).fact, level)


def hhi(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Concentration of every bilateral chapter basket per year."""
    basket = indicators.product_basket(TradeData(spark, source_dir).fact, level)
    return indicators.hhi(basket, ["year", "exporter", "importer"]).select(
        "year", "exporter", "importer", "hhi", "band")


def concentration_profile(spark: SparkSession, source_dir: str, level: str = "hs2") -> DataFrame:
    """Whole-period chapter concentration of every member's exports and imports."""
    return indicators.concentration_profile(TradeData(spark, source_dir).fact, level)


def top_products(spark: SparkSession, source_dir: str, k: int = 20, level: str = "hs2") -> DataFrame:
    """Each member's largest products per side (chapters by default), labelled."""
    d = TradeData(spark, source_dir)
    return rankings.top_products(d.fact, dims.labels_at(level, d.dim_hs2, d.dim_product), level, k)


def top_products_hs6(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Each member's largest six-digit products per side, labelled."""
    return top_products(spark, source_dir, k, "hs6")


def partner_product_breakdown(spark: SparkSession, source_dir: str, k: int = 12, level: str = "hs2") -> DataFrame:
    """Each member's top chapters split by partner, with partner subtotals."""
    return rankings.partner_product_breakdown(TradeData(spark, source_dir).fact, level, k).select(
        "side", "country", "partner", "product", "value", "partner_total")


def tech_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly technology-tier composition of every member's trade."""
    return technology.tech_mix_by_year(TradeData(spark, source_dir).enriched_fact)


def tech_mix_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period technology-tier shares of every member's trade."""
    return technology.tech_mix_compare(TradeData(spark, source_dir).enriched_fact)
