"""Bilateral jobs over every member pair, for all products or, with ``chapter``, for one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import bilateral, dims, flows, periods, rankings
from tradelens.plans.inputs import TradeData


def pair_flows(spark: SparkSession, source_dir: str, chapter: str | None = None) -> DataFrame:
    """Fact rows of every member pair, tagged by direction."""
    return flows.pair_flows(TradeData(spark, source_dir).fact, chapter)


def bilateral_balance(spark: SparkSession, source_dir: str, chapter: str | None = None) -> DataFrame:
    """Whole-period balance and asymmetry of every pair."""
    return bilateral.bilateral_balance(pair_flows(spark, source_dir, chapter))


def bilateral_series(spark: SparkSession, source_dir: str, chapter: str | None = None) -> DataFrame:
    """Yearly trade in each direction of every pair."""
    return bilateral.bilateral_series(pair_flows(spark, source_dir, chapter))


def bilateral_panel(spark: SparkSession, source_dir: str, chapter: str | None = None) -> DataFrame:
    """Yearly flows, balance and six-digit intra-industry index of every pair."""
    return bilateral.bilateral_panel(pair_flows(spark, source_dir, chapter))


def bilateral_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade each way, balance and asymmetry of every pair, chapter and year range."""
    return periods.bilateral_periods(TradeData(spark, source_dir).fact_sums)


def bilateral_basket_periods(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The largest products in each direction of every pair, by chapter and year range."""
    return periods.bilateral_basket_periods(TradeData(spark, source_dir).fact_sums, k)


def bilateral_top_products(spark: SparkSession, source_dir: str, k: int = 15, level: str = "hs2",
                           chapter: str | None = None) -> DataFrame:
    """The largest products (chapters by default) in each direction of every pair, labelled."""
    d = TradeData(spark, source_dir)
    return rankings.bilateral_top_products(flows.in_chapter(d.fact, chapter),
                                           dims.labels_at(level, d.dim_hs2, d.dim_product), level, k)


def bilateral_top_products_hs6(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The largest six-digit products in each direction of every pair, labelled."""
    return bilateral_top_products(spark, source_dir, k, "hs6")


def top_product_series(spark: SparkSession, source_dir: str, k: int = 5, level: str = "hs2",
                       chapter: str | None = None) -> DataFrame:
    """Yearly series of each direction's largest whole-period chapters."""
    fact = flows.in_chapter(TradeData(spark, source_dir).fact, chapter)
    return rankings.top_product_series(fact, level, k).select(
        "exporter", "importer", "product", "year", "value")
