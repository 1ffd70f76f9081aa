"""Bloc overview jobs: totals, matrix, turnover, growth, rankings and selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import dims, display, flows, overview, periods
from tradelens.plans.inputs import TradeData

#: Default selection of the slicing job: an inclusive year range and the
#: accession year that splits the members into countries and partners.
SLICE_YEARS = (2018, 2020)
SLICE_FOUNDING_ACCESSION = 2011


def trade_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period exporter-by-importer trade of every member pair, n * n cells."""
    d = TradeData(spark, source_dir)
    return overview.trade_matrix(d.fact, d.members).select("exporter", "importer", "value")


def trade_matrix_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trade matrix as displayed: one column per importer, in billions of dollars."""
    d = TradeData(spark, source_dir)
    return display.trade_matrix_wide(overview.trade_matrix(d.fact, d.members), d.members)


def yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intra-bloc trade per year."""
    return overview.yearly_totals(TradeData(spark, source_dir).fact)


def exporter_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly intra-bloc exports of every member."""
    return overview.exporter_series(TradeData(spark, source_dir).fact)


def member_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period turnover of every member with its map attributes."""
    d = TradeData(spark, source_dir)
    return overview.member_turnover(d.fact, d.members).select(
        "iso3", "name", "lat", "lon", "accession", "turnover")


def overview_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, imports, share, growth and ranks of every member in every year range."""
    return periods.overview_periods(TradeData(spark, source_dir).fact_sums)


def turnover_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's share of summed turnover."""
    d = TradeData(spark, source_dir)
    return overview.turnover_share(overview.member_turnover(d.fact, d.members))


def member_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound growth of each member's turnover over the years present."""
    return overview.member_cagr(TradeData(spark, source_dir).fact)


def bloc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: total, growth, active and possible relations."""
    d = TradeData(spark, source_dir)
    return overview.bloc_summary(d.fact, d.members)


def member_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members ranked by exports and, separately, by imports."""
    return (overview.member_ranking(TradeData(spark, source_dir).fact)
            .select("side", "country", "value", F.col("rank").cast("int").alias("rank")))


def dimension_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selectable years and member names in display order."""
    d = TradeData(spark, source_dir)
    return dims.dimension_domains(d.fact, d.members).select("kind", "value", F.col("pos").cast("int").alias("pos"))


def slice_flows(spark: SparkSession, source_dir: str, years: tuple[int, int] = SLICE_YEARS,
                founding_accession: int = SLICE_FOUNDING_ACCESSION) -> DataFrame:
    """Fact rows of a page selection: founding members' exports to later members.

    Countries are the members that joined by ``founding_accession``, on the
    exporter side; partners are the other members, on the importer side.
    """
    d = TradeData(spark, source_dir)
    founders = d.members.where(F.col("accession") <= founding_accession).select("iso3")
    others = d.members.join(founders, "iso3", "left_anti").select("iso3")
    return flows.slice_flows(d.fact, years=years, countries=founders, partners=others)
