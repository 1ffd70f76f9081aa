"""Reconciliation jobs: declared totals against trade computed from the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import display, reconciliation
from tradelens.plans.inputs import TradeData
from tradelens.sources import write_parquet

THRESHOLD = reconciliation.THRESHOLD


def load_declared_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the latest declared payloads into the cross-check table and write it as Parquet."""
    d = TradeData(spark, source_dir)
    out = (out_dir or d.output_dir("crosscheck")).rstrip("/")
    write_parquet(d.crosscheck, out)
    return spark.read.parquet(out)


def reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed world trade of every member and year against its declared total."""
    return TradeData(spark, source_dir).reconciled


def bilateral_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trade between two members against what the exporter and the importer declared."""
    d = TradeData(spark, source_dir)
    return reconciliation.bilateral_reconciliation(d.fact, d.crosscheck)


def reconciliation_summary(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Comparisons, flagged divergences, median gap and missing declarations per flow."""
    return reconciliation.reconciliation_summary(TradeData(spark, source_dir).reconciled, threshold)


def approx_reconciliation_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median absolute difference per flow, for large memberships."""
    return reconciliation.approx_reconciliation_median(TradeData(spark, source_dir).reconciled)


def reconciliation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-by-year grid of differences per flow, in long form."""
    return reconciliation.reconciliation_matrix(TradeData(spark, source_dir).reconciled)


def reconciliation_matrix_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reconciliation grid as displayed: one column per year."""
    grid = reconciliation.reconciliation_matrix(TradeData(spark, source_dir).reconciled)
    return display.reconciliation_matrix_wide(grid)


def reconciliation_report(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Compared country-years by largest absolute difference, with display texts."""
    d = TradeData(spark, source_dir)
    return reconciliation.reconciliation_report(d.reconciled, d.members, threshold)


def reporting_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared values per member and year across partners and flows."""
    return reconciliation.reporting_coverage(TradeData(spark, source_dir).crosscheck)
