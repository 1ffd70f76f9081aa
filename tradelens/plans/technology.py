"""Technology classification jobs: concordance, category document, lookup, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import quality, technology
from tradelens.plans.inputs import TradeData
from tradelens.sources import read_csv_table, write_csv_sorted


def read_concordance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product-to-SITC concordance, the later line winning."""
    return TradeData(spark, source_dir).concordance


def parse_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """SITC group to category pairs parsed from the category document."""
    return TradeData(spark, source_dir).hierarchy


def dim_tech(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension with labels and tiers."""
    return TradeData(spark, source_dir).dim_tech


def check_hierarchy_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """SITC groups listed under two categories."""
    return technology.check_hierarchy_conflicts(TradeData(spark, source_dir).hierarchy)


def check_category_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the document's categories and the fixed set."""
    d = TradeData(spark, source_dir)
    return technology.check_category_set(d.doc_lines, d.tiers)


def require_valid_categories(d: TradeData) -> None:
    """Stop when a group sits under two categories in any documents, or categories differ from the fixed set."""
    quality.require_empty(technology.split_groups(d.hierarchy), "SITC groups under two categories")
    quality.require_empty(technology.check_category_set(d.doc_lines, d.tiers), "category set differs from the fixed set")


def build_tech_lookup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every concordance code, validate the document, write lookup and dimension.

    Stops before writing when a group sits under two categories, in one
    document or in several, or when the category set differs from the fixed one. Writes the lookup
    (sorted by hs6) and the category dimension (sorted by tech_code) as
    UTF-8 CSV with a header, replacing earlier output.
    """
    d = TradeData(spark, source_dir)
    out = (out_dir or d.output_dir("tech")).rstrip("/")
    require_valid_categories(d)
    write_csv_sorted(d.tech_lookup, f"{out}/lookup_hs6_tech", "hs6")
    write_csv_sorted(d.dim_tech, f"{out}/dim_tech", "tech_code")
    return read_csv_table(spark, f"{out}/lookup_hs6_tech", "hs6 string, sitc3 string, tech_code string")


def enrich_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with chapter, technology category and tier."""
    return TradeData(spark, source_dir).enriched_fact
