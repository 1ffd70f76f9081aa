"""Technology classification: concordance, category document, lookup and tier mixes.

Products map to an intermediate SITC code through a concordance; the
first three SITC digits (the group) map to a technology category through
the lines of a category document; categories roll up to tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import TIERS_BY_CODE, chapter, pad_code, tier_rank, trim_ws
from tradelens.functions.bands import UNCLASSIFIED
from tradelens.operators.common import bounded_broadcast, by_side

#: A heading opens a category: 'LDC', two digits, white space, a label.
HEADING_PATTERN = r"(?U)^\s*(LDC[0-9]{2})\s+(\S.*?)\s*$"
#: A group line: exactly three digits, white space, a label.
GROUP_PATTERN = r"(?U)^\s*([0-9]{3})\s+\S.*$"
#: Category of SITC groups the document does not list.
FALLBACK_CATEGORY = "LDC99"


def read_concordance(concordance: DataFrame) -> DataFrame:
    """Product to SITC code: hs6 (trimmed, padded), sitc3 (trimmed, not padded).

    For a product listed on several lines the highest line number wins.
    """
    rows = concordance.select(pad_code(trim_ws("hs_code")).alias("hs6"),
                              trim_ws("sitc_code").alias("sitc3"), "line_no")
    return rows.groupBy("hs6").agg(F.max_by("sitc3", "line_no").alias("sitc3"))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["doc", "line_no"])


def heading_lines(lines: DataFrame) -> DataFrame:
    """Headings of the document: doc, line_no, tech_code, label."""
    code = F.regexp_extract("line", HEADING_PATTERN, 1)
    return (_distinct_lines(lines).where(F.col("line").rlike(HEADING_PATTERN))
            .select("doc", "line_no", code.alias("tech_code"),
                    F.regexp_extract("line", HEADING_PATTERN, 2).alias("label")))


#: Lines per block of the heading scan: no window holds more lines than this.
SCAN_BLOCK_LINES = 4096


def parse_hierarchy(lines: DataFrame, block_lines: int = SCAN_BLOCK_LINES) -> DataFrame:
    """SITC group to category pairs: doc, sitc_group, tech_code (distinct).

    A group line belongs to the latest heading before it in the same
    document; group lines before any heading and other lines are ignored.

    The latest heading is found in two levels so that no task holds a whole
    document: lines are cut into blocks of ``block_lines`` by line number;
    each block's last heading comes from a grouped aggregate, a window over
    the block summaries (one row per block) carries it into later blocks,
    and a window within each block, led by the carried heading, fills its
    lines. No join is needed.
    """
    heading = F.when(F.col("line").rlike(HEADING_PATTERN), F.regexp_extract("line", HEADING_PATTERN, 1))
    group = F.when(F.col("line").rlike(GROUP_PATTERN), F.regexp_extract("line", GROUP_PATTERN, 1))
    tagged = _distinct_lines(lines).select(
        "doc", "line_no", F.floor(F.col("line_no") / block_lines).alias("_block"),
        heading.alias("_h"), group.alias("sitc_group"))
    # level 1: the last heading of every block (NULL where the block has none)
    last_heading = F.max(F.when(F.col("_h").isNotNull(), F.struct("line_no", "_h")))["_h"]
    blocks = tagged.groupBy("doc", "_block").agg(last_heading.alias("_last"))
    # level 2: the latest heading of the blocks before each block
    earlier = Window.partitionBy("doc").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("doc", "_block", F.lit(0).alias("_order"), F.lit(None).cast("long").alias("line_no"),
                            F.last("_last", ignorenulls=True).over(earlier).alias("_h"),
                            F.lit(None).cast("string").alias("sitc_group"))
    # level 3: the carried heading leads its block as a marker row; a window
    # within the block then finds each line's latest heading
    within = (Window.partitionBy("doc", "_block").orderBy("_order", "line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = tagged.select("doc", "_block", F.lit(1).alias("_order"), "line_no", "_h", "sitc_group")
    return (rows.unionByName(carried)
            .withColumn("tech_code", F.last("_h", ignorenulls=True).over(within))
            .where(F.col("sitc_group").isNotNull() & F.col("tech_code").isNotNull())
            .select("doc", "sitc_group", "tech_code").distinct())


def tier_table(spark: SparkSession) -> DataFrame:
    """The fixed category-to-tier table: tech_code, tier, tier_rank."""
    return spark.createDataFrame(TIERS_BY_CODE, "tech_code string, tier string, tier_rank int")


def dim_tech(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Category dimension: tech_code, label_en (of its last heading, trimmed), tier, tier_rank."""
    last = (heading_lines(lines).groupBy("tech_code")
            .agg(F.max_by("label", F.struct("doc", "line_no")).alias("label")))
    return (last.join(tiers, "tech_code")
            .select("tech_code", trim_ws("label").alias("label_en"), "tier", "tier_rank"))


def check_category_set(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Category codes opened by the document but not expected, or expected but never opened."""
    found = heading_lines(lines).select("tech_code").distinct().withColumn("_doc", F.lit(True))
    expected = tiers.select("tech_code").distinct().withColumn("_exp", F.lit(True))
    both = found.join(expected, "tech_code", "full")
    return (both.where(F.col("_doc").isNull() | F.col("_exp").isNull())
            .select("tech_code", F.when(F.col("_doc").isNull(), "expected").otherwise("document")
                    .alias("found_in")))


def check_hierarchy_conflicts(pairs: DataFrame) -> DataFrame:
    """SITC groups listed under more than one category within a document."""
    return (pairs.groupBy("doc", "sitc_group")
            .agg(F.count_distinct("tech_code").alias("n_categories"))
            .where(F.col("n_categories") > 1))


def split_groups(pairs: DataFrame) -> DataFrame:
    """SITC groups listed under more than one category, all documents taken together."""
    return (pairs.groupBy("sitc_group").agg(F.count_distinct("tech_code").alias("n_categories"))
            .where(F.col("n_categories") > 1))


def tech_lookup(concordance: DataFrame, pairs: DataFrame) -> DataFrame:
    """hs6, sitc3, tech_code: the category of the product's SITC group, else LDC99.

    Each group has one category where :func:`split_groups` finds nothing; otherwise the smallest code counts.
    """
    groups = pairs.groupBy("sitc_group").agg(F.min("tech_code").alias("_tc"))
    joined = concordance.join(groups, F.substring("sitc3", 1, 3) == F.col("sitc_group"), "left")
    return joined.select("hs6", "sitc3", F.coalesce("_tc", F.lit(FALLBACK_CATEGORY)).alias("tech_code"))


#: Most rows a product lookup can hold: six-digit codes of one nomenclature
#: number in the thousands, so a lookup within this bound is broadcast.
LOOKUP_MAX_ROWS = 100_000


def enrich_fact(fact: DataFrame, lookup: DataFrame, tech: DataFrame) -> DataFrame:
    """Fact rows with hs2, tech_code (by full hs6) and tier ('Unclassified' when unknown).

    The lookup and category tables are broadcast after a size check, so the
    fact is enriched where it lies, without a shuffle.
    """
    codes = bounded_broadcast(lookup.select("hs6", "tech_code"), LOOKUP_MAX_ROWS)
    tiers = bounded_broadcast(tech.select("tech_code", "tier"), LOOKUP_MAX_ROWS)
    return (fact.withColumn("hs2", chapter("hs6"))
            .join(codes, "hs6", "left")
            .join(tiers, "tech_code", "left")
            .select("year", "exporter", "importer", "hs6", "value", "qty", "hs2", "tech_code",
                    F.coalesce("tier", F.lit(UNCLASSIFIED)).alias("tier")))


def tech_mix_by_year(enriched: DataFrame) -> DataFrame:
    """Yearly tier composition per side and member; kept shares sum to 100."""
    sums = (by_side(enriched, "year", "tier").groupBy("side", "country", "year", "tier")
            .agg(F.sum("value").alias("value")).where(F.col("value") > 0))
    share = F.col("value") / F.sum("value").over(Window.partitionBy("side", "country", "year")) * 100.0
    return sums.select("side", "country", "year", "tier", tier_rank("tier").alias("tier_rank"),
                       "value", share.alias("share_pct"))


def tech_mix_compare(enriched: DataFrame) -> DataFrame:
    """Whole-period tier shares per side and member; the denominator includes every tier."""
    sums = (by_side(enriched, "tier").groupBy("side", "country", "tier")
            .agg(F.sum("value").alias("value")))
    share = F.try_divide(F.col("value"), F.sum("value").over(Window.partitionBy("side", "country"))) * 100.0
    return (sums.select("side", "country", "tier", tier_rank("tier").alias("tier_rank"), "value",
                        share.alias("share_pct"))
            .where(F.col("value") > 0))
