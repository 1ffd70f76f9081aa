"""Dimension operators: members, products, chapters, markets and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import chapter, is_ascii_digits, pad_code, trim_ws
from tradelens.operators.common import grid

#: Market name of the rest of the bloc.
BLOC = "BLOC"

#: Width of a product display label, in characters.
LABEL_WIDTH = 55


def dim_country(country_codes: DataFrame, members: DataFrame) -> DataFrame:
    """Member country dimension: country_code, iso3, name, lat, lon, accession.

    One row per source country code whose iso3 is a member (exact match); a
    member with two codes has two rows, a member without a code none.
    """
    cc = country_codes.where(F.col("country_iso3").isNotNull()).select(
        F.col("country_code").cast("int").alias("country_code"),
        F.col("country_iso3").alias("iso3"))
    m = members.select("iso3", F.col("member_name").alias("name"), "lat", "lon",
                       F.col("accession").cast("int").alias("accession"))
    return cc.join(m, "iso3").select("country_code", "iso3", "name", "lat", "lon", "accession")


def member_map(country_codes: DataFrame, members: DataFrame) -> DataFrame:
    """Country codes of the members: country_code, iso3.

    A semi join keeps Spark's size estimate at that of the country table, so
    joins of flows with this map broadcast it instead of shuffling the flows
    by country.
    """
    codes = country_codes.select(F.col("country_code").cast("int").alias("country_code"),
                                 F.col("country_iso3").alias("iso3"))
    return codes.join(members.select("iso3"), "iso3", "left_semi").select("country_code", "iso3")


def member_codes(dim: DataFrame, role: str) -> DataFrame:
    """The code-to-iso3 map of the dimension, renamed for one end of a flow."""
    return dim.select(F.col("country_code").alias(f"{role}_code"), F.col("iso3").alias(role))


def dim_product(product_codes: DataFrame) -> DataFrame:
    """Product dimension: hs6 (padded to six characters, never cut) and desc_en verbatim."""
    return product_codes.select(pad_code("code").alias("hs6"), F.col("description").alias("desc_en"))


def dim_hs2(hs_reference: DataFrame) -> DataFrame:
    """Chapter dimension from the fetched product reference payloads.

    Keeps items whose id is exactly two ASCII digits. For a repeated id the
    item of the latest fetch wins, and within one fetch the last in array
    order. The description is the text after the first ' - ', trimmed.
    """
    items = (hs_reference
             .select("fetched_at", F.posexplode("results").alias("pos", "item"))
             .select("fetched_at", "pos", F.col("item.id").alias("hs2"), F.col("item.text").alias("text"))
             .where(is_ascii_digits("hs2", 2, 2)))
    latest = items.groupBy("hs2").agg(F.max_by("text", F.struct("fetched_at", "pos")).alias("text"))
    parts = F.split(F.col("text"), " - ", 2)
    desc = F.when(F.size(parts) == 2, trim_ws(F.get(parts, 1)))
    return latest.select("hs2", desc.alias("desc_en"))


def members_of(members: DataFrame) -> DataFrame:
    """Distinct member iso3 codes."""
    return members.select("iso3").distinct()


def market_members(members: DataFrame) -> DataFrame:
    """Markets of each member resolved to partner members: country, market, partner.

    Market 'BLOC' is every other member; a single-partner market is named
    after that member. A country is never its own partner.
    """
    m = members_of(members)
    pairs = (m.withColumnRenamed("iso3", "country")
             .join(m.withColumnRenamed("iso3", "partner"), F.col("country") != F.col("partner")))
    return pairs.select("country", F.explode(F.array(F.lit(BLOC), F.col("partner"))).alias("market"), "partner")


def member_grid(members: DataFrame) -> DataFrame:
    """Every ordered (exporter, importer) combination of members, diagonal included."""
    m = members_of(members)
    return grid(m.withColumnRenamed("iso3", "exporter"), m.withColumnRenamed("iso3", "importer"))


def label_products(fact: DataFrame, products: DataFrame, chapters: DataFrame,
                   width: int = LABEL_WIDTH) -> DataFrame:
    """Display labels of every traded code at both levels: level, code, label.

    The label is the first ``width`` characters of 'code - description';
    NULL without a description. With several descriptions the smallest wins.
    """
    levels = F.array(F.struct(F.lit("hs6").alias("level"), F.col("hs6").alias("code")),
                     F.struct(F.lit("hs2").alias("level"), chapter("hs6").alias("code")))
    codes = fact.select(F.explode(levels).alias("l")).select("l.level", "l.code").distinct()
    texts = (products.select(F.lit("hs6").alias("level"), F.col("hs6").alias("code"), "desc_en")
             .unionByName(chapters.select(F.lit("hs2").alias("level"), F.col("hs2").alias("code"), "desc_en"))
             .groupBy("level", "code").agg(F.min("desc_en").alias("desc")))
    label = F.substring(F.concat(F.col("code"), F.lit(" - "), F.col("desc")), 1, width)
    return codes.join(texts, ["level", "code"], "left").select("level", "code", label.alias("label"))


def chapter_labels(chapters: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Chapter labels keyed by product: product, label."""
    desc2 = chapters.groupBy(F.col("hs2").alias("product")).agg(F.min("desc_en").alias("desc"))
    return desc2.select("product", F.substring(
        F.concat(F.col("product"), F.lit(" - "), F.col("desc")), 1, width).alias("label"))


def product_labels(products: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Six-digit labels keyed by product: product, label (smallest description wins)."""
    desc6 = products.groupBy(F.col("hs6").alias("product")).agg(F.min("desc_en").alias("desc"))
    return desc6.select("product", F.substring(
        F.concat(F.col("product"), F.lit(" - "), F.col("desc")), 1, width).alias("label"))


def labels_at(level: str, chapters: DataFrame, products: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Product labels at ``level``: chapter labels for 'hs2', six-digit labels for 'hs6'."""
    return chapter_labels(chapters, width) if level == "hs2" else product_labels(products, width)


def dimension_domains(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Selectable years and member names in display order: kind, value, pos.

    Names sort by Unicode code point (Spark's binary string order), so
    accented initials come after Z.
    """
    years = fact.select("year").distinct()
    y = years.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"),
                     F.row_number().over(Window.orderBy("year")).alias("pos"))
    names = members.select(F.col("member_name").alias("value"))
    n = names.select(F.lit("member").alias("kind"), "value",
                     F.row_number().over(Window.orderBy("value")).alias("pos"))
    return y.unionByName(n)
