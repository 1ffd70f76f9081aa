"""The star schema's facts: intra-bloc flows and member and world aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import chapter, product_at
from tradelens.operators.common import sum_value
from tradelens.operators.dims import member_codes

FACT_COLUMNS = ["year", "exporter", "importer", "hs6", "value", "qty"]


def intra_bloc_fact(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Flows with a member on both ends, codes mapped to iso3.

    Two inner joins with the small member-code map act as filter and lookup
    together; the map is broadcast, so the flows are never shuffled. No
    de-duplication, aggregation or self-flow filter.
    """
    return (flows.join(member_codes(dim, "exporter"), "exporter_code")
            .join(member_codes(dim, "importer"), "importer_code")
            .select(*FACT_COLUMNS))


def world_exports(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's exports to all destinations: year, exporter, hs6, value.

    Any importer counts, known or not; NULL values count as 0, and two codes
    of one iso3 sum together. Partial aggregation before the shuffle absorbs
    the skew of large exporters.
    """
    return (flows.join(member_codes(dim, "exporter"), "exporter_code")
            .groupBy("year", "exporter", "hs6").agg(sum_value()))


def world_imports(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's imports from all origins: year, importer, hs6, value."""
    return (flows.join(member_codes(dim, "importer"), "importer_code")
            .groupBy("year", "importer", "hs6").agg(sum_value()))


def world_totals(flows: DataFrame) -> DataFrame:
    """World trade per product: year, hs6, value, over every flow row."""
    return flows.groupBy("year", "hs6").agg(sum_value())


def annotate_members(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Flows with the iso3 of each member end, NULL for other countries.

    year, exporter, importer, hs6, value, qty: the one projection from which
    the fact and all three world aggregates derive.
    """
    return (flows.join(member_codes(dim, "exporter"), "exporter_code", "left")
            .join(member_codes(dim, "importer"), "importer_code", "left")
            .select(*FACT_COLUMNS))


def world_sides(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Member world exports and imports in one pass: side, year, country, hs6, value.

    Each flow row counts for its exporter's side and its importer's side
    when that end is a member; one grouped sum gives both tables.
    """
    annotated = annotate_members(flows, dim)
    tags = F.filter(F.array(
        F.when(F.col("exporter").isNotNull(),
               F.struct(F.lit("exporter").alias("side"), F.col("exporter").alias("country"))),
        F.when(F.col("importer").isNotNull(),
               F.struct(F.lit("importer").alias("side"), F.col("importer").alias("country"))),
    ), lambda t: t.isNotNull())
    return (annotated.where(F.col("exporter").isNotNull() | F.col("importer").isNotNull())
            .select(F.explode(tags).alias("_t"), "year", "hs6", "value")
            .groupBy(F.col("_t.side").alias("side"), "year", F.col("_t.country").alias("country"), "hs6")
            .agg(sum_value()))


def load_star_from_flows(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """:func:`load_star` computed from typed flows in one pass."""
    return world_sides(flows, dim).select("side", "year", "country", "hs6", chapter("hs6").alias("hs2"), "value")


def load_star(world_exp: DataFrame, world_imp: DataFrame) -> DataFrame:
    """World tables as the analysis layer reads them: side, year, country, hs6, hs2, value."""
    e = world_exp.select(F.lit("exporter").alias("side"), "year", F.col("exporter").alias("country"),
                         "hs6", chapter("hs6").alias("hs2"), "value")
    i = world_imp.select(F.lit("importer").alias("side"), "year", F.col("importer").alias("country"),
                         "hs6", chapter("hs6").alias("hs2"), "value")
    return e.unionByName(i)


def member_cube(flows: DataFrame, dim: DataFrame, level: str = "hs6") -> DataFrame:
    """Flow values summed by year, exporter, importer and hs6, non-member ends as NULL.

    All trade between non-members collapses into one row per year and
    product, and trade with one member end into one row per member, so the
    result is bounded by (members + 1)^2 x products x years whatever the
    number of flow rows; map-side partial aggregation shrinks each input
    split to that bound before the shuffle. Every indicator of the
    analysis layer is a function of these sums. At level 'hs2' the ``hs6``
    column holds the chapter.
    """
    return (annotate_members(flows, dim).groupBy("year", "exporter", "importer", product_at("hs6", level).alias("hs6"))
            .agg(sum_value()))


def fact_sums(cube: DataFrame) -> DataFrame:
    """Intra-bloc sums in the fact's shape (qty NULL), one row per key with any fact row."""
    return (cube.where(F.col("exporter").isNotNull() & F.col("importer").isNotNull())
            .select("year", "exporter", "importer", "hs6", "value", F.lit(None).cast("double").alias("qty")))


def cube_world_exports(cube: DataFrame) -> DataFrame:
    """Member world exports rolled up from a member cube: year, exporter, hs6, value."""
    return (cube.where(F.col("exporter").isNotNull())
            .groupBy("year", "exporter", "hs6").agg(F.sum("value").alias("value")))


def cube_world_imports(cube: DataFrame) -> DataFrame:
    """Member world imports rolled up from a member cube: year, importer, hs6, value."""
    return (cube.where(F.col("importer").isNotNull())
            .groupBy("year", "importer", "hs6").agg(F.sum("value").alias("value")))


def cube_world_totals(cube: DataFrame) -> DataFrame:
    """World totals rolled up from a member cube: year, hs6, value."""
    return cube.groupBy("year", "hs6").agg(F.sum("value").alias("value"))

