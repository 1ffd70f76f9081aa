"""Product rankings of the basket and bilateral pages, per group in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import product_at
from tradelens.operators.common import by_side, sum_value, top_k
from tradelens.operators.indicators import MIN_SHARE


def _ranked(df: DataFrame, by: list[str], k: int) -> DataFrame:
    return top_k(df.where(F.col("value") > 0), by, [F.desc("value"), F.asc("product")], k)


def side_basket_totals(fact: DataFrame, level: str = "hs2") -> DataFrame:
    """Whole-period sums per side, country and product over all partners."""
    return (by_side(fact, "hs6")
            .groupBy("side", "country", product_at("hs6", level).alias("product"))
            .agg(F.sum("value").alias("value")))


def top_products(fact: DataFrame, labels: DataFrame, level: str = "hs2", k: int = 20) -> DataFrame:
    """Each member's ``k`` largest products per side: side, country, rank, product, value, label."""
    ranked = _ranked(side_basket_totals(fact, level), ["side", "country"], k)
    return (ranked.join(labels, "product", "left")
            .select("side", "country", F.col("rank").cast("int").alias("rank"), "product", "value", "label"))


def _rank_by_group_total(df: DataFrame, group: list[str], item: str, k: int) -> DataFrame:
    """Rows whose ``item`` is among the group's ``k`` largest by total value.

    The total of each item is a window sum over its rows, and items are
    ranked by positive total descending, then item; a dense rank gives all
    rows of one item the same rank. One aggregation feeds both the ranking
    and the detail rows, so the input is read once, and one exchange on the
    group keys serves every window that partitions by them or finer keys.
    """
    total = F.sum("value").over(Window.partitionBy(*group, item))
    ranked = df.repartition(*group).withColumn("_total", total).where(F.col("_total") > 0)
    order = Window.partitionBy(*group).orderBy(F.desc("_total"), F.asc(item))
    return ranked.withColumn("_rank", F.dense_rank().over(order)).where(F.col("_rank") <= k)


def partner_product_breakdown(fact: DataFrame, level: str = "hs2", k: int = 12) -> DataFrame:
    """The country's overall top ``k`` products split by partner, with partner subtotals.

    side, country, partner, product, value, partner_total; only positive
    cells are kept, and the subtotal is over the kept rows.
    """
    cells = (by_side(fact, "hs6")
             .groupBy("side", "country", "partner", product_at("hs6", level).alias("product"))
             .agg(F.sum("value").alias("value")))
    top = _rank_by_group_total(cells, ["side", "country"], "product", k).where(F.col("value") > 0)
    return top.select("side", "country", "partner", "product", "value",
                      F.sum("value").over(Window.partitionBy("side", "country", "partner")).alias("partner_total"))


def pair_product_totals(fact: DataFrame, level: str = "hs2") -> DataFrame:
    """Whole-period sums per ordered pair of distinct members and product."""
    return (fact.where(F.col("exporter") != F.col("importer"))
            .groupBy("exporter", "importer", product_at("hs6", level).alias("product"))
            .agg(sum_value()))


def bilateral_top_products(fact: DataFrame, labels: DataFrame, level: str = "hs2", k: int = 15) -> DataFrame:
    """The ``k`` largest products in each direction of every member pair, labelled."""
    ranked = _ranked(pair_product_totals(fact, level), ["exporter", "importer"], k)
    return (ranked.join(labels, "product", "left")
            .select("exporter", "importer", F.col("rank").cast("int").alias("rank"), "product", "value", "label"))


def top_product_series(fact: DataFrame, level: str = "hs2", k: int = 5) -> DataFrame:
    """Yearly sums of each ordered pair's ``k`` largest whole-period products.

    No positivity filter on the yearly values; years without rows are absent.
    """
    yearly = (fact.where(F.col("exporter") != F.col("importer"))
              .groupBy("exporter", "importer", product_at("hs6", level).alias("product"), "year")
              .agg(sum_value()))
    return (_rank_by_group_total(yearly, ["exporter", "importer"], "product", k)
            .select("exporter", "importer", "product", "year", "value"))


def top_market_share(shares: DataFrame, k: int = 15) -> DataFrame:
    """Highest non-NULL shares per year, country and market; rank 1 is the headline product."""
    return (top_k(shares.where(F.col("share_pct").isNotNull()), ["year", "country", "market"],
                  [F.desc("share_pct"), F.asc("product")], k)
            .select("year", "country", "market", F.col("rank").cast("int").alias("rank"),
                    "product", "share_pct", "exported"))


def top_rca(rca_rows: DataFrame, k: int = 15, min_share: float = MIN_SHARE) -> DataFrame:
    """Highest RCA among relevant products, with status ('advantage' from 1 inclusive)."""
    kept = rca_rows.where(F.col("rca").isNotNull() & (F.col("x_share") >= min_share))
    return (top_k(kept, ["year", "country"], [F.desc("rca"), F.asc("product")], k)
            .select("year", "country", F.col("rank").cast("int").alias("rank"), "product", "rca",
                    F.when(F.col("rca") >= 1, "advantage").otherwise("no advantage").alias("status")))


def top_grubel_lloyd(gl_rows: DataFrame, k: int = 15, min_share: float = MIN_SHARE) -> DataFrame:
    """Highest index among products with at least ``min_share`` of the group's two-way trade."""
    by = ["year", "country", "market"]
    weight = F.col("x") + F.col("m")
    kept = (gl_rows.withColumn("_total", F.sum(weight).over(Window.partitionBy(*by)))
            .where(weight >= F.col("_total") * min_share))
    return (top_k(kept, by, [F.desc("gl"), F.asc("product")], k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "product", "gl"))


def competitiveness_rankings(shares: DataFrame, rca_rows: DataFrame, gl_rows: DataFrame, k: int = 15,
                             min_share: float = MIN_SHARE) -> DataFrame:
    """Leading products by market share, comparative advantage and intra-industry index, in one long table.

    Comparative advantage is against the world (market 'WLD'). It and the index
    rank relevant products only. Figures that agree to six decimals are ties.
    """
    group = ["indicator", "year", "country", "market"]
    weight = F.col("x") + F.col("m")
    trade = F.sum(weight).over(Window.partitionBy("year", "country", "market"))
    figures = (
        shares.select(F.lit("market_share").alias("indicator"), "year", "country", "market", "product",
                      F.col("share_pct").alias("figure"), F.col("exported").alias("amount"))
        .unionByName(rca_rows.where(F.col("x_share") >= min_share)
                     .select(F.lit("rca").alias("indicator"), "year", "country", F.lit("WLD").alias("market"), "product",
                             F.col("rca").alias("figure"), F.col("exported").alias("amount")))
        .unionByName(gl_rows.withColumn("_trade", trade).where(weight >= min_share * F.col("_trade"))
                     .select(F.lit("gl").alias("indicator"), "year", "country", "market", "product",
                             F.col("gl").alias("figure"), weight.cast("double").alias("amount"))))
    return top_k(figures.where(F.col("figure").isNotNull()), group, [F.desc(F.round("figure", 6)), F.asc("product")], k)
