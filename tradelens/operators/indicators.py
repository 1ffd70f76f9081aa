"""Trade indicators in grouped form: every member, market and year in one job.

Baskets are long tables ``(by..., product, value)``; aligning two baskets
is a join or a tagged union, and every total is taken over the whole basket
before any relevance filter (a window or grouped sum over aggregated rows,
never over raw flows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import GL_BINS, gl_band, gl_bin, hhi_band, product_at, ratio
from tradelens.operators.common import by_side, sum_value
from tradelens.operators.dims import member_codes

#: Minimum share of a country's exports (or two-way trade) for a product to count as relevant.
MIN_SHARE = 0.005


def product_basket(fact: DataFrame, level: str = "hs2",
                   by: Sequence[str] = ("year", "exporter", "importer")) -> DataFrame:
    """Sums by ``by`` and product, keeping sums above 0 (tested after summing)."""
    return (fact.groupBy(*by, product_at("hs6", level).alias("product"))
            .agg(sum_value()).where(F.col("value") > 0))


def _bilateral_sums(fact: DataFrame, level: str) -> DataFrame:
    """Year, exporter, importer, product sums with no positivity filter."""
    return (fact.groupBy("year", "exporter", "importer", product_at("hs6", level).alias("product"))
            .agg(sum_value()))


def _in_cents(sums: DataFrame) -> DataFrame:
    """Sums as decimals, which add up exactly, so a market that one country supplies alone gives a share of 100."""
    return sums.withColumn("value", F.col("value").cast("decimal(28,2)"))


def market_share(fact: DataFrame, imports: DataFrame, markets: DataFrame,
                 level: str = "hs2") -> DataFrame:
    """Each member's share of its market's imports per product and year.

    exported: the country's fact exports to the market's partners (rows only
    where above 0); market_imports: the partners' world imports of the
    product, NULL unless above 0; share_pct = exported / market_imports * 100,
    never capped. The market size counts every partner of the market,
    traded with or not.
    """
    sums = _in_cents(_bilateral_sums(fact, level))
    exported = (sums.join(markets, (sums.exporter == markets.country) & (sums.importer == markets.partner))
                .groupBy("year", "country", "market", "product")
                .agg(F.sum("value").alias("exported"))
                .where(F.col("exported") > 0))
    world = _in_cents(imports.groupBy("year", "importer", product_at("hs6", level).alias("product"))
                      .agg(sum_value()))
    market_size = (world.join(markets, world.importer == markets.partner)
                   .groupBy("year", "country", "market", "product")
                   .agg(F.sum("value").alias("market_imports"))
                   .where(F.col("market_imports") > 0))
    return (exported.join(market_size, ["year", "country", "market", "product"], "left")
            .select("year", "country", "market", "product", F.col("exported").cast("double").alias("exported"),
                    F.col("market_imports").cast("double").alias("market_imports"),
                    (ratio("exported", "market_imports") * 100.0).alias("share_pct")))


def rca(exports: DataFrame, totals: DataFrame, level: str = "hs2") -> DataFrame:
    """Balassa revealed comparative advantage: year, country, product, exported, x_share, rca.

    x: the member's world exports by product, w: world trade by product,
    both kept above 0. X and W total the whole baskets, so W includes
    products the country does not export. rca = (x / X) / (w / W); NULL when
    the product has no w.
    """
    x = (exports.groupBy("year", F.col("exporter").alias("country"),
                         product_at("hs6", level).alias("product"))
         .agg(sum_value("value", "x")).where(F.col("x") > 0)
         .withColumn("x_total", F.sum("x").over(Window.partitionBy("year", "country"))))
    w = (totals.groupBy("year", product_at("hs6", level).alias("product"))
         .agg(sum_value("value", "w")).where(F.col("w") > 0)
         .withColumn("w_total", F.sum("w").over(Window.partitionBy("year"))))
    x_share = ratio("x", "x_total")
    return (x.join(w, ["year", "product"], "left")
            .select("year", "country", "product", F.col("x").alias("exported"),
                    x_share.alias("x_share"), ratio(x_share, ratio("w", "w_total")).alias("rca")))


def rca_from_exporter_sums(sums: DataFrame) -> DataFrame:
    """:func:`rca` from product sums per year and exporter, where NULL is every non-member.

    ``sums``: year, exporter (iso3 or NULL), product, value, one row per key.
    World sums per product and year are window sums over all rows, and the
    member rows are filtered out of the same rows afterwards, so numerator
    and denominator come from one input. Windows run over pre-aggregated
    rows, bounded by members x products x years.
    """
    # one exchange on year serves all three windows, which partition by year and finer keys
    w_raw = F.sum("value").over(Window.partitionBy("year", "product"))
    with_world = sums.repartition("year").withColumn("w", w_raw)
    with_world = with_world.withColumn(
        "w_total", F.sum(F.when(F.col("w") > 0, F.col("value"))).over(Window.partitionBy("year")))
    x = (with_world.where(F.col("exporter").isNotNull() & (F.col("value") > 0))
         .withColumn("x_total", F.sum("value").over(Window.partitionBy("year", "exporter"))))
    x_share = ratio("value", "x_total")
    w = F.when(F.col("w") > 0, F.col("w"))
    return x.select("year", F.col("exporter").alias("country"), "product", F.col("value").alias("exported"),
                    x_share.alias("x_share"), ratio(x_share, ratio(w, "w_total")).alias("rca"))


def rca_from_flows(flows: DataFrame, dim: DataFrame, level: str = "hs2") -> DataFrame:
    """:func:`rca` computed from typed flows in a single pass over them."""
    sums = (flows.join(member_codes(dim, "exporter"), "exporter_code", "left")
            .groupBy("year", "exporter", product_at("hs6", level).alias("product"))
            .agg(sum_value()))
    return rca_from_exporter_sums(sums)


def market_share_from_importer_sums(sums: DataFrame, single: bool = True, bloc: bool = True) -> DataFrame:
    """:func:`market_share` from member imports summed by year, exporter, importer and product.

    ``sums``: year, exporter (iso3 or NULL for non-members), importer (a
    member), product, value. ``single`` reports every single-partner market
    (each ordered pair of distinct members), ``bloc`` the rest-of-bloc market.

    Nothing is multiplied by the number of markets: each partner's imports
    and the bloc's total imports are window sums over ``sums``. Every row
    then contributes at most three entries (its single-partner market, the
    exporter's rest-of-bloc exports, the importer's own imports) to one
    grouped sum; the rest of the bloc's imports are the bloc total minus the
    country's own imports. Work stays proportional to the bilateral sums
    however large the membership, and the input is read once.
    """
    from tradelens.operators.dims import BLOC

    # one exchange on (year, product) serves both windows
    # decimal sums are exact, so a market that one country supplies alone gives a share of exactly 100
    sums = sums.withColumn("value", F.col("value").cast("decimal(28,4)"))
    windowed = (sums.repartition("year", "product")
                .withColumn("_imports", F.sum("value").over(Window.partitionBy("year", "importer", "product")))
                .withColumn("_bloc", F.sum("value").over(Window.partitionBy("year", "product"))))
    is_export = F.col("exporter").isNotNull() & (F.col("exporter") != F.col("importer"))
    none = F.lit(None).cast("decimal(38,4)")

    def entry(enabled, country, market, exported, own, size):
        x, own, size = (amount.cast("decimal(38,4)") for amount in (exported, own, size))
        return F.when(enabled, F.struct(country.alias("country"), market.alias("market"), x.alias("x"),
                                        own.alias("own"), size.alias("size")))

    entries = []
    if single:
        entries.append(entry(is_export, F.col("exporter"), F.col("importer"), F.col("value"), none,
                             F.col("_imports")))
    if bloc:
        entries.append(entry(is_export, F.col("exporter"), F.lit(BLOC), F.col("value"), none, F.col("_bloc")))
        entries.append(entry(F.lit(True), F.col("importer"), F.lit(BLOC), none, F.col("_imports"), F.col("_bloc")))
    exploded = windowed.select("year", "product", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
                               .alias("_e"))
    agg = (exploded.groupBy("year", F.col("_e.country").alias("country"), F.col("_e.market").alias("market"),
                            "product")
           .agg(F.sum("_e.x").alias("exported"), F.max("_e.own").alias("_own"), F.max("_e.size").alias("_size")))
    raw_size = F.when(F.col("market") == BLOC, F.col("_size") - F.coalesce("_own", F.lit(0))).otherwise(F.col("_size"))
    size = F.when(raw_size > 0, raw_size.cast("double"))
    return (agg.where(F.col("exported") > 0).withColumn("exported", F.col("exported").cast("double"))
            .select("year", "country", "market", "product", "exported", size.alias("market_imports"),
                    (ratio("exported", size) * 100.0).alias("share_pct")))


def market_share_from_flows(flows: DataFrame, dim: DataFrame, level: str = "hs2",
                            single: bool = True, bloc: bool = True) -> DataFrame:
    """:func:`market_share` for every member and market, from typed flows in one pass."""
    sums = (flows.join(member_codes(dim, "importer"), "importer_code")
            .join(member_codes(dim, "exporter"), "exporter_code", "left")
            .groupBy("year", "exporter", "importer", product_at("hs6", level).alias("product"))
            .agg(sum_value()))
    return market_share_from_importer_sums(sums, single, bloc)


def member_market_share_series(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's whole-basket share of the rest of the bloc's imports, per year.

    Every product is pooled into one basket, so this is :func:`market_share`
    for the rest-of-bloc market at the coarsest level: exported sums the
    member's fact exports to the other members (rows only where above 0),
    market_imports the other members' world imports (NULL unless above 0).
    share_change_pp is the change in share_pct from the previous calendar
    year, NULL when that year has no share.

    The flows are aggregated once to year x exporter x importer; everything
    after that is bounded by members squared times years.
    """
    sums = (flows.join(member_codes(dim, "importer"), "importer_code")
            .join(member_codes(dim, "exporter"), "exporter_code", "left")
            .groupBy("year", "exporter", "importer", F.lit("").alias("product"))
            .agg(sum_value()))
    return yearly_changes(market_share_from_importer_sums(sums, single=False, bloc=True))


def yearly_changes(shares: DataFrame) -> DataFrame:
    """Whole-basket shares with their change from the previous calendar year."""
    previous = F.lag("share_pct").over(Window.partitionBy("country").orderBy("year"))
    previous_year = F.lag("year").over(Window.partitionBy("country").orderBy("year"))
    change = F.when(previous_year == F.col("year") - 1, F.col("share_pct") - previous)
    return shares.select("year", "country", "exported", "market_imports", "share_pct",
                         change.alias("share_change_pp"))


def rca_advantage_count(rca_rows: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Relevant products (x_share >= min_share) and those with rca strictly above 1."""
    relevant = F.col("x_share") >= min_share
    return (rca_rows.groupBy("year", "country")
            .agg(F.count_if(relevant).alias("n_relevant"),
                 F.count_if(relevant & (F.col("rca") > 1)).alias("n_advantage")))


def two_way_sums(fact: DataFrame, markets: DataFrame, level: str) -> DataFrame:
    """Pooled trade of each country with each market: year, country, market, product, x, m.

    x sums the country's exports to the market's partners, m its imports
    from them; both are raw sums (NULL when no row), partners pooled before
    any difference is taken. Each bilateral sum is seen from both ends (an
    export of its exporter, an import of its importer), joined once to the
    markets by (country, partner) and summed once.
    """
    sums = _bilateral_sums(fact, level)
    none = F.lit(None).cast("decimal(38,4)")
    ends = F.array(
        F.struct(F.col("exporter").alias("country"), F.col("importer").alias("partner"),
                 F.col("value").alias("x"), none.alias("m")),
        F.struct(F.col("importer").alias("country"), F.col("exporter").alias("partner"),
                 none.alias("x"), F.col("value").alias("m")))
    seen = sums.select("year", "product", F.explode(ends).alias("_e")).select("year", "product", "_e.*")
    return (seen.join(markets, ["country", "partner"])
            .groupBy("year", "country", "market", "product")
            .agg(F.sum("x").alias("x"), F.sum("m").alias("m")))


def _positive_or_zero(c: str):
    return F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0.0))


def gl_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-product Grubel-Lloyd index from two-way sums.

    Each side is kept only above 0 (a missing side is 0); rows with neither
    side positive drop out. gl = (1 - |x - m| / (x + m)) * 100, in that order.
    """
    kept = sums.where((F.col("x") > 0) | (F.col("m") > 0))
    x = _positive_or_zero("x")
    m = _positive_or_zero("m")
    gl = (1.0 - F.try_divide(F.abs(x - m), x + m)) * 100.0
    return kept.select(*by, "product", x.alias("x"), m.alias("m"), gl.alias("gl"))


def grubel_lloyd(fact: DataFrame, markets: DataFrame, level: str = "hs2") -> DataFrame:
    """Intra-industry index per product: year, country, market, product, x, m, gl."""
    return gl_from_sums(two_way_sums(fact, markets, level), ["year", "country", "market"])


def gl_aggregate(gl_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trade-weighted aggregate index: (T - sum |x - m|) / T * 100 with T = sum(x + m)."""
    t = F.sum(F.col("x") + F.col("m"))
    d = F.sum(F.abs(F.col("x") - F.col("m")))
    agg = gl_rows.groupBy(*by).agg(t.alias("_t"), d.alias("_d"))
    gl = F.try_divide(F.col("_t") - F.col("_d"), F.col("_t")) * 100.0
    return agg.select(*by, gl.alias("gl")).withColumn("band", gl_band("gl"))


def grubel_lloyd_aggregate(fact: DataFrame, markets: DataFrame,
                           levels: Sequence[str] = ("hs2", "hs6")) -> DataFrame:
    """Aggregate index per level, year, country and market, with its band.

    The pooled sums of the finest level asked for are computed once;
    chapter sums are their roll-up, and positivity is applied at each level
    after summing.
    """
    by = ["year", "country", "market"]
    finest = "hs6" if "hs6" in levels else "hs2"
    fine = two_way_sums(fact, markets, finest)
    out = None
    for level in levels:
        sums = fine if level == finest else (
            fine.groupBy(*by, product_at("product", level).alias("product"))
            .agg(F.sum("x").alias("x"), F.sum("m").alias("m")))
        part = gl_aggregate(gl_from_sums(sums, by), by).select(F.lit(level).alias("level"), *by, "gl", "band")
        out = part if out is None else out.unionByName(part)
    return out


def hhi(basket: DataFrame, by: Sequence[str]) -> DataFrame:
    """Herfindahl-Hirschman index per group on a 0 to 1 scale, with its band and size.

    One pass: sum(v * v) / (sum(v) * sum(v)); NULL when the sum is 0.
    """
    v = F.col("value").cast("double")
    agg = basket.groupBy(*by).agg(F.sum(v * v).alias("_sq"), F.sum(v).alias("_s"),
                                  F.count("*").alias("n_products"))
    h = F.try_divide(F.col("_sq"), F.col("_s") * F.col("_s"))
    return agg.select(*by, h.alias("hhi"), "n_products").withColumn("band", hhi_band("hhi"))


def concentration_profile(fact: DataFrame, level: str = "hs2") -> DataFrame:
    """Whole-period basket concentration of every member on each side.

    side, country, hhi, n_equivalent (1 / hhi), band, n_products.
    """
    basket = (by_side(fact, "hs6")
              .groupBy("side", "country", product_at("hs6", level).alias("product"))
              .agg(F.sum("value").alias("value")).where(F.col("value") > 0))
    return (hhi(basket, ["side", "country"])
            .select("side", "country", "hhi", ratio(F.lit(1.0), "hhi").alias("n_equivalent"),
                    "band", "n_products"))


def growth_aggregates() -> list:
    """Aggregate expressions over (year, value) points for :func:`growth_columns`.

    The first and last points above 0 (by year) and how many there are.
    """
    point = F.when(F.col("value") > 0, F.struct(F.col("year").alias("y"), F.col("value").alias("v")))
    return [F.min(point).alias("_f"), F.max(point).alias("_l"), F.count(point).alias("_n")]


def growth_columns() -> list:
    """first_year, last_year and cagr_pct from the columns of :func:`growth_aggregates`."""
    elapsed = (F.col("_l.y") - F.col("_f.y")).cast("double")
    rate = (F.pow(F.col("_l.v") / F.col("_f.v"), F.lit(1.0) / elapsed) - 1.0) * 100.0
    return [F.col("_f.y").cast("int").alias("first_year"), F.col("_l.y").cast("int").alias("last_year"),
            F.when(F.col("_n") >= 2, rate).alias("cagr_pct")]


def cagr(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compound annual growth of a yearly series: by..., first_year, last_year, cagr_pct.

    Points that are NULL or not above 0 are dropped; the rate runs from the
    first to the last remaining year over the elapsed years, so gaps are
    allowed. With fewer than two points the rate is NULL but the group
    keeps its row.
    """
    return series.groupBy(*by).agg(*growth_aggregates()).select(*by, *growth_columns())


def product_cagr(fact: DataFrame, level: str = "hs2") -> DataFrame:
    """Growth of every member's intra-bloc exports per product over the years present."""
    series = (fact.groupBy("exporter", product_at("hs6", level).alias("product"), "year")
              .agg(sum_value()))
    return cagr(series, ["exporter", "product"])


def gl_histogram(gl_rows: DataFrame, by: Sequence[str] = ("year", "country", "market")) -> DataFrame:
    """Counts of products in the five right-closed index bins, empty bins kept.

    One grouped pass counts all five bins per group, then an unpivot gives
    one row per bin.
    """
    b = gl_bin("gl")
    counts = (gl_rows.where(F.col("gl").isNotNull())
              .groupBy(*by).agg(*[F.count_if(b == name).alias(name) for name in GL_BINS]))
    return counts.unpivot(list(by), GL_BINS, "bin", "n_products")
