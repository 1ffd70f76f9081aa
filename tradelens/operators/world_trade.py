"""How members trade with the whole world: suppliers, prices, growth, fit of partners, candidates and revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import value_or_zero, year_from_file_name
from tradelens.operators.common import sum_value
from tradelens.operators.dims import member_codes

SECONDS_A_DAY = 86_400


def supplier_dependency(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """How far each member's imports of a product depend on few suppliers worldwide.

    A supplier is a country code, known or not. Its deliveries are summed first,
    and sums above 0 are then summed by product, so a product with many
    suppliers is never gathered in one place. Suppliers tie when equal to the
    cent; the smallest code then leads. bloc_share_pct counts members other than
    the importer.
    """
    suppliers = (flows.join(member_codes(dim, "importer"), "importer_code")
                 .groupBy("year", "importer", "hs6", "exporter_code").agg(sum_value()).where(F.col("value") > 0)
                 .join(member_codes(dim, "exporter"), "exporter_code", "left"))
    value = F.col("value")
    top = F.max(F.struct(F.round(value, 2).alias("cents"), (-F.col("exporter_code").cast("long")).alias("code"), value))
    fellow = F.sum(F.when(F.col("exporter") != F.col("importer"), value).otherwise(0.0))
    total = F.col("total")
    return (suppliers.groupBy("year", "importer", "hs6")
            .agg(F.sum(value).alias("total"), F.count("*").alias("n_suppliers"), top.alias("top"),
                 F.sum(value * value).alias("squares"), fellow.alias("fellow"))
            .select("year", "importer", "hs6", total.alias("value"), "n_suppliers", (-F.col("top.code")).alias("top_supplier"),
                    (F.col("top.value") / total * 100.0).alias("top_share_pct"),
                    (F.col("squares") / (total * total)).alias("hhi"), (F.col("fellow") / total * 100.0).alias("bloc_share_pct")))


def export_price_volume(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's yearly export growth as a price index and a volume index.

    A cell is a product sold to one country. Only cells with value and quantity
    above 0 in a year and in the calendar year before are compared. The price
    index is Fisher's: the geometric mean of the price change weighted by the
    earlier and by the later quantities.
    """
    cell = ["exporter", "importer_code", "hs6"]
    before = Window.partitionBy(*cell).orderBy("year")
    cells = (flows.where("value is not null and qty is not null").join(member_codes(dim, "exporter"), "exporter_code")
             .groupBy(*cell, "year").agg(F.sum("value").alias("v1"), F.sum("qty").alias("q1"))
             .where("v1 > 0 and q1 > 0"))
    matched = (cells.withColumns({"v0": F.lag("v1").over(before), "q0": F.lag("q1").over(before), "y0": F.lag("year").over(before)})
               .where("y0 = year - 1"))
    sums = matched.groupBy("exporter", "year").agg(
        F.count("*").alias("n_matched"), F.sum("v0").alias("v0"), F.sum("v1").alias("v1"),
        F.sum(F.expr("v1 / q1 * q0")).alias("old_basket"), F.sum(F.expr("v0 / q0 * q1")).alias("new_basket"))
    change = F.col("v1") / F.col("v0") * 100.0
    price = F.sqrt(F.col("old_basket") / F.col("v0") * (F.col("v1") / F.col("new_basket"))) * 100.0
    return sums.select("exporter", "year", "n_matched", change.alias("value_index"), price.alias("price_index"),
                       (change / price * 100.0).alias("volume_index"))


def trade_potential(exports: DataFrame, imports: DataFrame, fact: DataFrame, least: float = 0.01) -> DataFrame:
    """What one member sells and another buys on the world market beyond their trade with each other.

    ``exports`` and ``imports`` hold each member's trade with the world by year
    and product. Supply meets demand by year and product, so pairs that never
    traded appear too; the result has at most one row for each pair of members,
    product and year.
    """
    supply = (exports.groupBy("year", "hs6", "exporter").agg(sum_value(alias="supply")).where("supply > 0"))
    demand = (imports.groupBy("year", "hs6", "importer").agg(sum_value(alias="demand")).where("demand > 0"))
    traded = fact.groupBy("year", "hs6", "exporter", "importer").agg(sum_value(alias="traded"))
    meeting = (supply.join(demand, ["year", "hs6"]).where(F.col("exporter") != F.col("importer"))
               .where(F.least("supply", "demand") >= least))
    return (meeting.join(traded, ["year", "hs6", "exporter", "importer"], "left")
            .withColumn("traded", value_or_zero("traded"))
            .withColumn("potential", F.least("supply", "demand") - F.col("traded"))
            .where(F.col("potential") >= least)
            .select("year", "exporter", "importer", "hs6", "supply", "demand", "traded", "potential"))


def revision_history(landed: DataFrame, dim: DataFrame) -> DataFrame:
    """How each member's yearly export total grew with the months in which its rows landed.

    Months are those of UTC in any session time zone. Later rows add to earlier
    ones, so the last total is the member's world exports of the year.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / SECONDS_A_DAY).cast("int"))
    months = (landed.select(year_from_file_name("file_name").alias("year"), F.col("i").cast("int").alias("exporter_code"),
                            F.trunc(day, "month").alias("landed_month"), (F.col("v").cast("double") * 1000.0).alias("value"))
              .join(member_codes(dim, "exporter"), "exporter_code")
              .groupBy("year", "exporter", "landed_month").agg(F.count("*").alias("n_rows"), sum_value(alias="added")))
    landing = Window.partitionBy("year", "exporter").orderBy("landed_month")
    return (months.withColumn("total", F.sum("added").over(landing))
            .withColumn("revision_pct", F.try_divide(F.col("added"), F.lag("total").over(landing)) * 100.0)
            .select("year", "exporter", "landed_month", "n_rows", "added", "total", "revision_pct"))


def export_growth_sources(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's yearly export change, split by what the member had no hand in and what it won or lost.

    Last year's exports are carried forward with the growth of all world trade,
    then of each product, then of each product in each market; what differs from
    the year's exports is share won or lost. Exporters other than members are
    summed first, so every later step holds at most one row more than there are
    members for each market, product and year.
    """
    cells = (flows.groupBy("year", "exporter_code", "importer_code", "hs6").agg(sum_value()).where("value > 0")
             .join(member_codes(dim, "exporter"), "exporter_code", "left"))

    def grown(*level: str) -> Column:
        """A row's value at the growth to the next year of everything at its level."""
        years = Window.partitionBy(*level).orderBy("year")
        following = F.coalesce(F.sum("value").over(years.rangeBetween(1, 1)), F.lit(0.0))
        return F.col("value") * following / F.sum("value").over(years.rangeBetween(0, 0))

    markets = cells.groupBy("year", "importer_code", "hs6", "exporter").agg(F.sum("value").alias("value"))
    markets = markets.withColumn("at_market", grown("importer_code", "hs6"))
    products = markets.groupBy("year", "hs6", "exporter").agg(*(F.sum(c).alias(c) for c in ("value", "at_market")))
    products = products.withColumn("at_product", grown("hs6"))
    totals = products.groupBy("year", "exporter").agg(*(F.sum(c).alias(c) for c in ("value", "at_market", "at_product")))
    following = Window.partitionBy("exporter").orderBy("year").rangeBetween(1, 1)
    totals = totals.withColumns({"at_world": grown(), "later": F.sum("value").over(following)})
    return totals.where("exporter is not null and later is not null").select(
        "exporter", (F.col("year") + 1).alias("year"), (F.col("later") - F.col("value")).alias("change"),
        (F.col("at_world") - F.col("value")).alias("world_effect"), (F.col("at_product") - F.col("at_world")).alias("product_effect"),
        (F.col("at_market") - F.col("at_product")).alias("market_effect"), (F.col("later") - F.col("at_market")).alias("share_effect"))


def accession_candidates(flows: DataFrame, countries: DataFrame, dim: DataFrame) -> DataFrame:
    """How much more of the bloc's exports would stay inside it if an outside country joined.

    ``countries`` maps every country code to its iso3. Flows are summed by pair
    of codes first; each sum then counts for its exporter, its importer and the
    bloc, so the flows are read once for all candidates.
    """
    outside = (countries.select(F.col("country_code").cast("int").alias("code"), F.col("country_iso3").alias("iso3"))
               .where("iso3 is not null").join(dim.select("iso3").distinct(), "iso3", "left_anti"))
    pairs = flows.groupBy("year", "exporter_code", "importer_code").agg(sum_value())
    for side in ("exporter", "importer"):
        pairs = (pairs.join(member_codes(dim, side), f"{side}_code", "left")
                 .join(F.broadcast(outside.select(F.col("code").alias(f"{side}_code"), F.col("iso3").alias(f"{side}_outside"))),
                       f"{side}_code", "left"))
    sells, buys = F.col("exporter").isNotNull(), F.col("importer").isNotNull()
    itself = F.coalesce(F.col("exporter_outside") == F.col("importer_outside"), F.lit(False))

    def role(candidate: Column, bloc: bool, linked: Column, **sums: Column) -> Column:
        parts = {name: F.when(sums[name], F.col("value")).otherwise(0.0) if name in sums else F.lit(0.0)
                 for name in ("to_bloc", "from_bloc", "inside", "exports")}
        return F.struct(candidate.alias("candidate"), F.lit(bloc).alias("bloc"), linked.alias("linked"),
                        *(part.alias(name) for name, part in parts.items()))

    roles = F.array(
        role(F.col("exporter_outside"), False, buys, to_bloc=buys, inside=buys | itself, exports=F.lit(True)),
        role(F.col("importer_outside"), False, sells, from_bloc=sells, inside=sells),
        role(F.lit(None).cast("string"), True, F.lit(True), inside=sells & buys, exports=sells))
    sums = (pairs.select("year", F.explode(roles).alias("r")).select("year", "r.*").where("bloc or candidate is not null")
            .groupBy("year", "bloc", "candidate")
            .agg(F.max("linked").alias("linked"), *(F.sum(c).alias(c) for c in ("to_bloc", "from_bloc", "inside", "exports"))))
    of_bloc = lambda name: F.sum(F.when(F.col("bloc"), F.col(name))).over(Window.partitionBy("year"))
    now = sums.withColumns({"bloc_inside": of_bloc("inside"), "bloc_exports": of_bloc("exports")})
    inside = F.try_divide("bloc_inside", "bloc_exports") * 100.0
    joined = F.try_divide(F.col("bloc_inside") + F.col("inside"), F.col("bloc_exports") + F.col("exports")) * 100.0
    return now.where("linked and not bloc").select(
        "year", "candidate", "to_bloc", "from_bloc", inside.alias("inside_pct"), joined.alias("inside_pct_joined"),
        (joined - inside).alias("gain"))


def _basket(table: DataFrame, member: str, name: str) -> DataFrame:
    """(year, hs6, name, total, share): each product's share of a member's positive trade."""
    total = F.sum("value").over(Window.partitionBy("year", member))
    return (table.groupBy("year", member, "hs6").agg(sum_value()).where("value > 0")
            .select("year", "hs6", F.col(member).alias(name), total.alias("total"), (F.col("value") / total).alias("share")))


def trade_affinity(exports: DataFrame, imports: DataFrame, world: DataFrame, fact: DataFrame) -> DataFrame:
    """How well each ordered pair of members fits: trade intensity, match of supply and demand, rivalry.

    Baskets meet by year and product and are summed by pair, so there are at most
    as many rows as pairs of members times products and years.
    """
    sold, bought = _basket(exports, "exporter", "exporter"), _basket(imports, "importer", "importer")
    met = (bought.withColumn("kind", F.lit("demand")).unionByName(_basket(exports, "exporter", "importer").withColumn("kind", F.lit("rival")))
           .select("year", "hs6", "importer", "kind", F.col("share").alias("other")))
    overlap = F.least("share", "other")
    fits = (sold.join(met, ["year", "hs6"]).groupBy("year", "exporter", "importer")
            .agg(F.sum(F.when(F.col("kind") == "demand", overlap)).alias("match"),
                 F.sum(F.when(F.col("kind") == "rival", overlap)).alias("rivalry")))
    sellers = sold.groupBy("year", "exporter").agg(F.max("total").alias("sales"))
    buyers = bought.groupBy("year", "importer").agg(F.max("total").alias("purchases"))
    rivals = sellers.select("year", F.col("exporter").alias("importer"), F.lit(True).alias("exports_too"))
    trade = world.groupBy("year", "hs6").agg(sum_value()).where("value > 0").groupBy("year").agg(F.sum("value").alias("trade"))
    traded = fact.groupBy("year", "exporter", "importer").agg(sum_value(alias="traded"))
    pair = ["year", "exporter", "importer"]
    pairs = (sellers.join(buyers, "year").where("exporter != importer").join(trade, "year").join(rivals, ["year", "importer"], "left")
             .join(traded, pair, "left").join(fits, pair, "left").withColumn("traded", value_or_zero("traded")))
    return pairs.select(
        *pair, "traded", (F.col("traded") / F.col("sales") / (F.col("purchases") / F.col("trade"))).alias("intensity"),
        (value_or_zero("match") * 100.0).alias("complementarity"),
        F.when(F.col("exports_too"), value_or_zero("rivalry") * 100.0).alias("similarity"))
