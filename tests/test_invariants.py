"""Invariants that hold on any data: shares, totals, weighting, bounds, grouped versus single runs."""

import pytest
from pyspark.sql import functions as F

from tradelens.operators import indicators, overview, technology
from tradelens.plans import basket, bilateral, competitiveness
from tradelens.plans import overview as overview_plans
from tradelens.plans.inputs import TradeData

EPS = 1e-6


@pytest.fixture(scope="module")
def data(spark, sf001):
    return TradeData(spark, sf001)


def test_tier_shares_sum_to_100(spark, sf001):
    sums = (basket.tech_mix_by_year(spark, sf001).groupBy("side", "country", "year")
            .agg(F.sum("share_pct").alias("s")).collect())
    assert sums and all(abs(r["s"] - 100) < EPS for r in sums)


def test_turnover_is_twice_the_bloc_total(spark, sf001, data):
    turnover = overview.member_turnover(data.fact, data.members).agg(F.sum("turnover")).first()[0]
    total = overview.yearly_totals(data.fact).agg(F.sum("value")).first()[0]
    assert turnover == pytest.approx(2 * total, rel=EPS)
    shares = overview_plans.turnover_share(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert shares == pytest.approx(100.0, rel=EPS)


def test_panel_adds_up_to_whole_period_balance(spark, sf001):
    panel = (bilateral.bilateral_panel(spark, sf001).groupBy("a", "b")
             .agg(F.sum("v_ab").alias("v_ab"), F.sum("balance").alias("balance")))
    whole = bilateral.bilateral_balance(spark, sf001)
    rows = panel.join(whole.select("a", "b", F.col("v_ab").alias("w_ab"), F.col("balance").alias("w_bal")),
                      ["a", "b"]).collect()
    assert rows and all(r["v_ab"] == pytest.approx(r["w_ab"]) and r["balance"] == pytest.approx(r["w_bal"])
                        for r in rows)


def test_aggregate_index_is_trade_weighted_mean_and_finer_is_lower(data):
    gl = indicators.grubel_lloyd(data.fact, data.markets, "hs2")
    weighted = (gl.groupBy("year", "country", "market")
                .agg((F.sum((F.col("x") + F.col("m")) * F.col("gl")) / F.sum(F.col("x") + F.col("m"))).alias("w")))
    agg = indicators.grubel_lloyd_aggregate(data.fact, data.markets)
    hs2 = agg.where("level = 'hs2'").select("year", "country", "market", F.col("gl").alias("g2"))
    hs6 = agg.where("level = 'hs6'").select("year", "country", "market", F.col("gl").alias("g6"))
    rows = weighted.join(hs2, ["year", "country", "market"]).join(hs6, ["year", "country", "market"]).collect()
    assert rows
    assert all(r["w"] == pytest.approx(r["g2"], abs=1e-6) for r in rows)
    assert all(r["g6"] <= r["g2"] + 1e-9 for r in rows)


def test_hhi_lies_between_one_over_n_and_one(spark, sf001, data):
    basket_rows = indicators.product_basket(data.fact)
    h = indicators.hhi(basket_rows, ["year", "exporter", "importer"]).collect()
    assert h and all(1 / r["n_products"] - EPS <= r["hhi"] <= 1 + EPS for r in h)


def test_grouped_rca_equals_single_country_run(spark, sf001, data):
    grouped = competitiveness.rca(spark, sf001)
    country = grouped.select("country").first()[0]
    single = indicators.rca(data.world_exports.where(F.col("exporter") == country), data.world_totals)
    a = {(r["year"], r["product"]): r["rca"] for r in grouped.where(F.col("country") == country).collect()}
    b = {(r["year"], r["product"]): r["rca"] for r in single.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]) for k in a)


def test_grouped_market_share_equals_stored_table_form(data):
    one_pass = indicators.market_share_from_flows(data.flows, data.dim_country)
    two_tables = indicators.market_share(data.fact, data.world_imports, data.markets)
    keys = ["year", "country", "market", "product"]
    a = {tuple(r[k] for k in keys): r["share_pct"] for r in one_pass.collect()}
    b = {tuple(r[k] for k in keys): r["share_pct"] for r in two_tables.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]) for k in a)


def test_every_fact_row_gets_a_tier(data):
    enriched = technology.enrich_fact(data.fact, data.tech_lookup, data.dim_tech)
    assert enriched.count() == data.fact.count()
    assert enriched.where(F.col("tier").isNull()).count() == 0


def test_reconciliation_totals_from_flows_equal_stored_world_tables(data):
    from tradelens.operators import reconciliation
    a = {(r["flow"], r["year"], r["iso3"]): r["computed"]
         for r in reconciliation.computed_totals(data.flows, data.dim_country).collect()}
    b = {(r["flow"], r["year"], r["iso3"]): r["computed"]
         for r in reconciliation.computed_from_world_tables(data.world_exports, data.world_imports).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)
