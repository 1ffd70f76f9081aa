"""Star build round trips, single-year rebuilds and stored layouts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelens.plans import build, technology
from tradelens.plans.inputs import TradeData
from tradelens.sources import STAR_FACTS, read_star_table
from tests.support import data_dir, diff_rows, rows_of_spark


def snapshot(spark, root, name):
    return rows_of_spark(read_star_table(spark, root, name).select("year", *[
        c for c in read_star_table(spark, root, name).columns if c != "year"]))


def test_build_writes_every_table_partitioned_by_year(spark, scratch):
    src = data_dir("sf0.001")
    out = f"{scratch}/star"
    fact = build.build_star_schema(spark, src, out)
    d = TradeData(spark, src)
    assert diff_rows(rows_of_spark(fact), rows_of_spark(d.fact)) == []
    for name in STAR_FACTS:
        assert any(p.startswith("year=") for p in os.listdir(f"{out}/{name}"))
    assert diff_rows(rows_of_spark(read_star_table(spark, out, "world_exports").select("year", "exporter", "hs6", "value")),
                     rows_of_spark(d.world_exports)) == []
    assert spark.read.parquet(f"{out}/dim_country").count() == 11


def test_rebuild_replaces_only_its_year_and_reruns_cleanly(spark, scratch):
    src = data_dir("sf0.001")
    out = f"{scratch}/star"
    build.build_star_schema(spark, src, out)
    before = {n: snapshot(spark, out, n) for n in STAR_FACTS}
    first = rows_of_spark(build.rebuild_star_year(spark, src, out, year=2019))
    # a rerun, as after a stop, gives the same tables and result
    second = rows_of_spark(build.rebuild_star_year(spark, src, out, year=2019))
    assert diff_rows(first, second) == []
    for n in STAR_FACTS:
        assert diff_rows(snapshot(spark, out, n), before[n]) == []
    got = {r[0]: r[1] for r in first[1]}
    assert got["fact_hs6"] == TradeData(spark, src).fact.where(F.col("year") == 2019).count()


def test_year_filter_prunes_stored_partitions(spark, scratch):
    out = f"{scratch}/star"
    build.build_star_schema(spark, data_dir("sf0.001"), out)
    df = read_star_table(spark, out, "fact_hs6").where(F.col("year") == 2019)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_lookup_csv_is_sorted_and_round_trips(spark, scratch):
    src = data_dir("sf0.001")
    lookup = technology.build_tech_lookup(spark, src, f"{scratch}/tech")
    keys = [r["hs6"] for r in lookup.collect()]
    assert keys == sorted(keys)
    assert diff_rows(rows_of_spark(lookup), rows_of_spark(TradeData(spark, src).tech_lookup)) == []
    dim = spark.read.option("header", True).csv(f"{scratch}/tech/dim_tech")
    assert [r["tech_code"] for r in dim.collect()] == sorted(r["tech_code"] for r in dim.collect())


def test_stored_star_serves_the_indicators(spark, scratch):
    from tradelens.operators import dims, indicators, technology as tech_ops
    from tradelens.plans import build as build_plans
    from tradelens.sources import load_star
    src = data_dir("sf0.01")
    build_plans.build_star_schema(spark, src, f"{scratch}/star")
    technology.build_tech_lookup(spark, src, f"{scratch}/tech")
    build_plans.build_dim_hs2(spark, src, f"{scratch}/hs2")
    star = load_star(spark, f"{scratch}/star", f"{scratch}/tech", f"{scratch}/hs2")
    assert {"fact_hs6", "world_exports", "world_imports", "world_totals", "dim_country", "dim_product",
            "lookup_hs6_tech", "dim_tech", "dim_hs2"} <= set(star)
    assert star["world_exports"].where("hs2 is null").count() == 0
    d = TradeData(spark, src)
    from_star = indicators.rca(star["world_exports"], star["world_totals"])
    assert diff_rows(rows_of_spark(from_star), rows_of_spark(indicators.rca_from_flows(d.flows, d.dim_country))) == []
    markets = dims.market_members(d.members)
    share = indicators.market_share(star["fact_hs6"], star["world_imports"], markets)
    assert diff_rows(rows_of_spark(share.select(*sorted(share.columns))),
                     rows_of_spark(indicators.market_share_from_flows(d.flows, d.dim_country)
                                   .select(*sorted(share.columns)))) == []
    enriched = tech_ops.enrich_fact(star["fact_hs6"].select(*d.fact.columns), star["lookup_hs6_tech"],
                                    star["dim_tech"])
    assert enriched.count() == d.fact.count()


def test_rebuild_leaves_no_rows_of_a_withdrawn_year(spark, scratch):
    from tradelens.sources import LANDED_SCHEMAS
    src, out, fewer = data_dir("sf0.001"), f"{scratch}/star", f"{scratch}/fewer"
    build.build_star_schema(spark, src, out)
    others = {n: snapshot(spark, out, n) for n in STAR_FACTS}
    for name in LANDED_SCHEMAS:
        table = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "trade_flows":
            table = table.where(~F.col("file_name").contains("_y2019"))
        table.write.parquet(f"{fewer}/{name}.parquet")
    got = {r[0]: r[1:] for r in build.rebuild_star_year(spark, fewer, out, year=2019).collect()}
    assert got == {n: (0, 0.0) for n in STAR_FACTS}
    for n in STAR_FACTS:
        assert read_star_table(spark, out, n).where("year = 2019").isEmpty()
        assert others[n][1] and not read_star_table(spark, out, n).where("year = 2018").isEmpty()


@pytest.mark.parametrize("name", ["trade_matrix", "bilateral_balance", "concentration_profile", "member_ranking", "rca", "market_share"])
def test_jobs_agree_on_landed_flows_and_on_the_stored_star(spark, stored_star, name):
    from tests.registry import job
    from tradelens.plans.inputs import Source
    landed, star = data_dir("sf0.001"), stored_star
    from_flows = job(name)(spark, Source(landed, years=(2017, 2019)))
    from_star = job(name)(spark, Source(landed, years=(2017, 2019), star=star)).select(*from_flows.columns)
    assert diff_rows(rows_of_spark(from_flows), rows_of_spark(from_star)) == []
    plan = from_star._jdf.queryExecution().executedPlan().toString()
    assert "trade_flows" not in plan and "PartitionFilters: [isnotnull(year" in plan


@pytest.fixture(scope="module")
def stored_star(spark):
    out = tempfile.mkdtemp(prefix="tradelens-star-")
    build.build_star_schema(spark, data_dir("sf0.001"), out)
    return out
