"""Physical-plan properties: no Python in the hot path, broadcast dimensions, pruned scans."""

import pytest

from tests.registry import job
from tradelens.plans.reference_sql import reference_sql

NAMES = sorted(n for n in reference_sql() if job(n) is not None and "out_dir" not in job(n).__code__.co_varnames)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf(spark, sf001, name):
    plan = plan_of(job(name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_joins_broadcast_the_member_codes(spark, sf001):
    from tradelens.plans.inputs import TradeData
    plan = plan_of(TradeData(spark, sf001).fact)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_flow_scan_reads_only_needed_columns(spark, sf001):
    df = job("yearly_totals")(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "trade_flows" in line and "ReadSchema" in line]
    assert scan and all("loaded_at" not in line and "q:" not in line for line in scan)


@pytest.fixture()
def static_plans(spark):
    """Plans without adaptive re-planning, so shared exchanges show in the plan text."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("name", NAMES)
def test_flow_table_is_read_at_most_once(spark, sf001, static_plans, name):
    import re
    plan = plan_of(job(name)(spark, sf001))
    assert len(re.findall(r"FileScan parquet [^\n]*trade_flows", plan)) <= 1


def test_fact_is_never_shuffled_for_a_join(spark, sf001, static_plans):
    from tradelens.plans.inputs import TradeData
    d = TradeData(spark, sf001)
    for df in (d.fact, d.enriched_fact):
        assert "SortMergeJoin" not in plan_of(df)


def test_oversized_lookup_is_not_broadcast(spark):
    from tradelens.operators.common import bounded_broadcast
    df = spark.range(10)
    assert "broadcast" in bounded_broadcast(df, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in bounded_broadcast(df, 9)._jdf.queryExecution().analyzed().toString().lower()


def test_large_flows_are_not_shuffled_by_country(spark, sf001, scratch, static_plans):
    from tradelens.plans.inputs import TradeData
    for name in ("country_codes", "bloc_members", "product_codes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(8).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf001}/trade_flows.parquet").write.parquet(f"{scratch}/trade_flows.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # the flow table is larger
    try:
        d = TradeData(spark, scratch)
        for df in (d.fact, d.world_exports, job("rca")(spark, scratch), job("market_share")(spark, scratch)):
            assert "hashpartitioning(exporter_code" not in plan_of(df) and "hashpartitioning(importer_code" not in plan_of(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_flow_rows_are_dealt_out_before_they_are_grouped(spark, static_plans):
    from tradelens.operators.quality import validate_raw_flows
    row = ("flows_y2015.csv", 2015, 4, 8, "010121", 1.5, "2")
    landed = spark.createDataFrame([row, row, row, (*row[:6], None)], "file_name string, t int, i long, j long, k string, v double, q string")
    found = validate_raw_flows(landed, spark.createDataFrame([(4,), (8,)], "country_code long"))
    before, _, after = plan_of(found).partition("REPARTITION_BY_COL")
    assert "HashAggregate" in before and after and "HashAggregate(keys=[file_name" not in after.split("BroadcastExchange")[0]
    assert {(r["issue"], r["n_rows"]) for r in found.collect()} == {("repeated_row", 2), ("bad_quantity", 1)}
