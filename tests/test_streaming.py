"""Streaming jobs over small landing files built by the test, with a restart in between."""

import os
from datetime import datetime

import pytest

from tradelens.sources import LANDED_SCHEMAS, read_star_table
from tradelens.streaming import run_intra_bloc_fact, run_world_exports_upsert, run_world_totals

# Made-up flow rows: two members (codes 10, 20 -> AAA, BBB) and one other country (30).
FIRST = [
    ("flows_h12_y2020_r1.csv", 2020, 10, 20, "10121", 1.0, "2", datetime(2021, 2, 1)),
    ("flows_h12_y2020_r1.csv", 2020, 10, 20, "10121", 1.0, "2", datetime(2021, 2, 1)),
    ("flows_h12_y2020_r1.csv", 2020, 30, 10, "020202", None, "NA", datetime(2021, 2, 2)),
]
SECOND = [
    ("flows_h12_y2021_r1.csv", 2021, 20, 30, "020202", 4.0, "", datetime(2022, 2, 1)),
    # a late row of an old year
    ("flows_h12_y2020_r1.csv", 2020, 20, 10, "10121", 0.5, "1.5", datetime(2022, 6, 1)),
]


@pytest.fixture()
def landed(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(10, "A", "AA", "AAA"), (20, "B", "BB", "BBB"), (30, "C", "CC", "CCC")],
                          LANDED_SCHEMAS["country_codes"]).write.parquet(f"{src}/country_codes.parquet")
    spark.createDataFrame([("AAA", "Aa", 0.0, 0.0, 2000, 10), ("BBB", "Bb", 1.0, 1.0, 2001, 20)],
                          LANDED_SCHEMAS["bloc_members"]).write.parquet(f"{src}/bloc_members.parquet")
    return src


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, LANDED_SCHEMAS["trade_flows"]).write.parquet(f"{folder}/{name}")


def run_twice(spark, scratch, start):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    land(spark, landing, FIRST, "a")
    start(f"{landing}/*", table, ckpt).awaitTermination()
    land(spark, landing, SECOND, "b")
    start(f"{landing}/*", table, ckpt).awaitTermination()
    # a third run with nothing new must not change anything
    start(f"{landing}/*", table, ckpt).awaitTermination()
    return read_star_table(spark, table, "")


def test_world_totals_count_each_row_once_and_update_old_years(spark, scratch):
    table = run_twice(spark, scratch, lambda l, t, c: run_world_totals(spark, l, t, c))
    got = {(r["year"], r["hs6"]): r["value"] for r in table.collect()}
    assert got == {(2020, "010121"): 2500.0, (2020, "020202"): 0.0, (2021, "020202"): 4000.0}


def test_world_exports_merge_changed_keys(spark, scratch, landed):
    table = run_twice(spark, scratch, lambda l, t, c: run_world_exports_upsert(spark, l, landed, t, c))
    got = sorted((r["year"], r["exporter"], r["hs6"], r["value"]) for r in table.collect())
    assert got == [(2020, "AAA", "010121", 2000.0), (2020, "BBB", "010121", 500.0), (2021, "BBB", "020202", 4000.0)]


def test_intra_bloc_fact_appends_exactly_once(spark, scratch, landed):
    table = run_twice(spark, scratch, lambda l, t, c: run_intra_bloc_fact(spark, l, landed, t, c))
    got = sorted((r["year"], r["exporter"], r["importer"], r["hs6"], r["value"], r["qty"]) for r in table.collect())
    assert got == [(2020, "AAA", "BBB", "010121", 1000.0, 2.0), (2020, "AAA", "BBB", "010121", 1000.0, 2.0),
                   (2020, "BBB", "AAA", "010121", 500.0, 1.5)]
    assert os.path.isdir(f"{scratch}/table/_spark_metadata")


def test_merge_recovers_from_a_stop_between_delete_and_move(spark, scratch):
    from tradelens.streaming.flows import WORLD_EXPORT_KEYS, merge_by_key
    table, staging = f"{scratch}/table", f"{scratch}/staging"
    batch = lambda *rows: spark.createDataFrame(rows, "year int, exporter string, hs6 string, value double")
    merge_by_key(spark, batch((2020, "AAA", "010101", 1.0), (2020, "BBB", "010101", 2.0)), table, WORLD_EXPORT_KEYS, staging, 0)
    changed = batch((2020, "AAA", "010101", 5.0))
    merge_by_key(spark, changed, table, WORLD_EXPORT_KEYS, staging, 1)
    os.rename(f"{table}/year=2020", f"{scratch}/lost")  # the state after the old folder went and before the new one came
    merge_by_key(spark, changed, table, WORLD_EXPORT_KEYS, staging, 1)
    got = sorted((r["exporter"], r["value"]) for r in read_star_table(spark, table, "").collect())
    assert got == [("AAA", 5.0), ("BBB", 2.0)]
    for batch_id in range(2, 6):
        merge_by_key(spark, changed, table, WORLD_EXPORT_KEYS, staging, batch_id)
    assert sorted(os.listdir(staging)) == ["0", "1"]
