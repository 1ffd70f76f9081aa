"""The rebuilt dataset goes live as a whole or not at all."""

import pytest

from tests.support import data_dir, diff_rows, rows_of_spark
from tradelens.operators.quality import CheckFailed
from tradelens.plans import build
from tradelens.sources import LANDED_SCHEMAS, open_dataset

TABLES = {"fact_hs6", "world_exports", "world_imports", "world_totals", "crosscheck", "dim_country", "dim_product",
          "dim_hs2", "lookup_hs6_tech", "dim_tech"}


def landed_copy(spark, folder, **changed):
    """The smallest landed tables with some of them replaced."""
    for name in LANDED_SCHEMAS:
        table = changed.get(name, spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet"))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def counts(spark, root):
    return {name: table.count() for name, table in open_dataset(spark, root).items()}


class Stop(RuntimeError):
    pass


def test_a_stop_leaves_the_earlier_dataset_and_a_rerun_replaces_it(spark, scratch, monkeypatch):
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/trade_flows.parquet")
    fewer = landed_copy(spark, f"{scratch}/fewer", trade_flows=flows.where("i % 2 = 0"))
    root = f"{scratch}/dataset"
    build.rebuild_dataset(spark, fewer, root)
    before = counts(spark, root)
    assert set(before) == TABLES

    for step in ("_write_star", "_run_together", "publish"):
        done = getattr(build, step)

        def stop(*args, step=step, done=done, **kwargs):
            if step != "publish":
                done(*args, **kwargs)  # its tables are written, the rest is not
            raise Stop

        with monkeypatch.context() as patch:
            patch.setattr(build, step, stop)
            with pytest.raises(Stop):
                build.rebuild_dataset(spark, data_dir("sf0.001"), root)
        assert counts(spark, root) == before, step

    again = build.rebuild_dataset(spark, data_dir("sf0.001"), root)
    undisturbed = build.rebuild_dataset(spark, data_dir("sf0.001"), f"{scratch}/other")
    assert diff_rows(rows_of_spark(again), rows_of_spark(undisturbed)) == []
    after = counts(spark, root)
    assert after == {r["table_name"]: r["n_rows"] for r in again.collect()} and after != before


def test_nothing_is_written_before_the_checks_pass(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/tech_doc_lines.parquet")
    # a second, made-up document puts a listed group under another category
    other = spark.createDataFrame([("other", 1, "LDC01 x"), ("other", 2, "001 x"), ("other", 3, "LDC10 x"), ("other", 4, "781 x")],
                                  lines.schema)
    listed = {(r["sitc_group"], r["tech_code"]) for r in build.TradeData(spark, data_dir("sf0.001")).hierarchy.collect()}
    assert {g for g, _ in listed} & {"001", "781"} and not {("001", "LDC01"), ("781", "LDC10")} <= listed
    folder = landed_copy(spark, f"{scratch}/landed", tech_doc_lines=lines.unionByName(other))
    for job in (build.rebuild_dataset, build.build_tech_lookup):
        with pytest.raises(CheckFailed, match="two categories"):
            job(spark, folder, f"{scratch}/out")
    with pytest.raises(ValueError, match="no complete dataset"):
        open_dataset(spark, f"{scratch}/out")


def test_tables_without_rows_are_counted(spark, scratch):
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/trade_flows.parquet")
    folder = landed_copy(spark, f"{scratch}/landed", trade_flows=flows.limit(0))
    got = {r["table_name"]: (r["n_rows"], r["total_value"]) for r in build.rebuild_dataset(spark, folder, f"{scratch}/out").collect()}
    assert set(got) == TABLES and got["fact_hs6"] == got["world_totals"] == (0, 0.0) and got["dim_country"] == (11, None)


def test_single_year_rebuild_does_not_trust_an_unfinished_star(spark, scratch, monkeypatch):
    out, src = f"{scratch}/star", data_dir("sf0.001")
    flows = spark.read.parquet(f"{src}/trade_flows.parquet")
    early = landed_copy(spark, f"{scratch}/early", trade_flows=flows.where("t < 2018"))
    write = build.write_parquet

    def stop_at_dimensions(table, path):
        if path.endswith("dim_product"):
            raise Stop
        write(table, path)

    with monkeypatch.context() as patch:
        patch.setattr(build, "write_parquet", stop_at_dimensions)
        with pytest.raises(Stop):
            build.build_star_schema(spark, early, out)
    build.rebuild_star_year(spark, src, out, year=2019)
    whole = build.build_star_schema(spark, src, f"{scratch}/whole").groupBy("year").count()
    assert diff_rows(rows_of_spark(build.read_star_table(spark, out, "fact_hs6").groupBy("year").count()),
                     rows_of_spark(whole)) == []
