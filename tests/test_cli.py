import os

from tradelens.__main__ import jobs, main


def test_job_list_covers_the_plans():
    names = set(jobs())
    assert {"top_rca", "build_star_schema", "reconciliation_report", "tech_mix_compare", "market_share_hs6"} <= names
    assert all(not n.startswith("_") for n in names)


def test_run_writes_the_result(spark, scratch):
    from tests.support import data_dir
    out = f"{scratch}/out"
    assert main(["run", "member_ranking", "--source", data_dir("sf0.001"), "--out", out]) == 0
    assert os.path.exists(f"{out}/_SUCCESS")
    assert spark.read.parquet(out).count() > 0
