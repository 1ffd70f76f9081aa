"""Range tables: hand-computed rows, and agreement with the whole-period jobs and the stored star."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.registry import job
from tests.support import data_dir, diff_rows, rows_of_spark
from tradelens.operators import periods
from tradelens.plans import build
from tradelens.plans.inputs import Source

SUMS = "year int, exporter string, importer string, hs6 string, value double"


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_overview_covers_gap_years_self_flows_and_ties(spark):
    sums = spark.createDataFrame([
        (2015, "A", "B", "010101", 100.0), (2015, "C", "C", "010101", 50.0),
        (2018, "A", "B", "020202", 300.0), (2018, "B", "A", "020202", 300.0)], SUMS)
    got = keyed(periods.overview_periods(sums), "first_year", "last_year", "iso3")
    # 2016 and 2017 are not years of the table, and C has no row in 2018
    assert {k[:2] for k in got} == {(2015, 2015), (2015, 2018), (2018, 2018)} and (2018, 2018, "C") not in got
    whole = got[2015, 2018, "A"]
    assert (whole.exports, whole.imports, whole.turnover) == (400.0, 300.0, 700.0)
    assert whole.share_pct == pytest.approx(700 / 1500 * 100)
    assert whole.cagr_pct == pytest.approx((6 ** (1 / 3) - 1) * 100)
    assert got[2015, 2018, "C"].turnover == 100.0 and got[2015, 2018, "C"].cagr_pct is None
    assert got[2015, 2015, "A"].cagr_pct is None
    assert [got[2018, 2018, m].export_rank for m in "AB"] == [1, 2]
    assert [got[2015, 2018, m].import_rank for m in "BAC"] == [1, 2, 3]


def test_basket_concentration_covers_products_beyond_the_leading_ones(spark):
    sums = spark.createDataFrame([
        (2020, "A", "B", "010101", 6.0), (2021, "A", "B", "010102", 2.0), (2021, "A", "B", "020202", 8.0),
        (2021, "A", "B", "030303", 0.0)], SUMS)
    got = keyed(periods.basket_periods(sums, k=1), "level", "first_year", "last_year", "side", "country")
    chapters, codes = got["hs2", 2020, 2021, "exporter", "A"], got["hs6", 2020, 2021, "importer", "B"]
    assert (chapters["product"], chapters.value, chapters.n_products, chapters.hhi) == ("01", 8.0, 2, 0.5)
    assert (codes["product"], codes.value, codes.share_pct, codes.n_products) == ("020202", 8.0, 50.0, 3)
    assert codes.hhi == pytest.approx((36 + 4 + 64) / 256)


def test_pair_chapters_add_up_to_all_products(spark):
    sums = spark.createDataFrame([
        (2020, "A", "B", "010101", 5.0), (2020, "B", "A", "020202", 9.0), (2021, "A", "B", "020202", 1.0),
        (2021, "A", "A", "010101", 7.0)], SUMS)
    got = keyed(periods.bilateral_periods(sums), "a", "b", "chapter", "first_year", "last_year")
    every = got["A", "B", "ALL", 2020, 2021]
    assert (every.v_ab, every.v_ba, every.balance, every.status) == (6.0, 9.0, -3.0, "deficit")
    assert every.asymmetry_pct == pytest.approx(20.0)
    assert got["A", "B", "02", 2020, 2021].v_ab == 1.0 and ("A", "B", "01", 2021, 2021) not in got
    assert len(got) == 2 + 3 + 3


def test_pair_baskets_rank_codes_within_a_chapter(spark):
    sums = spark.createDataFrame([
        (2020, "A", "B", "010101", 5.0), (2020, "A", "B", "010102", 5.0), (2020, "A", "B", "020202", 30.0)], SUMS)
    got = keyed(periods.bilateral_basket_periods(sums), "level", "chapter", "rank")
    assert {k: r["product"] for k, r in got.items()} == {
        ("hs2", "ALL", 1): "02", ("hs2", "ALL", 2): "01", ("hs6", "ALL", 1): "020202", ("hs6", "ALL", 2): "010101",
        ("hs6", "ALL", 3): "010102", ("hs6", "01", 1): "010101", ("hs6", "01", 2): "010102", ("hs6", "02", 1): "020202"}
    assert got["hs6", "01", 2].share_pct == 50.0 and got["hs2", "ALL", 1].share_pct == 75.0


@pytest.fixture(scope="module")
def stored(spark):
    root = tempfile.mkdtemp(prefix="tradelens-dataset-")
    build.rebuild_dataset(spark, data_dir("sf0.001"), root)
    return Source(dataset=root)


@pytest.mark.parametrize("name", [
    "overview_periods", "basket_periods", "bilateral_periods", "bilateral_basket_periods", "competitiveness_rankings",
    "reconcile", "load_star", "member_market_share_series", "competitiveness_panel", "member_scorecard",
    "trade_potential", "bilateral_reconciliation", "reconciliation_matrix_wide", "tech_mix_by_year", "top_products",
    "member_turnover", "trade_matrix", "label_products"])
def test_jobs_need_nothing_but_the_rebuilt_dataset(spark, stored, name):
    want = job(name)(spark, data_dir("sf0.001"))
    assert diff_rows(rows_of_spark(job(name)(spark, stored).select(*want.columns)), rows_of_spark(want)) == []


def test_whole_range_agrees_with_the_whole_period_jobs(spark, stored):
    def whole(name):
        table = job(name)(spark, stored)
        return table.where(f"first_year = {years.first} and last_year = {years.last}").drop("first_year", "last_year")

    years = job("yearly_totals")(spark, stored).agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    turnover = job("member_turnover")(spark, stored).select("iso3", "turnover").where("turnover is not null")
    assert diff_rows(rows_of_spark(whole("overview_periods").select("iso3", "turnover")), rows_of_spark(turnover)) == []
    balance = job("bilateral_balance")(spark, stored)
    pairs = whole("bilateral_periods").where("chapter = 'ALL'").select(*balance.columns)
    assert diff_rows(rows_of_spark(pairs), rows_of_spark(balance)) == []
    profile = job("concentration_profile")(spark, stored).select("side", "country", "hhi", "n_products")
    baskets = whole("basket_periods").where("level = 'hs2' and rank = 1").select(*profile.columns)
    assert diff_rows(rows_of_spark(baskets), rows_of_spark(profile)) == []


def test_bilateral_jobs_take_a_chapter(spark, stored):
    one = job("bilateral_balance")(spark, stored, chapter="01")
    period = job("bilateral_periods")(spark, stored).where("chapter = '01'")
    span = period.agg(F.min("first_year"), F.max("last_year")).first()
    same = period.where((F.col("first_year") == span[0]) & (F.col("last_year") == span[1])).select(*one.columns)
    assert diff_rows(rows_of_spark(one), rows_of_spark(same)) == []
