"""Hand-computed cases of the members' trade with the world."""

from datetime import datetime, timezone

import pytest

from tradelens.operators import reconciliation, world_trade

FLOWS = "year int, exporter_code int, importer_code int, hs6 string, value double, qty double"


@pytest.fixture(scope="module")
def codes(spark):
    # member A has two codes
    return spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "country_code int, iso3 string")


def test_suppliers_are_codes_and_fellow_members_exclude_the_importer(spark, codes):
    flows = spark.createDataFrame([
        (2020, 9, 1, "010101", 30.0, None), (2020, 9, 2, "010101", 10.0, None), (2020, 3, 1, "010101", 40.0, None),
        (2020, 2, 1, "010101", 20.0, None), (2020, 8, 1, "010101", None, None), (2020, 9, 3, "010101", 0.0, None),
        (2020, 9, 9, "010101", 5.0, None)], FLOWS)
    row, = world_trade.supplier_dependency(flows, codes).collect()
    # 3 and 9 both deliver 40; the smaller code leads; code 2 is the importer itself
    assert (row.importer, row.value, row.n_suppliers, row.top_supplier, row.top_share_pct) == ("A", 100.0, 3, 3, 40.0)
    assert row.hhi == pytest.approx(0.36) and row.bloc_share_pct == pytest.approx(40.0)


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_price_index_is_the_mean_of_old_and_new_baskets(spark, codes, scale):
    flows = spark.createDataFrame([
        (2018, 1, 9, "010101", 70.0, 7.0), (2020, 1, 9, "010101", 100.0, 10 * scale),
        (2020, 2, 9, "020202", 100.0, 10.0), (2021, 1, 9, "010101", 400.0, 20 * scale), (2021, 1, 9, "020202", 50.0, 5.0),
        (2021, 1, 9, "020202", 50.0, None), (2021, 1, 9, "030303", 50.0, 5.0)], FLOWS)
    row, = world_trade.export_price_volume(flows, codes).collect()
    assert (row.exporter, row.year, row.n_matched, row.value_index) == ("A", 2021, 2, 225.0)
    # old quantities at new prices cost 300 instead of 200, new quantities at old prices 250 instead of 450
    assert row.price_index == pytest.approx((300 / 200 * 450 / 250) ** 0.5 * 100)
    assert row.price_index * row.volume_index == pytest.approx(22500)


def test_potential_includes_pairs_that_never_traded(spark):
    exports = spark.createDataFrame([(2020, "A", "x", 50.0), (2020, "B", "x", 10.0), (2020, "A", "y", 5.0)],
                                    "year int, exporter string, hs6 string, value double")
    imports = spark.createDataFrame([(2020, "B", "x", 40.0), (2020, "C", "x", 70.0), (2020, "B", "y", 5.0)],
                                    "year int, importer string, hs6 string, value double")
    fact = spark.createDataFrame([(2020, "A", "B", "x", 15.0), (2020, "A", "B", "y", 5.0)],
                                 "year int, exporter string, importer string, hs6 string, value double")
    got = {(r.exporter, r.importer, r.hs6): (r.traded, r.potential)
           for r in world_trade.trade_potential(exports, imports, fact).collect()}
    assert got == {("A", "B", "x"): (15.0, 25.0), ("A", "C", "x"): (0.0, 50.0), ("B", "C", "x"): (0.0, 10.0)}


def test_growth_is_split_into_effects_that_add_up(spark, codes):
    flows = spark.createDataFrame([
        # last year: A sells 100 of x and 100 of y to 9; 8 sells 100 of x to 9 and 100 of x to 7
        (2020, 1, 9, "x", 60.0, None), (2020, 2, 9, "x", 40.0, None), (2020, 1, 9, "y", 100.0, None),
        (2020, 8, 9, "x", 100.0, None), (2020, 8, 7, "x", 100.0, None),
        # this year: y is gone; market 9 buys 400 of x, market 7 buys 500
        (2021, 1, 9, "x", 300.0, None), (2021, 8, 9, "x", 100.0, None), (2021, 8, 7, "x", 500.0, None),
        (2021, 3, 9, "x", None, None), (2023, 1, 9, "x", 1.0, None)], FLOWS)
    row, = world_trade.export_growth_sources(flows, codes).collect()
    # the world grows from 400 to 900, x from 300 to 900, x in market 9 from 200 to 400; y ends
    assert tuple(row) == ("A", 2021, 100.0, pytest.approx(250.0), pytest.approx(-150.0), pytest.approx(-100.0), pytest.approx(100.0))


def test_a_candidate_brings_its_own_trade_with_it(spark, codes):
    countries = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (7, "C"), (8, "C"), (9, "D"), (6, None)],
                                      "country_code long, country_iso3 string")
    flows = spark.createDataFrame([
        (2020, 1, 3, "x", 50.0, None), (2020, 1, 7, "x", 30.0, None), (2020, 2, 6, "x", 20.0, None), (2020, 8, 3, "x", 10.0, None),
        (2020, 7, 8, "x", 5.0, None), (2020, 8, 9, "x", 85.0, None), (2021, 9, 1, "x", 4.0, None)], FLOWS)
    got = {(r.year, r.candidate): tuple(r)[2:] for r in world_trade.accession_candidates(flows, countries, codes).collect()}
    # C takes 30 and sells 10 to members, 5 between its own codes and 85 elsewhere: (50 + 45) / (100 + 100)
    assert got == {(2020, "C"): (10.0, 30.0, 50.0, 47.5, -2.5), (2021, "D"): (4.0, 0.0, None, 100.0, None)}


def test_affinity_of_members_that_never_traded(spark):
    exports = spark.createDataFrame([(2020, "A", "x", 30.0), (2020, "A", "y", 10.0), (2020, "B", "x", 5.0), (2020, "B", "z", 5.0)],
                                    "year int, exporter string, hs6 string, value double")
    imports = spark.createDataFrame([(2020, "B", "y", 20.0), (2020, "C", "z", 8.0), (2020, "B", "x", 0.0)],
                                    "year int, importer string, hs6 string, value double")
    world = spark.createDataFrame([(2020, "x", 50.0), (2020, "y", 40.0), (2020, "z", 10.0)], "year int, hs6 string, value double")
    fact = spark.createDataFrame([(2020, "A", "B", "y", 10.0)], "year int, exporter string, importer string, hs6 string, value double")
    got = {(r.exporter, r.importer): tuple(r)[3:] for r in world_trade.trade_affinity(exports, imports, world, fact).collect()}
    assert got == {("A", "B"): (10.0, pytest.approx(10 / 40 / (20 / 100)), 25.0, 50.0), ("A", "C"): (0.0, 0.0, 0.0, None),
                   ("B", "C"): (0.0, 0.0, 50.0, None)}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_landing_months_are_those_of_utc(spark, codes, zone):
    moments = [datetime(2021, 1, 31, 23, 30, tzinfo=timezone.utc), datetime(2021, 2, 1, 0, 30, tzinfo=timezone.utc),
               datetime(2021, 5, 1, tzinfo=timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        landed = spark.createDataFrame([("f_y2019_r", i, v, at) for i, v, at in zip((1, 2, 1), (2.0, 1.0, None), moments)],
                                       "file_name string, i long, v double, loaded_at timestamp")
        rows = sorted(world_trade.revision_history(landed, codes).collect(), key=lambda r: r.landed_month)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(str(r.landed_month), r.n_rows, r.added, r.total, r.revision_pct) for r in rows] == [
        ("2021-01-01", 1, 2000.0, 2000.0, None), ("2021-02-01", 1, 1000.0, 3000.0, 50.0), ("2021-05-01", 1, 0.0, 3000.0, 0.0)]


def test_declarations_meet_computed_trade_from_both_ends(spark):
    fact = spark.createDataFrame([(2020, "A", "B", 110.0), (2020, "A", "A", 9.0), (2020, "B", "A", None)],
                                 "year int, exporter string, importer string, value double")
    cross = spark.createDataFrame([
        (2020, "A", "B", "X", 100.0), (2020, "A", "B", "X", 90.0), (2020, "B", "A", "M", 0.0), (2020, "A", "WLD", "X", 7.0),
        (2025, "B", "A", "X", 5.0), (2025, "A", "B", "M", None)],
        "year int, reporter_iso3 string, partner_iso3 string, flow string, declared_value double")
    got = {(r.year, r.exporter, r.importer): tuple(r)[3:]
           for r in reconciliation.bilateral_reconciliation(fact, cross).collect()}
    assert got == {(2020, "A", "B"): (110.0, 100.0, 0.0, 10.0, float("inf"), -100.0),
                   (2020, "B", "A"): (0.0, None, None, None, None, None), (2025, "B", "A"): (None, 5.0, None, None, None, None)}
