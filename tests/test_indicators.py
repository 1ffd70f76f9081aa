"""Hand-computed cases for the indicators, run in grouped form."""

import pytest
from pyspark.sql import functions as F

from tradelens.operators import indicators


def basket(spark, rows, cols="grp string, product string, value double"):
    return spark.createDataFrame(rows, cols)


def facts(spark, rows):
    """Fact rows (year, exporter, importer, hs6, value)."""
    df = spark.createDataFrame(rows, "year int, exporter string, importer string, hs6 string, value double")
    return df.withColumn("qty", F.lit(None).cast("double"))


def markets_of(spark, rows):
    return spark.createDataFrame(rows, "country string, market string, partner string")


def by_product(rows, col):
    return {r["product"]: r[col] for r in rows}


def test_market_share_sums_shipments_and_skips_empty_markets(spark):
    # 10: 30 of 120; 20: two shipments, 12 + 6 of 45; 70: the partner imports nothing
    fact = facts(spark, [(2018, "A", "B", "100000", 30.0), (2018, "A", "B", "200100", 12.0),
                         (2018, "A", "B", "200200", 6.0), (2018, "A", "B", "700000", 3.0)])
    imports = spark.createDataFrame(
        [(2018, "B", "100000", 90.0), (2018, "B", "109900", 30.0), (2018, "B", "200100", 45.0),
         (2018, "B", "700000", 0.0), (2018, "B", "900000", 8.0)], "year int, importer string, hs6 string, value double")
    out = indicators.market_share(fact, imports, markets_of(spark, [("A", "B", "B")])).collect()
    assert by_product(out, "share_pct") == {"10": pytest.approx(25.0), "20": pytest.approx(40.0), "70": None}


def test_market_share_product_absent_from_market(spark):
    fact = facts(spark, [(2020, "A", "B", "AA0000", 5.0)])
    imports = spark.createDataFrame([(2020, "B", "BB0000", 9.0)], "year int, importer string, hs6 string, value double")
    out = indicators.market_share(fact, imports, markets_of(spark, [("A", "B", "B")])).collect()
    assert [(r["product"], r["share_pct"]) for r in out] == [("AA", None)]


def rca_case(spark, x, w):
    exports = spark.createDataFrame([(2020, "C", p + "0000", float(v)) for p, v in x.items()],
                                    "year int, exporter string, hs6 string, value double")
    totals = spark.createDataFrame([(2020, p + "0000", float(v)) for p, v in w.items()],
                                   "year int, hs6 string, value double")
    return indicators.rca(exports, totals).collect()


def test_rca_hand_computed(spark):
    # shares of the country 60, 30 and 10 %, of the world 30, 50 and 20 %
    got = by_product(rca_case(spark, {"10": 60, "20": 30, "30": 10}, {"10": 300, "20": 500, "30": 200}), "rca")
    assert got == {"10": pytest.approx(2.0), "20": pytest.approx(0.6), "30": pytest.approx(0.5)}


def test_rca_world_total_includes_products_not_exported(spark):
    # the world's 200 of product 30 halve the weight of the other two
    got = by_product(rca_case(spark, {"10": 25, "20": 75}, {"10": 100, "20": 100, "30": 200}), "rca")
    assert got == {"10": pytest.approx(1.0), "20": pytest.approx(3.0)}


def test_rca_without_world_value_is_null(spark):
    got = by_product(rca_case(spark, {"AA": 10, "BB": 10}, {"AA": 50}), "rca")
    assert got["AA"] == pytest.approx(0.5)
    assert got["BB"] is None


def test_rca_of_exactly_one_is_labelled_but_not_counted(spark):
    from tradelens.operators import rankings
    rows = spark.createDataFrame(rca_case(spark, {"AA": 50, "BB": 50}, {"AA": 500, "BB": 500}))
    top = rankings.top_rca(rows).collect()
    assert {r["status"] for r in top} == {"advantage"}
    counts = indicators.rca_advantage_count(rows).collect()[0]
    assert (counts["n_relevant"], counts["n_advantage"]) == (2, 0)


def gl_case(spark, x, m, level="hs2"):
    rows = [(2020, "A", "B", p + "0000", float(v)) for p, v in x.items()]
    rows += [(2020, "B", "A", p + "0000", float(v)) for p, v in m.items()]
    return facts(spark, rows)


def test_grubel_lloyd_partial_one_way_and_balanced(spark):
    # 10: 1 - 60 / 120; 20: imports only; 30: equal; 40: no trade, no row
    fact = gl_case(spark, {"10": 90, "20": 0, "30": 40, "40": 0}, {"10": 30, "20": 70, "30": 40, "40": 0})
    out = indicators.grubel_lloyd(fact, markets_of(spark, [("A", "B", "B")])).collect()
    assert by_product(out, "gl") == {"10": pytest.approx(50.0), "20": pytest.approx(0.0), "30": pytest.approx(100.0)}


def test_grubel_lloyd_aggregate_single_product(spark):
    fact = gl_case(spark, {"10": 45}, {"10": 75})
    out = indicators.grubel_lloyd_aggregate(fact, markets_of(spark, [("A", "B", "B")]), ("hs2",)).collect()
    assert out[0]["gl"] == pytest.approx(75.0)  # 1 - 30 / 120
    assert out[0]["band"] == "high"


def test_grubel_lloyd_aggregate_is_trade_weighted(spark):
    # differences 40 + 80 over a trade of 80 + 120; the plain mean of both indices would be 41.7
    fact = gl_case(spark, {"10": 60, "20": 20}, {"10": 20, "20": 100})
    out = indicators.grubel_lloyd_aggregate(fact, markets_of(spark, [("A", "B", "B")]), ("hs2",)).collect()
    assert out[0]["gl"] == pytest.approx(40.0)


def test_grubel_lloyd_histogram_keeps_empty_bins(spark):
    fact = gl_case(spark, {"AA": 30}, {"AA": 70})
    gl = indicators.grubel_lloyd(fact, markets_of(spark, [("A", "B", "B")]))
    agg = indicators.grubel_lloyd_aggregate(fact, markets_of(spark, [("A", "B", "B")]), ("hs2",)).collect()
    assert agg[0]["gl"] == pytest.approx(60.0) and agg[0]["band"] == "high"
    hist = {r["bin"]: r["n_products"] for r in indicators.gl_histogram(gl).collect()}
    assert hist == {"0-20": 0, "20-40": 0, "40-60": 1, "60-80": 0, "80-100": 0}


def test_gl_bloc_pools_partners_before_difference(spark):
    # A exports 100 to B and imports 100 from C: pooled, the chapter is balanced
    fact = facts(spark, [(2020, "A", "B", "AA0000", 100.0), (2020, "C", "A", "AA0000", 100.0)])
    markets = markets_of(spark, [("A", "BLOC", "B"), ("A", "BLOC", "C")])
    out = indicators.grubel_lloyd_aggregate(fact, markets, ("hs2", "hs6")).collect()
    assert {r["level"]: r["gl"] for r in out} == {"hs2": pytest.approx(100.0), "hs6": pytest.approx(100.0)}


def test_hhi_of_uneven_and_borderline_baskets(spark):
    # 0.5, 0.3 and 0.2: 0.38; 0.3, 0.3, 0.2, 0.1 and 0.1: 0.24
    rows = [("x", "a", 50.0), ("x", "b", 30.0), ("x", "c", 20.0)]
    rows += [("y", p, v) for p, v in zip("abcde", (6.0, 6.0, 4.0, 2.0, 2.0))]
    got = {r["grp"]: (r["hhi"], r["band"], r["n_products"]) for r in indicators.hhi(basket(spark, rows), ["grp"]).collect()}
    assert got == {"x": (pytest.approx(0.38), "high", 3), "y": (pytest.approx(0.24), "moderate", 5)}


def series(spark, rows):
    return spark.createDataFrame(rows, "grp string, year int, value double")


def test_cagr_cases(spark):
    s = series(spark, [("a", 2015, 50.0), ("a", 2016, 30.0), ("a", 2018, 400.0),  # eightfold in three years
                       ("b", 2017, 70.0),
                       ("c", 2016, 0.0), ("c", 2017, 75.0), ("c", 2018, None), ("c", 2019, 108.0),  # 1.44 in two
                       ("d", 2017, -5.0)])
    got = {r["grp"]: r for r in indicators.cagr(s, ["grp"]).collect()}
    assert got["a"]["cagr_pct"] == pytest.approx(100.0)
    assert got["b"]["cagr_pct"] is None and got["b"]["first_year"] == 2017
    assert got["c"]["cagr_pct"] == pytest.approx(20.0)
    assert (got["c"]["first_year"], got["c"]["last_year"]) == (2017, 2019)
    assert got["d"]["first_year"] is None and got["d"]["cagr_pct"] is None


def test_concentration_profile_uniform_basket(spark):
    fact = facts(spark, [(2020, "A", "B", f"{p}0000", 5.0) for p in ("11", "12", "13", "14")])
    got = {r["side"]: r for r in indicators.concentration_profile(fact).collect() if r["country"] in ("A", "B")}
    assert got["exporter"]["hhi"] == pytest.approx(0.25)
    assert got["exporter"]["n_equivalent"] == pytest.approx(4.0)
    assert got["exporter"]["band"] == "high"
    assert got["importer"]["n_products"] == 4


def test_member_market_share_series_by_hand(spark):
    # members A, B, C carry codes 1, 2, 3; code 9 is a non-member exporter
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "country_code int, iso3 string")
    flows = spark.createDataFrame([
        (2020, 1, 2, "010101", 10.0), (2020, 1, 2, "020202", 5.0), (2020, 1, 3, "010101", None),
        (2020, 9, 2, "010101", 20.0), (2020, 2, 1, "010101", 4.0), (2020, 3, 1, "030303", 6.0),
        (2020, 1, 1, "010101", 100.0),  # a member reporting trade with itself
        (2021, 1, 2, "010101", 30.0),
        (2023, 1, 2, "010101", 10.0), (2023, 9, 2, "010101", 10.0),
    ], "year int, exporter_code int, importer_code int, hs6 string, value double")
    out = {(r["year"], r["country"]): r for r in indicators.member_market_share_series(flows, dim).collect()}
    assert set(out) == {(2020, "A"), (2020, "B"), (2020, "C"), (2021, "A"), (2023, "A")}
    # imports 2020: A 110 (self-flow included), B 35, C 0
    assert out[(2020, "A")]["exported"] == 15.0 and out[(2020, "A")]["market_imports"] == 35.0
    assert out[(2020, "B")]["market_imports"] == 110.0
    assert out[(2020, "C")]["market_imports"] == 145.0
    assert out[(2020, "C")]["share_pct"] == pytest.approx(6 / 145 * 100)
    assert out[(2020, "A")]["share_change_pp"] is None
    assert out[(2021, "A")]["share_pct"] == pytest.approx(100.0)
    assert out[(2021, "A")]["share_change_pp"] == pytest.approx(100.0 - 15 / 35 * 100)
    # 2022 has no share, so 2023 has no change
    assert out[(2023, "A")]["share_pct"] == pytest.approx(50.0)
    assert out[(2023, "A")]["share_change_pp"] is None


def test_sole_supplier_has_exactly_the_whole_market(spark):
    from tradelens.operators.indicators import market_share_from_importer_sums
    # AAA alone supplies both products; its own large imports must not blur the rest of the bloc's.
    rows = [(2020, "AAA", "BBB", "01", 0.1), (2020, "AAA", "CCC", "01", 0.2), (2020, None, "AAA", "01", 98765432109.7),
            (2020, "AAA", "BBB", "02", 1234.3), (2020, "BBB", "AAA", "02", 7654321098.9)]
    sums = spark.createDataFrame(rows, "year int, exporter string, importer string, product string, value double")
    shares = market_share_from_importer_sums(sums, single=False).where("country = 'AAA'").collect()
    assert {r["product"]: r["share_pct"] for r in shares} == {"01": 100.0, "02": 100.0}
