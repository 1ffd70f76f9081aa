import math

import pytest

from tradelens.operators import reconciliation as rec


def reconciled(spark, pairs):
    computed = spark.createDataFrame([("X", 2020 + n, "AAA", c) for n, (c, _) in enumerate(pairs)],
                                     "flow string, year int, iso3 string, computed double")
    cross = spark.createDataFrame([(2020 + n, "AAA", "WLD", "X", d) for n, (_, d) in enumerate(pairs) if d != "none"],
                                  "year int, reporter_iso3 string, partner_iso3 string, flow string, "
                                  "declared_value double")
    return rec.reconcile(computed, cross)


def test_summary_counts_flags_median_and_gaps(spark):
    r = reconciled(spark, [(110.0, 100.0), (80.0, 100.0), (50.0, "none"), (0.0, 0.0)])
    s = rec.reconciliation_summary(r, 10).collect()[0]
    assert (s["n_compared"], s["n_flagged"], s["n_gaps"]) == (2, 1, 1)
    assert s["median_abs_pct"] == pytest.approx(15.0)


def test_declared_zero_gives_infinity_and_is_flagged(spark):
    r = reconciled(spark, [(5.0, 0.0), (-5.0, 0.0), (1.0, 2.0)])
    got = {row["year"]: row["diff_pct"] for row in r.collect()}
    assert got[2020] == math.inf and got[2021] == -math.inf
    s = rec.reconciliation_summary(r, 10).collect()[0]
    assert s["n_flagged"] == 3
    assert s["median_abs_pct"] == math.inf


def test_median_is_interpolated(spark):
    r = reconciled(spark, [(101.0, 100.0), (102.0, 100.0), (103.0, 100.0), (110.0, 100.0)])
    assert rec.reconciliation_summary(r).collect()[0]["median_abs_pct"] == pytest.approx(2.5)


def test_report_texts(spark):
    r = reconciled(spark, [(1.5e12, 1.0e12), (999.0, 1000.0)])
    members = spark.createDataFrame([("AAA", "Ä")], "iso3 string, member_name string")
    rows = sorted(rec.reconciliation_report(r, members).collect(), key=lambda x: x["rank"])
    assert [x["computed_text"] for x in rows] == ["US$ 1,500.0 bi", "US$ 999"]
    assert [x["diff_text"] for x in rows] == ["+50.0%", "-0.1%"]
    assert [x["flagged"] for x in rows] == [True, False]
    assert rows[0]["name"] == "Ä"
