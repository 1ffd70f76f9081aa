import pytest
from pyspark.sql import functions as F

from tradelens.operators import bilateral, flows


def test_missing_direction_counts_as_zero(spark):
    fact = spark.createDataFrame([(2020, "BBB", "AAA", "010101", 100.0), (2020, "AAA", "AAA", "010101", 7.0)],
                                 "year int, exporter string, importer string, hs6 string, value double"
                                 ).withColumn("qty", F.lit(None).cast("double"))
    out = bilateral.bilateral_balance(flows.pair_flows(fact)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["a"], r["b"], r["v_ab"], r["v_ba"], r["balance"], r["status"]) == ("AAA", "BBB", 0.0, 100.0, -100.0,
                                                                               "deficit")
    assert r["asymmetry_pct"] == pytest.approx(100.0)


def test_balance_is_antisymmetric_and_panel_index(spark):
    fact = spark.createDataFrame([(2020, "AAA", "BBB", "010101", 30.0), (2020, "BBB", "AAA", "010101", 70.0),
                                  (2020, "AAA", "BBB", "020202", None)],
                                 "year int, exporter string, importer string, hs6 string, value double"
                                 ).withColumn("qty", F.lit(None).cast("double"))
    panel = bilateral.bilateral_panel(flows.pair_flows(fact)).collect()[0]
    assert panel["balance"] == pytest.approx(-40.0)
    assert panel["gl_hs6"] == pytest.approx(60.0)
