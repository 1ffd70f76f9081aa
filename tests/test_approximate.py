"""Approximate jobs stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from tradelens.plans import competitiveness, reconciliation
from tradelens.plans.inputs import TradeData


def test_distinct_product_counts_within_bounds(spark, sf001):
    approx = competitiveness.approx_product_counts(spark, sf001)
    exact = (TradeData(spark, sf001).world_exports.where(F.col("value") > 0)
             .groupBy("year", "exporter").agg(F.count_distinct("hs6").alias("c")))
    rows = approx.join(exact, ["year", "exporter"], "full").collect()
    assert rows and all(r["c"] is not None and r["n_products_approx"] is not None for r in rows)
    errors = [abs(r["n_products_approx"] - r["c"]) / r["c"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_median_rank_is_near_the_middle(spark, sf001):
    rec = TradeData(spark, sf001).reconciled.where(F.col("diff_pct").isNotNull())
    approx = {r["flow"]: r for r in reconciliation.approx_reconciliation_median(spark, sf001).collect()}
    for flow in ("X", "M"):
        values = sorted(abs(r["diff_pct"]) for r in rec.where(F.col("flow") == flow).collect())
        n = len(values)
        assert approx[flow]["n_compared"] == n
        got = approx[flow]["median_abs_pct_approx"]
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= 0.01 * n + 1
