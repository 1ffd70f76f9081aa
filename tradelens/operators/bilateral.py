"""Bilateral analysis of member pairs: balances, series and the yearly panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import ratio, value_or_zero


def _direction_sum(direction: str, alias: str):
    return F.sum(F.when(F.col("direction") == direction, value_or_zero("value")).otherwise(0.0)).alias(alias)


def bilateral_balance(pairs: DataFrame, by: Sequence[str] = ("a", "b")) -> DataFrame:
    """Balance of every pair a < b with any row, over the whole period or by further columns.

    v_ab, v_ba (a missing direction is 0), balance = v_ab - v_ba, status
    'surplus' from 0, asymmetry_pct = |balance| / (v_ab + v_ba) * 100, NULL
    unless the total is above 0.
    """
    agg = pairs.groupBy(*by).agg(_direction_sum("a_to_b", "v_ab"), _direction_sum("b_to_a", "v_ba"))
    balance = F.col("v_ab") - F.col("v_ba")
    total = F.col("v_ab") + F.col("v_ba")
    return agg.select(
        *by, "v_ab", "v_ba", balance.alias("balance"),
        F.when(balance >= 0, "surplus").otherwise("deficit").alias("status"),
        F.when(total > 0, ratio(F.abs(balance), total) * 100.0).alias("asymmetry_pct"))


def bilateral_series(pairs: DataFrame) -> DataFrame:
    """Yearly value in each direction of every pair; missing years or directions are absent."""
    return pairs.groupBy("a", "b", "year", "direction").agg(F.sum(value_or_zero("value")).alias("value"))


def bilateral_panel(pairs: DataFrame) -> DataFrame:
    """Yearly panel per pair a < b: v_ab, v_ba, balance and the six-digit aggregate index.

    The index takes country a and market b: x is a's exports to b by
    six-digit code, m its imports from b, each kept above 0. One grouped
    pass over the pair flows feeds both the flows and the index.
    """
    by = ["a", "b", "year"]
    per_code = pairs.groupBy(*by, F.col("hs6").alias("product")).agg(
        F.sum(F.when(F.col("direction") == "a_to_b", value_or_zero("value"))).alias("x"),
        F.sum(F.when(F.col("direction") == "b_to_a", value_or_zero("value"))).alias("m"))
    x = F.when(F.col("x") > 0, F.col("x")).otherwise(0.0)
    m = F.when(F.col("m") > 0, F.col("m")).otherwise(0.0)
    kept = (F.col("x") > 0) | (F.col("m") > 0)
    agg = per_code.groupBy(*by).agg(
        F.sum(F.coalesce("x", F.lit(0.0))).alias("v_ab"), F.sum(F.coalesce("m", F.lit(0.0))).alias("v_ba"),
        F.sum(F.when(kept, x + m)).alias("_t"), F.sum(F.when(kept, F.abs(x - m))).alias("_d"))
    gl = F.try_divide(F.col("_t") - F.col("_d"), F.col("_t")) * 100.0
    return agg.select(*by, "v_ab", "v_ba", (F.col("v_ab") - F.col("v_ba")).alias("balance"), gl.alias("gl_hs6"))
