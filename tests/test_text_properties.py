"""Display texts agree with Python's own formatting on many generated values."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tradelens.functions import signed_pct_text, usd_text

finite = st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False)
halves = st.integers(min_value=-10**7, max_value=10**7).map(lambda n: n / 20)


def python_usd(v: float) -> str:
    a = abs(v)
    if a >= 1e9:
        return f"US$ {v / 1e9:,.1f} bi"
    if a >= 1e6:
        return f"US$ {v / 1e6:,.1f} mi"
    return f"US$ {v:,.0f}"


def python_pct(p: float) -> str:
    return f"{p:+.1f}%"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(finite, halves), min_size=300, max_size=300))
def test_texts_match_python_formatting(spark, values):
    values = [v for v in values if v != 0.0 or math.copysign(1.0, v) > 0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", usd_text("v").alias("usd"), signed_pct_text("v").alias("pct")).collect()
    bad = [(r["v"], r["usd"], python_usd(r["v"])) for r in rows if r["usd"] != python_usd(r["v"])]
    assert bad == []
    bad = [(r["v"], r["pct"], python_pct(r["v"])) for r in rows if r["pct"] != python_pct(r["v"])]
    assert bad == []
