"""Every job with reference SQL returns what the SQL returns, on DuckDB over the same tables."""

import pytest

from tests.registry import job
from tests.support import data_dir, diff_rows, duck_connection, rows_of_duck, rows_of_spark
from tradelens.plans.reference_sql import reference_sql

SQL = reference_sql()
BATCH = sorted(n for n in SQL if job(n) is not None)
#: Jobs whose results are many times larger than the flows; they are compared on the smallest tables.
LARGE = {"basket_periods", "bilateral_basket_periods", "bilateral_periods", "competitiveness_rankings", "trade_potential"}


def test_every_reference_query_has_a_job():
    missing = [n for n in SQL if job(n) is None and not n.startswith("stream_")]
    assert missing == []


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, name, scratch):
    fn, folder = job(name), data_dir("sf0.001" if name in LARGE else "sf0.01")
    kwargs = {"out_dir": f"{scratch}/{name}"} if "out_dir" in fn.__code__.co_varnames else {}
    got = rows_of_spark(fn(spark, folder, **kwargs))
    want = rows_of_duck(duck_connection(folder), SQL[name])
    assert diff_rows(got, want) == []
