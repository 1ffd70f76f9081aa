"""Jobs over the small copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.registry import job
from tests.support import data_dir, diff_rows, duck_connection, rows_of_duck, rows_of_spark
from tradelens.operators.quality import CheckFailed
from tradelens.plans.reference_sql import reference_sql

SQL = reference_sql()
#: Jobs that must stop on this copy: one member has no country code.
STOPPING = {"build_star_schema", "build_audit", "rebuild_dataset", "rebuild_star_year"}
NAMES = sorted(n for n in SQL if job(n) is not None and n not in STOPPING)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_reference_sql(spark, odd, name, scratch):
    fn = job(name)
    kwargs = {"out_dir": f"{scratch}/{name}"} if "out_dir" in fn.__code__.co_varnames else {}
    got = rows_of_spark(fn(spark, odd, **kwargs))
    assert diff_rows(got, rows_of_duck(duck_connection(odd), SQL[name])) == []


def test_members_check_reports_missing_code(spark, odd):
    rows = job("check_members")(spark, odd).collect()
    assert rows and all(r["n_codes"] != 1 for r in rows)


@pytest.mark.parametrize("name", sorted(STOPPING))
def test_build_stops_before_writing(spark, odd, name, scratch):
    with pytest.raises(CheckFailed):
        job(name)(spark, odd, out_dir=f"{scratch}/{name}")
