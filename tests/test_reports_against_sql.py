"""Every report query equals its reference SQL, as a multiset, on two table sets.

``odd`` carries NULLs, repeated rows and repeated keys; ``sf0.001`` is a
plain small extract.
"""

import pytest

from helpers import assert_same, duck
from tillroll.plans import reports, reports_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(reports_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    got = getattr(reports, name)(spark, path).collect()
    want = con.sql(getattr(reports_sql, name.upper() + "_SQL")).fetchall()
    assert_same(got, want)
