"""Multi-run and versioning queries equal their reference SQL at sf0.001."""

import pytest

from helpers import assert_same, duck
from tillroll.plans import daily, daily_sql, runs, runs_sql, versions, versions_sql

CASES = [
    (mod, sql_mod, n[: -len("_SQL")].lower())
    for mod, sql_mod in [(runs, runs_sql), (versions, versions_sql), (daily, daily_sql)]
    for n in dir(sql_mod)
    if n.endswith("_SQL")
]


@pytest.fixture(scope="module")
def small(data_root):
    path = f"{data_root}/sf0.001"
    return path, duck(path)


@pytest.mark.parametrize("mod,sql_mod,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, small, mod, sql_mod, name):
    path, con = small
    assert_same(getattr(mod, name)(spark, path).collect(), con.sql(getattr(sql_mod, name.upper() + "_SQL")).fetchall())
