"""Every read-only query against its reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from fxledger.operators import sql as reference_sql
from fxledger.plans import runs
from tests.compare import diff, duckdb_for

NAMES = reference_sql.available()
# Jobs whose rows carry timestamps of the run or new ids are compared on
# the columns the reference SQL states.


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(runs, name)(spark, folder)
    con = duckdb_for(folder)
    res = con.execute(reference_sql.load(name))
    cols = [d[0] for d in res.description]
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    problem = diff([tuple(r) for r in df.collect()], res.fetchall())
    assert not problem, problem
