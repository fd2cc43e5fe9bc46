"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from rebound.plans import jobs, reference_sql
from tests.conftest import assert_same_rows

QUERIES = sorted(n for n in reference_sql.all_queries() if hasattr(jobs, n))


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("pings", "registry", "raw_landings", "trips"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, _duck(root)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, scale, name):
    root, con = scale
    expected = con.execute(reference_sql.all_queries()[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, root)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
