"""Every job with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from shopforge.plans import jobs, reference_sql
from tests.conftest import assert_same_rows


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    """sf0.01 is a regular scale; ``odd`` holds nulls, repeated rows and repeated keys."""
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root)
    columns = got.columns
    ref = duck(root).execute(reference_sql.QUERIES[name]).fetchdf()
    assert list(ref.columns) == columns
    assert_same_rows(got.toPandas(), ref, columns)
