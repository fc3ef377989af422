"""Each job against its DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from receiptlake import jobs, schemas
from receiptlake.reference_sql import reference_queries

QUERIES = reference_queries()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for table in schemas.EXPORT_TABLES.values():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(QUERIES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == expected
