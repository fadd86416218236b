"""Every job with an SQL check returns the same rows as DuckDB running that SQL."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from tradecredit.plans import history, jobs, tables
from tradecredit.plans.oracles import oracle_queries
from tradecredit.streaming import jobs as streams

ORACLES = oracle_queries()


def job(name):
    for module in (jobs, tables, history, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: repr([round(x, 4) if isinstance(x, float) else x for x in r]))


def same(a, b):
    """Equal, with floating-point numbers equal to within a millionth."""
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_its_sql_check(spark, folder, duck, name):
    df = job(name)(spark, folder)
    cur = duck.execute(ORACLES[name])
    assert df.columns == [d[0] for d in cur.description]
    found, wanted = rows(df.collect()), rows(cur.fetchall())
    assert len(found) == len(wanted)
    assert [(a, b) for a, b in zip(found, wanted) if not same(a, b)] == []
