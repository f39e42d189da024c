"""Every job that has reference SQL returns the same rows as DuckDB over the same inputs."""

import datetime as dt
import math

import duckdb
import pytest

from salesmart import jobs, steps
from salesmart.plans import reference_sql

INPUTS = ["order_rows", "order_feed", "order_feed_backlog", "customer_rows", "product_rows", "sheet_cells"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(rows):
    def value(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(value(x) for x in v)
        if getattr(v, "tzinfo", None) is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    out = [tuple(value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark, folder, name):
    con = duck(folder)
    expected = con.execute(reference_sql.load(name)).fetchall()
    columns = [d[0] for d in con.description]
    job = getattr(jobs, name, None) or getattr(steps, name)
    got = [tuple(r) for r in job(spark, folder).select(*columns).collect()]
    assert normalise(got) == normalise(expected)


JOBS_WITH_SQL = sorted(n for n in reference_sql.all_queries() if hasattr(jobs, n) or hasattr(steps, n))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    compare(spark, odd_dir, name)
