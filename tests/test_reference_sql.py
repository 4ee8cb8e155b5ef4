"""Jobs compared with their DuckDB statements over the same tables."""

import math
import os

import duckdb
import pytest

from draftlens.plans import jobs, reference_sql

TABLES = ["draft_pages", "player_pages", "roster", "fantasy_seasons"]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    expected = con.execute(reference_sql.BY_JOB[name]).fetchall()
    df = getattr(jobs, name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert rows_of(got) == rows_of(expected)
