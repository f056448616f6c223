"""Each job that has reference SQL beside it is compared with DuckDB running
that SQL over the same Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from cohortlens.plans import council, jobs
from helpers import assert_frames_match

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    return getattr(jobs, name, None) or getattr(council, name)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(small_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    got = job(name)(spark, small_dir).toPandas()
    want = duck.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_frames_match(got, want)
