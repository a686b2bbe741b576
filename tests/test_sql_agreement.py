"""Every job with a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from cedolino.catalog import JOBS
from cedolino.plans.sql import statements
from tests.conftest import data_root, duck, rows_of, sorted_rows

SQL = statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, folder)
    res = duck(folder).execute(SQL[name])
    assert df.columns == [d[0] for d in res.description]
    assert rows_of(df) == sorted_rows(res.fetchall())


def test_every_job_has_a_name():
    assert set(SQL) <= set(JOBS)
