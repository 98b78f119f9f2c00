"""Every batch job agrees with its independent DuckDB SQL, on clean and odd tables."""

import os

import pytest

from compare import diff, duck, duck_rows, normalize, spark_rows
from urbanpulse.plans import duckdb_sql, jobs

SQL = duckdb_sql.all_sql()
FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, folder, name):
    got = normalize(spark_rows(getattr(jobs, name)(spark, folder)))
    want = normalize(duck_rows(duck(folder), SQL[name]))
    assert got == want, diff(got, want)
