"""Each report job against its DuckDB reference SQL over the same Parquet tables.

Runs on the smallest scale and on the folder of odd rows (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.helpers import norm, same_rows
from trailmark.plans import activity, incremental, reports

JOBS = [
    (module, name[: -len("_SQL")].lower())
    for module in (reports, activity, incremental)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("web_hits", "visit_totals", "hit_csv_lines"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, folder, t)}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_reference_sql(spark, data_root, duck, module, job, folder):
    df = getattr(module, job)(spark, os.path.join(data_root, folder))
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    sql = getattr(module, job.upper() + "_SQL")
    cur = duck[folder].execute(sql)
    want = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    assert [c[0] for c in cur.description] == df.columns
    assert same_rows(got, want)
