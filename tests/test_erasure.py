"""Erased visitors are gone from every file; all other rows stay as they were."""

from __future__ import annotations

import os

import pyarrow.dataset
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from trailmark.plans.erasure import erase_visitors, store_visit_tables
from trailmark.sources.tables import read_visit_totals, read_web_hits


def test_requested_visitors_leave_no_file(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    hits, exports = read_web_hits(spark, folder), read_visit_totals(spark, folder)
    tables = store_visit_tables(spark, scratch_dir, hits, exports)
    before = {name: rows_of(t.rows()) for name, t in tables.items()}
    found = hits.where("fullVisitorId IS NOT NULL").select("fullVisitorId").distinct().orderBy("fullVisitorId").limit(9).collect()
    ids = {r[0] for r in found}
    # A repeated request, an unknown visitor, a missing id and one that differs from a known id by its zeros.
    requests = [*ids, *ids, "unknown", None, "0" + min(ids), "nan"]
    requests = spark.createDataFrame([(i,) for i in requests], "fullVisitorId string")
    report = {r.dataset: tuple(r)[1:] for r in erase_visitors(spark, requests, tables).collect()}
    for name, table in tables.items():
        columns = table.rows().columns
        at = columns.index("fullVisitorId" if "fullVisitorId" in columns else "session_id")
        stays = [r for r in before[name] if r[at] is None or (r[at] if columns[at] != "session_id" else r[at].rsplit("_", 1)[0]) not in ids]
        assert same_rows(rows_of(table.rows()), stays)
        assert report[name] == (len(before[name]), len(before[name]) - len(stays), len(stays)) and len(stays) < len(before[name])
    # Every data file below the folder, those that readers skip included.
    files = [os.path.join(top, f) for top, _, names in os.walk(scratch_dir) for f in names if f.endswith(".parquet")]
    for file in files:
        table = pyarrow.dataset.dataset(file).to_table()
        values = table["fullVisitorId"].to_pylist() if "fullVisitorId" in table.column_names else [
            (s or "").rsplit("_", 1)[0] for s in table["session_id"].to_pylist()
        ]
        assert not ids & set(values)
    again = erase_visitors(spark, requests, tables)
    assert again.agg(F.sum("rows_erased")).first()[0] == 0
