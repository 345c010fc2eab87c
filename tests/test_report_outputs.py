"""What the sample listing and the reports from raw lines hold, on the smallest tables and on odd rows."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tests.helpers import rows_of
from trailmark.operators import markov
from trailmark.operators.pages import time_on_page
from trailmark.plans import reports


def test_previews_are_the_first_rows_of_each_report(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    shown = {}
    for row in reports.report_previews(spark, path).collect():
        shown.setdefault(row.preview, []).append(json.loads(row.text))
    assert {name: len(rows) for name, rows in shown.items()} == {
        "cleaned_urls": 10, "sessions": 5, "transitions_by_conversion": 20, "exit_conversion": 20,
    }
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW web_hits AS SELECT * FROM '{path}/web_hits.parquet'")
    sessions = con.execute(f"SELECT session_id, pages_viewed FROM ({reports.SESSION_METRICS_BUILD_SQL}) ORDER BY 1 LIMIT 5").fetchall()
    assert [(s["session_id"], s["pages_viewed"]) for s in shown["sessions"]] == sessions
    pairs = con.execute(
        f'SELECT from_page, to_page, converted, "count" FROM ({reports.TRANSITIONS_BY_CONVERSION_SQL}) ORDER BY 1, 2, 3 LIMIT 20'
    ).fetchall()
    assert [(p["from_page"], p["to_page"], p["converted"], p["count"]) for p in shown["transitions_by_conversion"]] == pairs


def test_page_named_like_an_outcome(spark):
    """One session goes from a page called conversion to /b and buys nothing; one buys at /b."""
    hits = spark.createDataFrame(
        [("1_1", 1, "conversion"), ("1_1", 2, "/b"), ("2_2", 1, "/b")], "session_id string, hitNumber long, pagePath_clean string"
    )
    sessions = spark.createDataFrame([("1_1", False), ("2_2", True)], "session_id string, converted boolean")
    chances = dict(rows_of(markov.page_conversion_probability(markov.absorbing_transitions(hits, sessions))))
    assert chances == {"conversion": 0.5, "/b": 0.5}


def test_time_on_page_counts_only_exact_copies_once(spark):
    # Made up: the first two hits are copies, the third differs in which of two texts is missing.
    rows = [("s", 1, "/a", 0.0, "x", None), ("s", 1, "/a", 0.0, "x", None), ("s", 1, "/a", 0.0, None, "x"), ("s", 2, "/b", 6.0, None, None)]
    hits = spark.createDataFrame(rows, "session_id string, hitNumber long, pagePath_clean string, hit_time_seconds double, t string, u string")
    assert [tuple(r) for r in time_on_page(hits).collect()] == [("/a", 2, 3.0, 3.0)]
