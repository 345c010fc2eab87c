"""Frequent page sequences against counting every subsequence, and against Spark ML's pattern miner."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from trailmark.operators import patterns
from trailmark.operators.patterns import frequent_journeys, next_page_by_history
from trailmark.operators.sessions import session_paths
from trailmark.plans import reports
from trailmark.session import written_once

SCHEMA = "session_id string, hitNumber long, pagePath_clean string, transactions double"


def test_equal_to_counting_every_subsequence(spark):
    chance = random.Random(2)
    rows, sequences, converted = [], Counter(), Counter()
    for s in range(60):
        path = chance.choices(["/a", "/b", "/c", "/d", None], k=chance.randrange(10))
        won = chance.random() < 0.3
        # Hits without a page, an unnumbered one among them, keep sessions without pages in the total.
        rows += [(f"s{s}", None, None, float(won))]
        rows += [(f"s{s}", i, page, 0.0) for i, page in enumerate(path)]
        pages = [p for p in path if p]
        followed = {c for n in range(2, len(pages) + 1) for c in combinations(pages, n)}
        sequences.update(followed)
        converted.update(followed if won else ())
    got = frequent_journeys(spark.createDataFrame(rows, SCHEMA), min_support=0.05).collect()
    want = {(" → ".join(p), len(p), n, n / 60, converted[p]) for p, n in sequences.items() if n / 60 >= 0.05}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20
    assert max(r.length for r in got) > 2


def test_one_very_long_session(spark):
    long = [("long", i, f"/p{i % 50}", 1.0) for i in range(10_000)]
    short = [(f"s{s}", i, page, 0.0) for s in range(30) for i, page in enumerate(["/p1", "/p0", "/p0"])]
    got = frequent_journeys(spark.createDataFrame(long + short, SCHEMA), min_support=0.5).collect()
    assert {(r.path, r.sessions, r.converted_sessions) for r in got} == {
        ("/p1 → /p0", 31, 1), ("/p0 → /p0", 31, 1), ("/p1 → /p0 → /p0", 31, 1)
    }


def test_no_hits(spark):
    assert frequent_journeys(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_to_the_pattern_miner(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    paths = session_paths(reports.load_hits(spark, folder)).select(F.filter("page_paths", lambda p: p.isNotNull()).alias("p"))
    least = 0.01 * paths.count()
    sequences = paths.where("size(p) > 0").select(F.transform("p", lambda p: F.array(p)).alias("sequence"))
    mined = PrefixSpan(minSupport=0.005, maxPatternLength=50).findFrequentSequentialPatterns(sequences)
    want = {(" → ".join(p for (p,) in r.sequence), r.freq) for r in mined.collect() if len(r.sequence) > 1 and r.freq >= least}
    got = reports.frequent_journeys(spark, folder).collect()
    assert {(r.path, r.sessions) for r in got} == want and want


def _plain_histories(paths, min_support, lift):
    """(history, length, next page, probability, support) by counting every run of pages."""
    counts = Counter()
    for path in paths:
        for end in range(1, len(path)):
            for start in range(end):
                counts[tuple(path[start:end]), path[end]] += 1
    support, best = Counter(), {}
    for (run, _), n in counts.items():
        support[run] += n
    for (run, page), n in counts.items():
        best[run] = min(best.get(run, (0, "")), (-n, page))
    rows = set()
    for run, (n, page) in best.items():
        rest = run[1:]
        if not rest or (support[run] >= min_support and -n * support[rest] >= lift * counts[rest, page] * support[run]):
            rows.add((" → ".join(run), len(run), page, -n / support[run], support[run]))
    return rows


def test_histories_equal_counting_every_run(spark):
    chance = random.Random(9)
    paths = []
    for _ in range(120):
        path = ["/a"]
        while chance.random() < 0.85:
            # After /a and /b the next page is mostly /c, after /c and /b mostly /d.
            usual = {("/a", "/b"): "/c", ("/c", "/b"): "/d"}.get(tuple(path[-2:]))
            path.append(usual if usual and chance.random() < 0.8 else chance.choice(["/a", "/b", "/c", "/d"]))
        paths.append(path)
    rows = [(f"s{s}", i, page, 0.0) for s, path in enumerate(paths) for i, page in enumerate(path)]
    rows += [(f"s{s}", 0, None, 0.0) for s in range(50)]
    got = next_page_by_history(spark.createDataFrame(rows, SCHEMA), min_support=6, lift=1.5).collect()
    want = _plain_histories(paths, 6, 1.5)
    assert {tuple(r) for r in got} == want and len(got) == len(want) and max(r.length for r in got) > 2


def test_histories_of_a_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    paths = session_paths(reports.load_hits(spark, folder)).select(F.filter("page_paths", lambda p: p.isNotNull()))
    want = _plain_histories([p for (p,) in paths.collect()], 50, 1.5)
    assert {tuple(r) for r in reports.next_page_by_history(spark, folder).collect()} == want


def test_long_passages_that_many_sessions_share(spark, monkeypatch):
    # Made up: 60 sessions view the same 40 pages; what follows /b in others depends on the page before.
    paths = [[f"/p{i}" for i in range(40)]] * 60 + [["/a", "/b", "/x"], ["/c", "/b", "/y"]] * 30
    rows = [(f"s{s}", i, page, 0.0) for s, path in enumerate(paths) for i, page in enumerate(path)]
    tables = []
    monkeypatch.setattr(patterns, "written_once", lambda df, job: tables.append(job) or written_once(df, job))
    got = {tuple(r) for r in next_page_by_history(spark.createDataFrame(rows, SCHEMA), min_support=10).collect()}
    assert got == _plain_histories(paths, 10, 1.5) and ("/a → /b", 2, "/x", 1.0, 30) in got
    # A longer history says nothing new about the 40 pages, so they are not followed to the first one.
    assert tables.count("history-counts") == 2
