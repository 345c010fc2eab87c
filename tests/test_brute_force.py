"""Jobs without reference SQL against brute-force Python over the same rows."""

from __future__ import annotations

import csv
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from trailmark.operators import approx, journeys, markov, pages, sessions as sess
from trailmark.plans.reports import load_hits
from trailmark.schema import HIT_COLUMNS, NA_TOKENS


def _python_csv(path):
    rows = pq.read_table(path).to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    good, bad = {}, {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = None
        for r in lines:
            line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1:
                header = next(csv.reader([line.removeprefix("﻿")]))
                continue
            key = (name, r["line_no"])
            if line == "":
                bad[key] = "empty"
                continue
            try:
                fields = next(csv.reader([line], strict=True))
            except csv.Error:
                bad[key] = "bad_quote"
                continue
            if len(fields) != len(header):
                bad[key] = "field_count"
                continue
            values = dict(zip(header, fields))
            out = []
            for col, dtype in HIT_COLUMNS:
                v = values.get(col)
                v = None if v is None or v in NA_TOKENS else v
                if v is not None and dtype.typeName() == "long":
                    try:
                        v = int(v)
                    except ValueError:
                        v = None
                elif v is not None and dtype.typeName() == "double":
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                out.append(v)
            good[key] = tuple(out)
    return good, bad


@pytest.fixture(scope="module")
def hits(spark, data_root):
    return load_hits(spark, os.path.join(data_root, "sf0.01")).cache()


def _python_paths(hits):
    rows = hits.select("session_id", "hitNumber", "pagePath_clean", "transactions").collect()
    by = {}
    for s, h, p, t in rows:
        by.setdefault(s, []).append((h is None, h or 0, p is not None, p or "", p, t))
    return {s: ([x[4] for x in sorted(v)], max(x[5] for x in v) > 0) for s, v in by.items()}


def test_checkout_funnel_matches_python(hits):
    paths = _python_paths(hits)
    steps = journeys.CHECKOUT_STEPS
    reach = [0] * len(steps)
    for pages_, _ in paths.values():
        i = 0
        for p in pages_:
            if i < len(steps) and p == steps[i]:
                reach[i] += 1
                i += 1
    got = rows_of(journeys.checkout_funnel(hits))
    prev = [len(paths)] + reach[:-1]
    want = [(i + 1, steps[i], reach[i], round(reach[i] / prev[i], 9) if prev[i] else None) for i in range(len(steps))]
    assert got == want


def test_markov_models_match_numpy(hits):
    sessions = sess.session_metrics(hits)
    paths = _python_paths(hits)
    counts = {}
    for pages_, conv in paths.values():
        seq = [p for p in pages_ if p is not None]
        if not seq:
            continue
        for a, b in zip(seq, seq[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
        end = "conversion" if conv else "no_conversion"
        counts[(seq[-1], end)] = counts.get((seq[-1], end), 0) + 1
    pages_ = sorted({a for a, _ in counts})
    ix = {p: i for i, p in enumerate(pages_)}
    q, r, out = np.zeros((len(pages_),) * 2), np.zeros(len(pages_)), np.zeros(len(pages_))
    for (a, _), c in counts.items():
        out[ix[a]] += c
    for (a, b), c in counts.items():
        if b == "conversion":
            r[ix[a]] += c / out[ix[a]]
        elif b != "no_conversion":
            q[ix[a], ix[b]] += c / out[ix[a]]
    x = np.linalg.solve(np.eye(len(pages_)) - q, r)
    got = dict(markov.page_conversion_probability(markov.absorbing_transitions(hits, sessions)).collect())
    assert set(got) == set(pages_)
    assert max(abs(got[p] - x[ix[p]]) for p in pages_) < 1e-9

    # The page graph takes consecutive hits whose pages are both non-null.
    edges = {}
    for pages_, _ in paths.values():
        for a, b in zip(pages_, pages_[1:]):
            if a is not None and b is not None:
                edges[(a, b)] = edges.get((a, b), 0) + 1
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    nx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m, has_out = np.zeros((n, n)), np.zeros(n, bool)
    tot = {}
    for (a, _), c in edges.items():
        tot[a] = tot.get(a, 0) + c
    for (a, b), c in edges.items():
        m[nx[b], nx[a]] += c / tot[a]
        has_out[nx[a]] = True
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * (m @ rank + rank[~has_out].sum() / n)
    got = dict(markov.page_rank(markov.page_graph(hits)).collect())
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[p] - rank[nx[p]]) for p in nodes) < 1e-9


def test_approximations_within_their_bounds(hits):
    exact = hits.groupBy(F.to_date("visit_start_time").alias("day")).agg(
        F.count_distinct("fullVisitorId").alias("v"), F.count_distinct("session_id").alias("s")
    )
    est = approx.approx_daily_visitors(hits)
    for day, v, s, ev, es in exact.join(est, "day").collect():
        assert abs(ev - v) <= 0.05 * v and abs(es - s) <= 0.05 * s
    page_counts = {r[0]: r[1] for r in pages.page_hits(hits).collect()}
    total = hits.count()
    heavy = dict(approx.approx_heavy_pages(hits).collect())
    assert all(p in heavy for p, c in page_counts.items() if c >= 0.011 * total)
    assert all(page_counts[p] >= 0.009 * total and abs(heavy[p] - page_counts[p]) <= 0.001 * total for p in heavy)
    sessions = sess.session_metrics(hits).where(F.col("channel").isNotNull())
    durations = {}
    for ch, d in sessions.select("channel", "session_duration").collect():
        durations.setdefault(ch, []).append(d)
    for ch, n, p50, p90, p99 in approx.approx_duration_quantiles(sessions).collect():
        vals = sorted(durations[ch])
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals) + 1
