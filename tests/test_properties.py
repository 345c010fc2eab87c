"""Properties on random hit tables, and the shape of the physical plans."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailmark.operators import hits as hit_ops, journeys, sessions as sess
from trailmark.plans import reports
from trailmark.schema import HIT_COLUMNS

PAGES = ["/home", "/Home/", "/shop?x=1", "/cart", None]

hit_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "007"]),
        st.integers(1, 3),
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from(PAGES),
        st.sampled_from([None, "true", "0", "x"]),
        st.sampled_from([None, "1", "oops"]),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    # Random hits made up for the test; rows may repeat exactly.
    data = [
        (v, visit, 1_500_000_000 + visit, hn, (hn or 0) * 1000, page, ex, tr)
        for v, visit, hn, page, ex, tr in rows
    ]
    raw = spark.createDataFrame(
        data,
        "fullVisitorId string, visitId long, visitStartTime long, hitNumber long, hit_time_ms long, "
        "pagePath string, isExit string, transactions string",
    )
    raw = raw.select(*[F.col(n) if n in raw.columns else F.lit(None).cast(t).alias(n) for n, t in HIT_COLUMNS])
    return hit_ops.clean_hits(raw)


def _python_pairs(hits):
    by = {}
    for s, h, p in hits.select("session_id", "hitNumber", "pagePath_clean").collect():
        by.setdefault(s, []).append((h is None, h or 0, p is not None, p or "", p))
    pairs = []
    for s, items in by.items():
        seq = [x[4] for x in sorted(items)]
        pairs += [(s, i + 1, a, b) for i, (a, b) in enumerate(zip(seq, seq[1:]))]
    return sorted(pairs, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=hit_rows, chunk=st.sampled_from([1, 2, 4096]))
def test_transitions_match_python_for_any_chunking(spark, rows, chunk):
    hits = _frame(spark, rows)
    runs = journeys.transition_runs(journeys.session_steps(hits, chunk_hits=chunk))
    step = F.explode(F.sequence("first_step", F.col("first_step") + F.col("weight") - 1)).alias("step")
    got = sorted((tuple(r) for r in runs.select("session_id", step, "from_page", "to_page").collect()), key=str)
    assert got == _python_pairs(hits)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=hit_rows)
def test_session_invariants(spark, rows):
    hits = _frame(spark, rows)
    s = {r["session_id"]: r for r in sess.session_metrics(hits).collect()}
    paths = {r["session_id"]: r["path_length"] for r in sess.session_paths(hits).collect()}
    assert set(s) == set(paths)
    for sid, r in s.items():
        assert r["unique_pages"] <= r["pages_viewed"] <= paths[sid]
    n_pairs = journeys.page_transitions(hits).count()
    assert n_pairs == hits.count() - len(s)
    shuffled = sess.session_metrics(hits.repartition(5).orderBy(F.rand(3)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, s.values()))
    for (rate,) in [(x,) for x in sess.overall_rates(sess.session_metrics(hits)).first()]:
        assert 0 <= rate <= 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchange_keys(plan: str) -> list[tuple[str, ...]]:
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    return [tuple(re.sub(r"#\d+L?", "", k).strip() for k in ks.split(",")[:-1]) for ks in keys]


def test_session_table_shuffles_by_page_then_session(spark, data_root):
    # Hits are shuffled once by (session, page), which spreads a hot session over
    # tasks, and the pre-merged rows once by session; there is no other shuffle.
    hits = hit_ops.clean_hits(spark.read.parquet(os.path.join(data_root, "sf0.001", "web_hits.parquet")))
    plan = _plan(sess.session_metrics(hits))
    assert sorted(_hash_exchange_keys(plan)) == [("session_id",), ("session_id", "pagePath_clean")]
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "job",
    ["session_metrics_build", "page_transitions", "top_transitions", "exit_diagnostics_report", "time_on_page", "conversion_cube"],
)
def test_reports_run_without_python_udfs(spark, data_root, job):
    plan = _plan(getattr(reports, job)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
