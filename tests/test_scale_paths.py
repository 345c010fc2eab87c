"""The skew-safe paths give the same answers as the plain ones.

`session_steps` splits long sessions into chunks of hit numbers; with a
chunk of one or two hit numbers nearly every step crosses a chunk boundary,
which must change nothing. Positions from the distributed sort must be
contiguous and follow the order.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from trailmark.functions.ordering import hit_order_columns
from trailmark.operators import hits as hit_ops, journeys
from trailmark.operators.sequence import session_steps, with_position
from trailmark.plans.reports import load_hits
from trailmark.session import stage


@pytest.fixture(scope="module")
def hits(spark, data_root):
    return load_hits(spark, os.path.join(data_root, "odd")).cache()


def _plain_pairs(hits):
    w = Window.partitionBy("session_id").orderBy(*hit_order_columns())
    ordered = hits.select(
        "session_id",
        F.row_number().over(w).alias("step"),
        F.col("pagePath_clean").alias("from_page"),
        F.lead("pagePath_clean").over(w).alias("to_page"),
        F.lead(F.lit(1)).over(w).alias("more"),
    )
    return ordered.where(F.col("more").isNotNull()).drop("more")


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_chunked_transitions_equal_window_lead(hits, chunk):
    runs = journeys.transition_runs(session_steps(hits, chunk_hits=chunk))
    step = F.explode(F.sequence("first_step", F.col("first_step") + F.col("weight") - 1)).alias("step")
    got = rows_of(runs.select("session_id", step, "from_page", "to_page"))
    assert same_rows(got, rows_of(_plain_pairs(hits)))


def test_pairs_are_hits_minus_sessions(hits):
    n_pairs = journeys.page_transitions(hits).count()
    assert n_pairs == hits.count() - hits.select("session_id").distinct().count()


def test_positions_contiguous(hits):
    ordered = hit_ops.ordered_hits(hits.repartition(7))
    pos = [r[0] for r in ordered.select("position").collect()]
    assert pos == list(range(1, hits.count() + 1))
    keys = [(r[0], r[1] is None, r[1] or 0) for r in ordered.select("session_id", "hitNumber").collect()]
    assert keys == sorted(keys)


def test_with_position_on_a_single_hot_key(spark):
    # Every row has the same group: the sort still spreads it over partitions.
    df = spark.range(0, 5000, numPartitions=5).select(F.lit("hot").alias("k"), (F.col("id") * 7 % 5000).alias("v"))
    out = with_position(df, [F.col("k"), F.col("v")])
    got = [(r["position"], r["v"]) for r in out.collect()]
    assert got == [(i + 1, i) for i in range(5000)]


def test_results_do_not_depend_on_partitioning(hits):
    a = journeys.top_transitions(journeys.transition_counts(hits))
    b = journeys.top_transitions(journeys.transition_counts(hits.repartition(13, "pagePath_clean")))
    assert rows_of(a) == rows_of(b)


@pytest.mark.parametrize("block", [1, 2, 3, 65536])
def test_blocked_expansion_equals_window_lead(hits, block):
    got = rows_of(journeys.page_transitions(hits, block=block))
    assert same_rows(got, rows_of(_plain_pairs(hits)))


def test_hot_run_is_expanded_in_blocks(spark):
    # One session repeats one hit key 1,000 times between two other pages.
    rows = [("s", 1, "/a"), *[("s", 2, "/hot")] * 1000, ("s", 3, "/b"), ("t", None, None), ("t", 1, "/a")]
    hits = spark.createDataFrame(rows, "session_id string, hitNumber long, pagePath_clean string")
    got = rows_of(journeys.page_transitions(hits, block=7))
    want = [("s", 1, "/a", "/hot")] + [("s", i, "/hot", "/hot") for i in range(2, 1001)]
    want += [("s", 1001, "/hot", "/b"), ("t", 1, "/a", None)]
    assert same_rows(got, want)


def test_hits_are_shuffled_once_for_their_steps(spark, hits, scratch_dir):
    """Also where hits come from a file, whose session ids could be missing."""
    steps = session_steps(stage(hits, os.path.join(scratch_dir, "hits")))
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan") == 1
