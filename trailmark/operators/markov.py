"""Markov models of navigation: PageRank, absorption into conversion, channel removal effects.

Page graphs grow with the site, so page-level models stay distributed: the
edge list and the state vector are DataFrames, each iteration is a join and
an aggregation, and the iterate is checkpointed to the shared checkpoint
folder every few steps, which cuts the lineage and survives lost executors.
Iteration stops when the largest change of a step falls below a tolerance.

The channel model has one state per marketing channel, a set bounded by the
channel vocabulary rather than by traffic; its transition counts are built
from all visitor journeys in Spark, and each removal scenario's small
absorbing chain is solved in its own group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.journeys import transition_runs
from trailmark.operators.sequence import session_steps
from trailmark.session import checkpoint_root


def _converge(state: DataFrame, step, key: str, value: str, tol: float, max_iter: int, check_every: int) -> DataFrame:
    """Apply `step` until the largest change of one step is below `tol`.

    `step` must read its input once, so chaining steps grows the plan only
    linearly: `check_every` steps run as one job, whose result is
    checkpointed to the shared checkpoint folder (cutting the lineage); the
    step before it is kept cached so that the size of the last step can be
    checked.
    """
    checkpoint_root(state.sparkSession)
    cur = state.checkpoint()
    done = 0
    while done < max_iter:
        prev = cur
        for _ in range(check_every - 1):
            prev = step(prev)
        prev = prev.cache()
        nxt = step(prev).checkpoint()
        done += check_every
        change = (
            nxt.join(prev.withColumnRenamed(value, "_prev"), key)
            .select(F.max(F.abs(F.col(value) - F.col("_prev"))))
            .first()[0]
        )
        prev.unpersist()
        cur = nxt
        if change is None or change < tol:
            return cur
    raise RuntimeError(f"no convergence below {tol} within {max_iter} steps")


def page_graph(hits: DataFrame) -> DataFrame:
    """Weighted edges (from_page, to_page, weight) between non-null consecutive pages."""
    runs = transition_runs(session_steps(hits)).where(
        F.col("from_page").isNotNull() & F.col("to_page").isNotNull()
    )
    return runs.groupBy("from_page", "to_page").agg(F.sum("weight").alias("weight"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-13, max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """Stationary PageRank over weighted edges; pages without out-edges spread evenly.

    Ranks sum to 1: every page gets (1 - damping) / N, and damping times the
    rank that reaches it along edges, in proportion to edge weight, plus an
    even share of the rank held by pages with no out-edges.

    The iteration runs on the equivalent leaky system y = (1 - damping) / N +
    damping * M y, in which pages without out-edges simply lose their rank;
    its solution is proportional to the PageRank vector, so normalising it to
    sum 1 at the end gives the ranks. Each step then reads the previous
    iterate once: one join and one aggregation.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    out = edges.groupBy("from_page").agg(F.sum("weight").alias("out_w"))
    norm = edges.join(out, "from_page").select(
        "from_page", "to_page", (F.col("weight") / F.col("out_w")).alias("p")
    ).checkpoint()
    nodes = (
        edges.select(F.col("from_page").alias("page"))
        .union(edges.select(F.col("to_page").alias("page")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    start = nodes.select("page", F.lit(1.0 / max(n, 1)).alias("rank"))

    def step(y: DataFrame) -> DataFrame:
        flow = norm.join(y.withColumnRenamed("page", "from_page"), "from_page").groupBy("to_page").agg(
            F.sum(F.col("p") * F.col("rank")).alias("flow")
        )
        new = nodes.join(flow.withColumnRenamed("to_page", "page"), "page", "left")
        value = F.lit((1.0 - damping) / max(n, 1)) + F.lit(damping) * F.coalesce(F.col("flow"), F.lit(0.0))
        return new.select("page", value.alias("rank"))

    y = _converge(start, step, "page", "rank", tol, max_iter, check_every)
    total = y.select(F.sum("rank")).scalar()
    return y.select(F.col("page").alias("pagePath_clean"), (F.col("rank") / total).alias("rank"))


def absorbing_transitions(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Counts of (from_page, to_page, converted): page-to-page steps with null pages removed, and the
    end of each session after its last page.

    Ends have no `to_page` but the session's outcome in `converted`, which is
    null for steps. So a page may have any name.
    """
    steps = session_steps(hits.where(F.col("pagePath_clean").isNotNull()))
    inner = transition_runs(steps).select("from_page", "to_page", F.lit(None).cast("boolean").alias("converted"), "weight")
    last = steps.where(~F.col("has_next")).select("session_id", F.col("pagePath_clean").alias("from_page"))
    ends = last.join(sessions.select("session_id", "converted"), "session_id").select(
        "from_page",
        F.lit(None).cast("string").alias("to_page"),
        F.coalesce("converted", F.lit(False)).alias("converted"),
        F.lit(1).cast("long").alias("weight"),
    )
    return inner.unionByName(ends).groupBy("from_page", "to_page", "converted").agg(F.sum("weight").alias("count"))


def page_conversion_probability(
    transitions: DataFrame, tol: float = 1e-12, max_iter: int = 5000, check_every: int = 10
) -> DataFrame:
    """Chance that a session at each page ends in a conversion.

    Solves x = r + Q x by iteration from x = 0, where Q holds page-to-page
    transition probabilities and r the probability of converting next; the
    iterates rise monotonically to the solution.
    """
    checkpoint_root(transitions.sparkSession)
    transitions = transitions.checkpoint()
    out = transitions.groupBy("from_page").agg(F.sum("count").alias("out"))
    probs = transitions.join(out, "from_page").select(
        "from_page", "to_page", "converted", (F.col("count") / F.col("out")).alias("p")
    )
    probs = probs.checkpoint()
    to_pages = probs.where(F.col("to_page").isNotNull()).select("from_page", "to_page", "p")
    direct = probs.groupBy("from_page").agg(
        F.sum(F.when(F.col("converted"), F.col("p")).otherwise(0.0)).alias("r")
    ).withColumnRenamed("from_page", "page").checkpoint()
    state = direct.select("page", F.lit(0.0).alias("x"))

    def step(x: DataFrame) -> DataFrame:
        flow = to_pages.join(x.withColumnRenamed("page", "to_page"), "to_page").groupBy("from_page").agg(
            F.sum(F.col("p") * F.col("x")).alias("flow")
        )
        new = direct.join(flow.withColumnRenamed("from_page", "page"), "page", "left")
        return new.select("page", (F.col("r") + F.coalesce(F.col("flow"), F.lit(0.0))).alias("x"))

    result = _converge(state, step, "page", "x", tol, max_iter, check_every)
    return result.select(F.col("page").alias("pagePath_clean"), F.col("x").alias("probability"))


START = "(start)"
CONVERSION = "conversion"
NO_CONVERSION = "no_conversion"


def channel_journey_transitions(vsessions: DataFrame) -> DataFrame:
    """Transition counts of visitors' channel journeys.

    A journey is the channels of a visitor's sessions in start order (ties by
    session id), up to and including the first converting session; it begins
    at '(start)' and ends in 'conversion' or, for visitors who never convert,
    'no_conversion'. Sessions without a channel are skipped. Successive
    sessions are found with the chunked ordered-steps primitive, visitor as
    the group and start second as the order, so a visitor with a huge number
    of sessions is spread over many tasks.
    """
    s = vsessions.where(F.col("channel").isNotNull())
    order = F.struct("first_start", "session_id")
    first_conv = s.where("converted").groupBy("fullVisitorId").agg(F.min(order).alias("fc"))
    s = s.select("fullVisitorId", "session_id", "channel", "first_start", order.alias("k")).join(
        first_conv, "fullVisitorId", "left"
    )
    s = s.where(F.col("fc").isNull() | (F.col("k") <= F.col("fc")))
    keyed = s.select(
        F.col("fullVisitorId").alias("session_id"),
        F.unix_seconds("first_start").alias("hitNumber"),
        F.col("session_id").alias("pagePath_clean"),
    )
    steps = session_steps(keyed)
    channel_of = s.select(F.col("session_id").alias("sid"), "channel", F.col("fc").isNotNull().alias("converts"))
    here = steps.join(channel_of, steps["pagePath_clean"] == channel_of["sid"])
    nxt = channel_of.select(F.col("sid").alias("next_sid"), F.col("channel").alias("next_channel"))
    here = here.join(nxt, here["next_page"] == nxt["next_sid"], "left")
    starts = here.where(F.col("start") == 1).select(F.lit(START).alias("from_state"), F.col("channel").alias("to_state"))
    moves = here.where("has_next").select(F.col("channel").alias("from_state"), F.col("next_channel").alias("to_state"))
    ends = here.where(~F.col("has_next")).select(
        F.col("channel").alias("from_state"),
        F.when(F.col("converts"), F.lit(CONVERSION)).otherwise(F.lit(NO_CONVERSION)).alias("to_state"),
    )
    edges = starts.unionByName(moves).unionByName(ends)
    return edges.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("count"))


def _removal_solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """P(conversion from start) of one scenario's chain, solved exactly."""
    removed = pdf["removed"].iloc[0]
    states = sorted(set(pdf["from_state"]) | set(pdf["to_state"]) - {CONVERSION, NO_CONVERSION})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    q, r = np.zeros((n, n)), np.zeros(n)
    out = pdf.groupby("from_state")["count"].sum()
    for f, t, c in pdf[["from_state", "to_state", "count"]].itertuples(index=False):
        if f == removed:
            continue
        p = c / out[f]
        if t == CONVERSION:
            r[idx[f]] += p
        elif t != NO_CONVERSION and t != removed:
            q[idx[f], idx[t]] += p
    x = np.linalg.solve(np.eye(n) - q, r)
    return pd.DataFrame({"removed": [removed], "p_conversion": [float(x[idx[START]]) if START in idx else 0.0]})


def channel_removal_attribution(transitions: DataFrame) -> DataFrame:
    """Removal effect and attributed share of conversions per channel.

    For each channel the chain is re-solved with that channel removed (its
    visits lead nowhere); the removal effect is the relative drop in the
    probability of converting from '(start)', and shares are removal effects
    normalised to sum to 1. One scenario per group, each a chain over the
    channel vocabulary.
    """
    # The scenarios are "" (nothing removed) and each channel; every transition
    # row is repeated once per scenario, a table bounded by the vocabulary.
    channels = transitions.where(~F.col("to_state").isin(CONVERSION, NO_CONVERSION)).select(
        F.array_union(F.collect_set("to_state"), F.array(F.lit("")))
    ).scalar()
    grid = transitions.select("*", F.explode(channels).alias("removed"))
    solved = grid.groupBy("removed").applyInPandas(_removal_solve, "removed string, p_conversion double")
    base = solved.where(F.col("removed") == "").select(F.max("p_conversion")).scalar()
    effects = solved.where(F.col("removed") != "").select(
        F.col("removed").alias("channel"),
        F.when(base > 0, 1.0 - F.col("p_conversion") / base).otherwise(F.lit(0.0)).alias("removal_effect"),
    )
    total = effects.select(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "conversion_share", F.when(total > 0, F.col("removal_effect") / total).otherwise(F.lit(0.0))
    )
