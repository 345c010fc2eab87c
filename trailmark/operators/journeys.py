"""Journeys: whole paths, page-to-page transitions, their rankings and probabilities.

Transitions are derived from `session_steps`, the weighted ordered keys of
each session, so counting pairs never needs one session in one task. A run of
`w` identical keys yields `w - 1` self-transitions plus one transition to the
next key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.ordering import hit_order_key
from trailmark.operators.sequence import session_steps
from trailmark.schema import NULL_PAGE_TEXT, PATH_ARROW
from trailmark.session import written_once


def transition_runs(steps: DataFrame) -> DataFrame:
    """Weighted transitions: (session_id, from_page, to_page, weight, first_step).

    Each row stands for `weight` consecutive transitions of one session, the
    first of them at step `first_step`. Both kinds of rows (the self-repeats
    of a run and the move to the next key) come from one pass over the steps.
    """
    page = F.col("pagePath_clean")
    repeats = F.when(
        F.col("weight") >= 2,
        F.struct(page.alias("to_page"), (F.col("weight") - 1).alias("weight"), F.col("start").alias("first_step")),
    )
    move = F.when(
        F.col("has_next"),
        F.struct(
            F.col("next_page").alias("to_page"),
            F.lit(1).cast("long").alias("weight"),
            (F.col("start") + F.col("weight") - 1).alias("first_step"),
        ),
    )
    runs = steps.select("session_id", page.alias("from_page"), F.explode(F.array(repeats, move)).alias("r"))
    return runs.where(F.col("r").isNotNull()).select(
        "session_id", "from_page", "r.to_page", "r.weight", "r.first_step"
    )


# Most steps one row of a transition run may expand into within one task.
EXPAND_BLOCK = 65536


def _expand(runs: DataFrame, lo: str, hi: str) -> DataFrame:
    step = F.explode(F.sequence(F.col(lo), F.col(hi))).alias("step")
    return runs.select("session_id", step, "from_page", "to_page")


def page_transitions(hits: DataFrame, block: int = EXPAND_BLOCK) -> DataFrame:
    """Consecutive page pairs within each session, steps from 1; n hits give n-1 rows.

    A run of identical keys stands for many self-transitions. Runs of up to
    `block` steps are expanded where they are; longer runs are first cut into
    blocks of `block` steps, which a small shuffle spreads over tasks before
    each block is expanded, so no task builds or emits a whole hot run.
    """
    return expanded_runs(transition_runs(session_steps(hits)), block)


def expanded_runs(runs: DataFrame, block: int = EXPAND_BLOCK) -> DataFrame:
    """`page_transitions` from weighted transitions, which it reads twice."""
    runs = runs.withColumn("last_step", F.col("first_step") + F.col("weight") - 1)
    short = _expand(runs.where(F.col("weight") <= block), "first_step", "last_step")
    n_blocks = F.floor((F.col("weight") - 1) / F.lit(block)).cast("long")
    blocks = (
        runs.where(F.col("weight") > block)
        .select(
            "session_id",
            "from_page",
            "to_page",
            "first_step",
            "last_step",
            F.explode(F.sequence(F.lit(0).cast("long"), n_blocks)).alias("b"),
        )
        .repartition("session_id", "first_step", "b")
        .select(
            "session_id",
            "from_page",
            "to_page",
            (F.col("first_step") + F.col("b") * F.lit(block)).alias("lo"),
            F.least(F.col("last_step"), F.col("first_step") + (F.col("b") + 1) * F.lit(block) - 1).alias("hi"),
        )
    )
    return short.unionByName(_expand(blocks, "lo", "hi"))


def transition_counts(hits: DataFrame) -> DataFrame:
    """Occurrences of each page pair with its first occurrence (session_id, step).

    Null pages take part and group together.
    """
    runs = transition_runs(session_steps(hits))
    return runs.groupBy("from_page", "to_page").agg(
        F.sum("weight").alias("count"), F.min(F.struct("session_id", "first_step")).alias("first")
    )


def session_moves(hits: DataFrame) -> DataFrame:
    """The columns of `session_pairs`, but a pair may have several rows in a session, which saves a shuffle."""
    return transition_runs(session_steps(hits)).withColumnRenamed("weight", "n")


def session_pairs(hits: DataFrame) -> DataFrame:
    """How often each session takes each page pair: (session_id, from_page, to_page, n, first_step)."""
    runs = transition_runs(session_steps(hits))
    return runs.groupBy("session_id", "from_page", "to_page").agg(
        F.sum("weight").alias("n"), F.min("first_step").alias("first_step")
    )


def pair_counts(pairs: DataFrame) -> DataFrame:
    """`transition_counts` from the pairs of each session."""
    return pairs.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("count"), F.min(F.struct("session_id", "first_step")).alias("first")
    )


def top_transitions(counts: DataFrame, k: int | None = 20) -> DataFrame:
    """The k most frequent pairs; ties go to the earlier first occurrence."""
    ranked = counts.orderBy(F.desc("count"), F.asc("first"))
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select("from_page", "to_page", "count")


def transition_probabilities(counts: DataFrame, k: int | None = 20, denominator: str = "top_k") -> DataFrame:
    """Probabilities of the top pairs, normalised per `from_page`.

    With `denominator='top_k'` the total of a page sums only the surviving top
    rows; with `'all'` it sums every pair leaving the page (computed on the
    aggregated pairs, never on raw ones). Rows with a null `from_page` are
    dropped, a null `to_page` stays.
    """
    top = top_transitions(counts, k).where(F.col("from_page").isNotNull())
    if denominator == "top_k":
        total = F.sum("count").over(Window.partitionBy("from_page"))
        out = top.withColumn("total_from", total)
    elif denominator == "all":
        totals = (
            counts.where(F.col("from_page").isNotNull())
            .groupBy("from_page")
            .agg(F.sum("count").alias("total_from"))
        )
        out = top.join(totals, "from_page")
    else:
        raise ValueError("denominator must be 'top_k' or 'all'")
    out = out.withColumn("transition_prob", (F.col("count") / F.col("total_from")).cast("double"))
    return out.select("from_page", "to_page", "count", "total_from", "transition_prob")


def full_transition_matrix(counts: DataFrame) -> DataFrame:
    """Probabilities over all pairs leaving each non-null page; a null target stays.

    Totals come from a window over the counted pairs, so hits are read once. A
    page has at most one row there for each page that follows it.
    """
    base = counts.where(F.col("from_page").isNotNull()).select("from_page", "to_page", "count")
    out = base.withColumn("total_from", F.sum("count").over(Window.partitionBy("from_page")))
    return out.withColumn("transition_prob", (F.col("count") / F.col("total_from")).cast("double")).select(
        "from_page", "to_page", "count", "total_from", "transition_prob"
    )


def next_page_prediction(counts: DataFrame) -> DataFrame:
    """Most likely next page per page, with its probability and the number of pairs behind it."""
    base = counts.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    # Most occurrences first, then the smaller page: the minimum of (-count, page).
    agg = base.groupBy("from_page").agg(
        F.sum("count").alias("support"),
        F.min(F.struct(F.negative(F.col("count")).alias("nc"), F.col("to_page").alias("tp"))).alias("best"),
    )
    return agg.select(
        "from_page",
        F.col("best.tp").alias("next_page"),
        ((-F.col("best.nc")) / F.col("support")).cast("double").alias("probability"),
        "support",
    )


def transitions_by_conversion(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Counts of all non-null pairs split by the outcome of their session."""
    return pairs_by_conversion(session_moves(hits), sessions)


def pairs_by_conversion(pairs: DataFrame, sessions: DataFrame) -> DataFrame:
    """`transitions_by_conversion` from the pairs of each session."""
    known = pairs.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    joined = known.join(sessions.select("session_id", "converted"), "session_id")
    return joined.groupBy("from_page", "to_page", "converted").agg(F.sum("n").alias("count"))


def transition_conversion_lift(hits: DataFrame, sessions: DataFrame, min_sessions: int = 50) -> DataFrame:
    """Conversion of sessions containing a pair against the site rate, for frequent pairs."""
    runs = transition_runs(session_steps(hits)).where(
        F.col("from_page").isNotNull() & F.col("to_page").isNotNull()
    )
    per_session = runs.select("session_id", "from_page", "to_page").distinct()
    joined = per_session.join(sessions.select("session_id", "converted"), "session_id")
    pairs = joined.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted_sessions")
    ).where(F.col("sessions") >= min_sessions)
    site_rate = sessions.select(F.try_divide(F.count_if("converted"), F.count(F.lit(1)))).scalar()
    out = pairs.withColumn("conversion_rate", (F.col("converted_sessions") / F.col("sessions")).cast("double"))
    lift = F.when(site_rate != 0, F.col("conversion_rate") / site_rate)
    return out.withColumn("lift", lift.cast("double")).select(
        "from_page", "to_page", "sessions", "converted_sessions", "conversion_rate", "lift"
    )


def path_text(paths_col: str = "page_paths") -> F.Column:
    """A path shown as one line: pages joined by an arrow, missing pages as `(null)`."""
    shown = F.transform(F.col(paths_col), lambda p: F.coalesce(p, F.lit(NULL_PAGE_TEXT)))
    return F.array_join(shown, PATH_ARROW)


def top_paths(paths: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole paths; ties go to the path seen in the smaller session id."""
    counted = paths.groupBy("page_paths").agg(F.count(F.lit(1)).alias("count"), F.min("session_id").alias("first"))
    top = counted.orderBy(F.desc("count"), F.asc("first")).limit(k)
    return top.select(path_text().alias("path"), "count")


# Checkout steps in order, as cleaned pages.
CHECKOUT_STEPS = (
    "/basket.html",
    "/checkout/address",
    "/checkout/payment",
    "/checkout/review",
    "/checkout/confirmation",
)


def checkout_funnel(hits: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """Sessions reaching each funnel step in order, other pages allowed in between.

    A greedy match: a session reaches step s when some hit of step s comes
    after the earliest hit that completed step s-1. The hits of the funnel's
    pages are written once; each step then joins its own with the sessions that
    completed the step before, one row each, and is written too. A session is
    never gathered whole, and a hot one can be split over tasks.
    """
    base = hits.where(F.col("pagePath_clean").isin(*steps)).select(
        "session_id", "pagePath_clean", hit_order_key().alias("k")
    )
    base = written_once(base, "funnel-hits")
    counts = [hits.select(F.count_distinct("session_id")).scalar()]
    reached = None
    for page in steps:
        step = base.where(F.col("pagePath_clean") == page)
        if reached is not None:
            step = step.join(reached, "session_id").where(F.col("k") > F.col("at"))
        reached = written_once(step.groupBy("session_id").agg(F.min("k").alias("at")), "funnel-step")
        counts.append(reached.select(F.count(F.lit(1))).scalar())
    one = hits.sparkSession.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
    rows = ", ".join(f"{i}L, '{page}', c{i}, c{i - 1}" for i, page in enumerate(steps, start=1))
    out = one.selectExpr(f"stack({len(steps)}, {rows}) AS (step, page, sessions, divisor)")
    share = F.when(F.col("divisor") > 0, F.col("sessions") / F.col("divisor"))
    return out.select("step", "page", "sessions", share.cast("double").alias("share_of_previous"))


def path_exit_attribution(hits: DataFrame) -> DataFrame:
    """For each page pair, the sessions that contain it and the share of them that end with it.

    A session ends with a pair when the pair is its last transition in hit
    order, so a high `exit_share` marks a short journey after which visits
    stop. Pairs with a missing page are left out; a session whose last pair
    has one still counts among the sessions of its other pairs. Sessions per
    pair is a distinct count and a session's last transition a `max_by` over
    its weighted runs, both combined map-side, so neither a hot session nor a
    hot pair is gathered in one task.
    """
    runs = transition_runs(session_steps(hits))
    known = F.col("from_page").isNotNull() & F.col("to_page").isNotNull()
    last_step = F.col("first_step") + F.col("weight") - 1
    last = runs.groupBy("session_id").agg(F.max_by(F.struct("from_page", "to_page"), last_step).alias("p"))
    ending = (
        last.select("p.from_page", "p.to_page")
        .where(known)
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("sessions_ending"))
    )
    containing = runs.where(known).groupBy("from_page", "to_page").agg(
        F.count_distinct("session_id").alias("sessions_with_pair")
    )
    out = containing.join(ending, ["from_page", "to_page"], "left")
    n_end = F.coalesce(F.col("sessions_ending"), F.lit(0).cast("long"))
    return out.select(
        "from_page",
        "to_page",
        "sessions_with_pair",
        n_end.alias("sessions_ending"),
        (n_end / F.col("sessions_with_pair")).alias("exit_share"),
    )
