"""Patterns of several pages: sequences that many sessions follow, and what comes next after a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.journeys import expanded_runs, transition_runs
from trailmark.operators.sequence import session_steps
from trailmark.schema import PATH_ARROW
from trailmark.session import work_folder, written_once


def frequent_journeys(hits: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every sequence of two or more pages that at least `min_support` of all sessions follow.

    A session follows a sequence if its hits, in hit order, hold the pages in
    that order with any others between them; missing pages are passed over.
    Returns `path` (pages joined by arrows), `length`, `sessions`, `support`
    and `converted_sessions`. Sessions without pages count among all sessions.

    Sequences grow by one page at a time. For each frequent sequence only the
    position is kept at which each session completes it first, so the next round
    looks at the rest of these sessions alone. As no longer sequence can have
    more sessions than a shorter one that it begins with, the rounds end when
    nothing frequent can be extended. A session's hits stay separate rows, which
    keeps very long sessions out of any single row or group.
    """
    outcomes = hits.groupBy("session_id").agg((F.max("transactions") > 0).alias("converted"))
    outcomes = written_once(outcomes, "session-outcomes")
    total = outcomes.count()
    steps = session_steps(hits).where("pagePath_clean IS NOT NULL")
    steps = steps.select("session_id", F.col("pagePath_clean").alias("page"), "start", (F.col("start") + F.col("weight") - 1).alias("stop"))
    steps = written_once(steps, "session-pages")

    def frequent(found: DataFrame) -> DataFrame:
        """Sequences in `found`, which has a row for each session that follows one, with enough sessions."""
        counts = found.groupBy("pages").agg(F.count("*").alias("sessions"), F.count_if("converted").alias("converted_sessions"))
        return counts.where(F.col("sessions") / F.lit(total) >= min_support)

    single = steps.groupBy("session_id", "page").agg(F.min("start").alias("at")).join(outcomes, "session_id")
    found = written_once(single.select("session_id", "converted", F.array("page").alias("pages"), "at"), "journeys")
    best = written_once(frequent(found), "frequent-journeys")
    # A page that is not frequent itself is in no frequent sequence.
    steps = written_once(steps.join(best.select(F.col("pages")[0].alias("page")), "page", "left_semi"), "session-pages")
    results = best.limit(0)
    while not best.isEmpty():
        reached = found.join(best.select("pages"), "pages", "left_semi")
        # The first hit on each page after the position reached; a run of equal hits goes on inside itself.
        later = reached.join(steps, "session_id").where("stop > at")
        grown = later.groupBy("session_id", "converted", "pages", "page").agg(
            F.min(F.greatest("start", F.col("at") + 1)).alias("at")
        )
        grown = grown.select("session_id", "converted", F.array_append("pages", F.col("page")).alias("pages"), "at")
        found = written_once(grown, "journeys")
        best = written_once(frequent(found), "frequent-journeys")
        results = results.unionByName(best)
    return results.select(
        F.array_join("pages", PATH_ARROW).alias("path"),
        F.size("pages").cast("long").alias("length"),
        "sessions",
        (F.col("sessions") / F.lit(total)).alias("support"),
        "converted_sessions",
    )


def next_page_by_history(hits: DataFrame, min_support: int = 50, lift: float = 1.5) -> DataFrame:
    """The most probable next page after the pages before it, as far back as that says more.

    A history is a run of adjacent pages of a session, missing ones passed over.
    Every single page with a next one has a row. A longer history has one if it
    occurs at least `min_support` times with a page after it and makes its next
    page at least `lift` times as probable as the history without its first page
    does. Returns `history` (pages joined by arrows), `length`, `next_page` (of
    equally probable ones the smallest), `probability` and `support`.

    Histories grow backwards by one page a round. Each place in a session stays a
    row of its own, so no session has to fit into one, and names its history by a
    number, so rows don't grow with it. Only histories that a row can still grow
    from are extended: a row needs `min_support` places, and `lift` times as many
    where its history goes on without its first page, with enough different pages
    next. So a long passage that always ends the same way is not followed to its
    beginning, however many sessions share it.
    """
    spark = hits.sparkSession
    runs = transition_runs(session_steps(hits.where("pagePath_clean IS NOT NULL")))
    runs = written_once(runs, "page-runs")
    # Numbers instead of session ids, as every round shuffles them.
    sessions = runs.select("session_id").distinct().withColumn("session", F.monotonically_increasing_id())
    runs = runs.join(written_once(sessions, "session-numbers"), "session_id").withColumn("session_id", F.col("session"))
    steps = written_once(expanded_runs(written_once(runs.drop("session"), "page-runs")), "page-steps")
    earlier = steps.select("session_id", F.col("step").alias("at"), F.col("from_page").alias("page"))
    # A history is its first page and the number of the rest; a single page has rest -1.
    found = steps.select("session_id", "step", F.col("from_page").alias("page"), F.lit(-1).cast("long").alias("rest"), F.col("to_page").alias("next_page"))
    rests = spark.range(1).select(F.lit(-1).cast("long").alias("rest"), F.array().cast("array<string>").alias("rest_pages"))
    known, length = None, 1
    results = work_folder(spark, "history-rows")
    history = Window.partitionBy("page", "rest")
    while True:
        # One row for each history and next page.
        counts = found.groupBy("page", "rest", "next_page").agg(F.count("*").alias("n"))
        counts = counts.withColumns({"support": F.sum("n").over(history), "most": F.max("n").over(history)})
        if length > 1:
            counts = counts.where(F.col("support") >= min_support)
        counts = written_once(counts, "history-counts")
        best = counts.where("n = most").groupBy("page", "rest", "n", "support").agg(F.min("next_page").alias("next_page"))
        if length > 1:
            # Whole numbers on both sides, so that exactly `lift` times as probable counts.
            best = best.join(known, ["rest", "next_page"]).where(F.col("n") * F.col("rest_support") >= lift * F.col("rest_n") * F.col("support"))
        pages = F.concat(F.array("page"), "rest_pages").alias("pages")
        best.join(rests, "rest").select(pages, "next_page", "n", "support").write.mode("append").parquet(results)
        open_ended = counts.where((F.col("n") == F.col("most")) & (F.col("support") >= min_support))
        if lift > 1:
            # With fewer other pages next, the usual one stays the most probable, and can't become that much more so.
            others = min(lift - 1, 0.5) * min_support
            open_ended = open_ended.where((F.col("support") >= lift * min_support) & (F.col("support") - F.col("most") >= others))
        numbered = open_ended.select("page", "rest").distinct().join(rests, "rest")
        numbered = written_once(numbered.select("page", "rest", pages, F.monotonically_increasing_id().alias("number")), "histories")
        if numbered.isEmpty():
            break
        rests = numbered.select(F.col("number").alias("rest"), F.col("pages").alias("rest_pages"))
        numbers = numbered.select("page", "rest", "number")
        known = counts.join(numbers, ["page", "rest"]).select(
            F.col("number").alias("rest"), "next_page", F.col("n").alias("rest_n"), F.col("support").alias("rest_support")
        )
        longer = found.join(numbers, ["page", "rest"]).select(
            "session_id", "step", (F.col("step") - length).alias("at"), F.col("number").alias("rest"), "next_page"
        )
        found = written_once(longer.join(earlier, ["session_id", "at"]).drop("at"), "history-places")
        length += 1
    return spark.read.schema("pages array<string>, next_page string, n long, support long").parquet(results).select(
        F.array_join("pages", PATH_ARROW).alias("history"),
        F.size("pages").cast("long").alias("length"),
        "next_page",
        (F.col("n") / F.col("support")).alias("probability"),
        "support",
    )


def related_pages(hits: DataFrame, k: int = 5) -> DataFrame:
    """For every page the `k` pages most often viewed in the same sessions.

    `similarity` is the share of sessions with both pages among those with either.
    Ties go to more shared sessions, then to the smaller page. Returns `page`,
    `rank`, `related_page`, `shared_sessions` and `similarity`; pages that are
    always viewed alone have no rows.

    Views are reduced to one row per session and page before they are paired, and
    pairs are counted where they are formed. A session with very many pages is
    paired page by page, not held in one row.
    """
    views = hits.where("pagePath_clean IS NOT NULL").select("session_id", F.col("pagePath_clean").alias("page")).distinct()
    views = written_once(views, "session-views")
    sessions = views.groupBy("page").agg(F.count("*").alias("n"))
    other = views.select("session_id", F.col("page").alias("related_page"))
    # Each pair is counted once, then read in both directions.
    pairs = views.join(other, "session_id").where("page < related_page").groupBy("page", "related_page")
    pairs = written_once(pairs.agg(F.count("*").alias("shared_sessions")), "page-pairs")
    turned = pairs.select(F.col("related_page").alias("page"), F.col("page").alias("related_page"), "shared_sessions")
    both = pairs.unionByName(turned).join(sessions, "page")
    both = both.join(sessions.select(F.col("page").alias("related_page"), F.col("n").alias("related_n")), "related_page")
    both = both.withColumn("similarity", F.col("shared_sessions") / (F.col("n") + F.col("related_n") - F.col("shared_sessions")))
    order = Window.partitionBy("page").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_page")
    ranked = both.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("page", "rank", "related_page", "shared_sessions", "similarity")
