"""Page-level reports: entry pages, page traffic, exits, loops and time on page.

Reports that need a session attribute per hit first aggregate hits per
(session, page), then join that far smaller table to the sessions, so the
join never carries raw hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.cleaning import page_label
from trailmark.functions.ordering import hit_order_key
from trailmark.operators.quantiles import exact_quantiles
from trailmark.operators.sequence import session_steps
from trailmark.operators.sessions import session_flags, session_measures
from trailmark.session import written_once


def entry_page() -> F.Column:
    """Aggregate: the first non-null cleaned page of a session in hit order."""
    pg = F.col("pagePath_clean")
    return F.min_by(pg, F.when(pg.isNotNull(), hit_order_key()))


def session_entries(hits: DataFrame) -> DataFrame:
    """Sessions with measures, flags and their entry page, from one aggregation."""
    agg = hits.groupBy("session_id").agg(*session_measures(), entry_page().alias("entry_page"))
    return session_flags(agg)


def entry_pages(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k most common entry pages; ties by page."""
    counted = entries.where(F.col("entry_page").isNotNull()).groupBy("entry_page").agg(F.count(F.lit(1)).alias("count"))
    return (
        counted.orderBy(F.desc("count"), F.asc("entry_page"))
        .limit(k)
        .select(F.col("entry_page").alias("pagePath_clean"), "count")
    )


def landing_page_performance(entries: DataFrame) -> DataFrame:
    """Sessions, bounce rate and conversion rate per entry page."""
    return (
        entries.where(F.col("entry_page").isNotNull())
        .groupBy("entry_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            (F.count_if("is_bounce") / F.count(F.lit(1))).cast("double").alias("bounce_rate"),
            (F.count_if("converted") / F.count(F.lit(1))).cast("double").alias("conversion_rate"),
        )
        .withColumnRenamed("entry_page", "pagePath_clean")
    )


def top_entry_pages_by_channel(entries: DataFrame, k: int = 5) -> DataFrame:
    """Per channel, the k entry pages with most sessions, ranked from 1."""
    counted = (
        entries.where(F.col("channel").isNotNull() & F.col("entry_page").isNotNull())
        .groupBy("channel", "entry_page")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    w = Window.partitionBy("channel").orderBy(F.desc("sessions"), F.asc("entry_page"))
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("channel", "rank", F.col("entry_page").alias("pagePath_clean"), "sessions")


def page_hits(hits: DataFrame) -> DataFrame:
    """Hits per non-null cleaned page."""
    return (
        hits.where(F.col("pagePath_clean").isNotNull())
        .groupBy("pagePath_clean")
        .agg(F.count(F.lit(1)).alias("total_hits"))
    )


def page_exit_counts(hits: DataFrame) -> DataFrame:
    """Exit-flagged hits, all hits and exit rate per non-null page, in one aggregation."""
    agg = (
        hits.where(F.col("pagePath_clean").isNotNull())
        .groupBy("pagePath_clean")
        .agg(F.count_if("isExit").alias("exit_count"), F.count(F.lit(1)).alias("total_hits"))
    )
    return agg.withColumn("exit_rate", (F.col("exit_count") / F.col("total_hits")).cast("double"))


def exit_pages(hits: DataFrame, k: int | None = 20) -> DataFrame:
    """The k pages with most exits (all pages with an exit when k is None); ties by page."""
    ranked = page_exit_counts(hits).where(F.col("exit_count") > 0).orderBy(F.desc("exit_count"), F.asc("pagePath_clean"))
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select("pagePath_clean", "exit_count", "total_hits", "exit_rate")


def top_exit_rates(exits: DataFrame, min_hits: int = 50, k: int = 15) -> DataFrame:
    """The k highest exit rates among pages with enough hits, with a 40-character label."""
    ranked = exits.where(F.col("total_hits") >= min_hits).orderBy(
        F.desc("exit_rate"), F.desc("exit_count"), F.asc("pagePath_clean")
    )
    return ranked.limit(k).withColumn("label", page_label("pagePath_clean"))


def exit_rate_ranking(hits: DataFrame, min_hits: int = 50, k: int = 15) -> DataFrame:
    """Exit-rate ranking over all pages with an exit and enough traffic, rank from 1."""
    ranked = top_exit_rates(exit_pages(hits, k=None), min_hits=min_hits, k=k)
    w = Window.orderBy(F.desc("exit_rate"), F.desc("exit_count"), F.asc("pagePath_clean"))
    # The window sees only the k rows left after the top-k cut.
    return ranked.select(
        F.row_number().over(w).cast("long").alias("rank"), "pagePath_clean", "exit_count", "total_hits", "exit_rate"
    )


def _session_page_counts(hits: DataFrame) -> DataFrame:
    """Hits and exit hits per (session, non-null page)."""
    return (
        hits.where(F.col("pagePath_clean").isNotNull())
        .groupBy("session_id", "pagePath_clean")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if("isExit").alias("exits"))
    )


def exit_conversion(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per page, the share of its exit hits whose session converted, weighted by hit."""
    per = _session_page_counts(hits.where("isExit")).select("session_id", "pagePath_clean", "exits")
    joined = per.join(sessions.select("session_id", "converted"), "session_id")
    return joined.groupBy("pagePath_clean").agg(
        (F.sum(F.when(F.col("converted"), F.col("exits")).otherwise(0)) / F.sum("exits"))
        .cast("double")
        .alias("conversion_rate_when_exit")
    )


def exit_diagnostics(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every page's hits, exits, exit rate and conversion share among its exit hits."""
    per = _session_page_counts(hits)
    joined = per.join(sessions.select("session_id", "converted"), "session_id")
    agg = joined.groupBy("pagePath_clean").agg(
        F.sum("hits").alias("total_hits"),
        F.sum("exits").alias("exit_count"),
        F.sum(F.when(F.col("converted"), F.col("exits")).otherwise(0)).alias("conv_exits"),
    )
    return agg.select(
        "pagePath_clean",
        "total_hits",
        "exit_count",
        (F.col("exit_count") / F.col("total_hits")).cast("double").alias("exit_rate"),
        F.when(F.col("exit_count") > 0, F.col("conv_exits") / F.col("exit_count"))
        .cast("double")
        .alias("conversion_rate_when_exit"),
    )


def exit_pages_by_device(hits: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """Per device, the k pages with most exits (ties by page), ranked from 1."""
    per = _session_page_counts(hits)
    joined = per.join(sessions.where(F.col("device").isNotNull()).select("session_id", "device"), "session_id")
    agg = joined.groupBy("device", "pagePath_clean").agg(
        F.sum("exits").alias("exit_count"), F.sum("hits").alias("total_hits")
    ).where(F.col("exit_count") > 0)
    w = Window.partitionBy("device").orderBy(F.desc("exit_count"), F.asc("pagePath_clean"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select(
        "device",
        "rank",
        "pagePath_clean",
        "exit_count",
        "total_hits",
        (F.col("exit_count") / F.col("total_hits")).cast("double").alias("exit_rate"),
    )


def loop_pages(hits: DataFrame) -> DataFrame:
    """Pages viewed more than once in a session: sessions, repeat sessions and their share."""
    per = _session_page_counts(hits)
    agg = per.groupBy("pagePath_clean").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") >= 2).alias("repeat_sessions")
    )
    return agg.where(F.col("repeat_sessions") > 0).withColumn(
        "repeat_share", (F.col("repeat_sessions") / F.col("sessions")).cast("double")
    )


# What places a hit among those of its session.
STEP_COLUMNS = ("session_id", "hitNumber", "pagePath_clean", "hit_time_seconds")


def _without_copies(hits: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """`columns` of the hits, exact copies once.

    The other columns, long texts among them, are compared by 128 bits of hashes
    and by which of them are missing, and only between hits that agree in `columns`.
    """
    others = [F.col(f"`{c}`") for c in hits.columns if c not in columns]
    missing = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in others])
    digests = [F.xxhash64(F.lit(seed), missing, *others).alias(f"_digest{seed}") for seed in (1, 2)]
    return hits.select(*columns, *digests).dropDuplicates().select(*columns)


def time_on_page(hits: DataFrame) -> DataFrame:
    """Seconds on each page up to the session's next hit (exact copies once).

    Hits tied in hit order are ordered by their time. Dwells are weighted, so
    a run of identical keys contributes its zero dwells without expanding it;
    the median is an exact weighted quantile from a distributed sort.
    """
    steps = session_steps(_without_copies(hits, STEP_COLUMNS), extra=("hit_time_seconds",))
    steps = steps.where(F.col("pagePath_clean").isNotNull())
    copies = F.struct(F.lit(0.0).alias("dwell"), (F.col("weight") - 1).alias("n"))
    last = F.struct(
        (F.col("next_hit_time_seconds") - F.col("hit_time_seconds")).alias("dwell"),
        F.col("has_next").cast("long").alias("n"),
    )
    dwells = steps.select("pagePath_clean", F.inline(F.array(copies, last))).where(F.col("n") > 0)
    # Written once, as the mean and the median both read them.
    dwells = written_once(dwells.groupBy("pagePath_clean", "dwell").agg(F.sum("n").alias("n")), "dwell-counts")
    stats = dwells.groupBy("pagePath_clean").agg(
        F.sum("n").alias("views_timed"),
        (F.sum(F.col("dwell") * F.col("n")) / F.sum("n")).cast("double").alias("mean_seconds"),
    )
    medians = exact_quantiles(dwells, ["pagePath_clean"], "dwell", [0.5], weight="n", names=["median_seconds"])
    return stats.join(medians.drop("n"), "pagePath_clean", "left").select(
        "pagePath_clean", "views_timed", "mean_seconds", "median_seconds"
    )
