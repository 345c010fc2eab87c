"""Session roll-ups: one row per session, its flags, depth, summaries and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.ordering import hit_order_key
from trailmark.operators.quantiles import exact_quantiles
from trailmark.schema import DEPTH_GROUPS, SESSION_METRIC_COLUMNS


def first_non_null(c: str) -> Column:
    """Value of `c` at the first hit in hit order where it is non-null.

    `min_by` ignores rows whose ordering key is null, so nulling the key where
    the value is missing skips those hits. The value itself ends the key, which
    makes ties between equal positions deterministic.
    """
    key = F.when(F.col(c).isNotNull(), F.struct(hit_order_key(), F.col(c)))
    return F.min_by(F.col(c), key)


def _first(c: str) -> Column:
    """Value of `c` at the first hit in hit order (null if that value is null)."""
    return F.min_by(F.col(c), F.struct(hit_order_key(), F.col(c).isNotNull(), F.col(c)))


def session_measures() -> list[Column]:
    """The per-session aggregates over cleaned hits, all partial-aggregation friendly."""
    return [
        F.count("pagePath_clean").alias("pages_viewed"),
        F.count_distinct("pagePath_clean").alias("unique_pages"),
        F.count_if(F.col("isExit")).alias("exit_count"),
        F.max("transactions").alias("transactions"),
        F.max("hit_time_seconds").alias("session_duration"),
        first_non_null("device_category").alias("device"),
        first_non_null("channel_group").alias("channel"),
        _first("is_new_visitor").alias("new_user"),
    ]


def depth_group(c: Column | str) -> Column:
    """Engagement depth label of a page count; zero pages gives null."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for _, label, low, high in DEPTH_GROUPS:
        cond = (c >= low) if high is None else c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def session_flags(sessions: DataFrame) -> DataFrame:
    """Adds `is_bounce`, `converted`, `has_loop` and `depth_group` to session measures."""
    return sessions.withColumns(
        {
            "is_bounce": F.col("pages_viewed") == 1,
            "converted": F.col("transactions") > 0,
            "has_loop": F.col("pages_viewed") > F.col("unique_pages"),
            "depth_group": depth_group("pages_viewed"),
        }
    )


def session_metrics(hits: DataFrame) -> DataFrame:
    """One row per session from cleaned hits: measures, flags and depth group."""
    return sessions_with_entry(hits).select(*SESSION_METRIC_COLUMNS)


def sessions_with_entry(hits: DataFrame) -> DataFrame:
    """`session_metrics` with `entry_page`, the first page of a session that is not missing.

    Hits are rolled up by session and page first and then by session, so no task
    holds a session's pages to count the different ones, and a session with a
    huge number of hits is reduced before each shuffle. The result equals
    `session_measures` by session; its order keys leave out the page where
    all hits of a row share it.
    """
    at = [F.col("hitNumber").isNull().alias("o1"), F.coalesce("hitNumber", F.lit(0)).alias("o2")]
    new = F.col("is_new_visitor")
    firsts = {
        "device": F.when(F.col("device_category").isNotNull(), F.struct(*at, F.col("device_category").alias("v"))),
        "channel": F.when(F.col("channel_group").isNotNull(), F.struct(*at, F.col("channel_group").alias("v"))),
        "new_user": F.struct(*at, new.isNotNull().alias("known"), new.alias("v")),
    }
    page = F.col("pagePath_clean")
    by_page = hits.groupBy("session_id", "pagePath_clean").agg(
        F.count("pagePath_clean").alias("views"),
        F.count_if("isExit").alias("exits"),
        F.max("transactions").alias("transactions"),
        F.max("hit_time_seconds").alias("session_duration"),
        *[F.min(first).alias(name) for name, first in firsts.items()],
        F.min(F.struct(*at)).alias("entry"),
    )

    def first(name: str) -> Column:
        c = F.col(name)
        key = F.struct(c["o1"].alias("o1"), c["o2"].alias("o2"), page.isNotNull().alias("o3"), F.coalesce(page, F.lit("")).alias("o4"), c.alias("c"))
        return F.min(F.when(c.isNotNull(), key))["c"]["v"].alias(name)

    measures = by_page.groupBy("session_id").agg(
        F.sum("views").alias("pages_viewed"),
        F.count("pagePath_clean").alias("unique_pages"),
        F.sum("exits").alias("exit_count"),
        F.max("transactions").alias("transactions"),
        F.max("session_duration").alias("session_duration"),
        *[first(name) for name in firsts],
        F.min(F.when(page.isNotNull(), F.struct("entry", page.alias("page"))))["page"].alias("entry_page"),
    )
    return session_flags(measures).select(*SESSION_METRIC_COLUMNS, "entry_page")


def overall_rates(sessions: DataFrame) -> DataFrame:
    """Shares of sessions that bounce, convert and loop; null without sessions."""
    n = F.count(F.lit(1))
    return sessions.agg(
        F.try_divide(F.count_if("is_bounce"), n).alias("bounce_rate"),
        F.try_divide(F.count_if("converted"), n).alias("conversion_rate"),
        F.try_divide(F.count_if("has_loop"), n).alias("loop_rate"),
    )


def depth_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per depth group in group order, with zero rows for empty groups."""
    counts = [F.count_if(F.col("depth_group") == label).alias(f"g{order}") for order, label, _, _ in DEPTH_GROUPS]
    wide = sessions.agg(*counts)
    rows = ", ".join(f"{order}L, '{label}', g{order}" for order, label, _, _ in DEPTH_GROUPS)
    return wide.selectExpr(f"stack({len(DEPTH_GROUPS)}, {rows}) AS (depth_order, depth_group, sessions)")


def describe_columns(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, one row per column.

    Quartiles interpolate linearly between closest ranks; exact ones come from
    a distributed sort, so no column's values are held in one task. With
    `exact=False` they come from a mergeable sketch instead.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("m")
    ).select("m.metric", "m.v")
    moments = [
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ]
    quartiles = ["p25", "p50", "p75"]
    if exact:
        stats = long.groupBy("metric").agg(*moments)
        q = exact_quantiles(long, ["metric"], "v", [0.25, 0.5, 0.75], names=quartiles).drop("n")
        stats = stats.join(q, "metric", "left")
    else:
        q = F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).cast("array<double>")
        stats = long.groupBy("metric").agg(*moments, q.alias("q"))
        stats = stats.select("*", *[F.col("q")[i].alias(name) for i, name in enumerate(quartiles)])
    return stats.select("metric", "count", "mean", "std", "min", *quartiles, "max")


def session_summary(sessions: DataFrame, exact: bool = True) -> DataFrame:
    """Summary statistics of `pages_viewed` and `session_duration` over sessions."""
    return describe_columns(sessions, ["pages_viewed", "session_duration"], exact=exact)


def _pages(keys: str) -> Column:
    """The pages of an array of order keys."""
    return F.transform(keys, lambda k: F.when(k["o3"], k["o4"]))


def session_paths(hits: DataFrame) -> DataFrame:
    """Each session's cleaned pages in hit order, nulls and repeats kept, with its hit count.

    The path array is the output itself, so each session's pages meet in one
    row; `collect_list` still combines map-side. `path_length` is a plain
    count so consumers that only need the length prune the array away.
    """
    agg = hits.groupBy("session_id").agg(
        F.array_sort(F.collect_list(hit_order_key())).alias("items"), F.count(F.lit(1)).alias("path_length")
    )
    return agg.select("session_id", _pages("items").alias("page_paths"), "path_length")


SESSION_ANALYSIS_COLUMNS = (
    "session_id", "page_paths", "path_length", "converted", "device", "channel",
    "is_bounce", "has_loop", "new_user", "session_duration", "depth_group",
)


def session_analysis(hits: DataFrame) -> DataFrame:
    """Each session's path with its outcome and attributes.

    Paths and measures come from the same `groupBy('session_id')`, so the
    join of the two tables is designed away.
    """
    agg = hits.groupBy("session_id").agg(
        F.array_sort(F.collect_list(hit_order_key())).alias("items"),
        F.count(F.lit(1)).alias("path_length"),
        *session_measures(),
    )
    agg = session_flags(agg).withColumn("page_paths", _pages("items"))
    return agg.select(*SESSION_ANALYSIS_COLUMNS)


def path_lengths(hits: DataFrame) -> DataFrame:
    """Session id, path length (hit count) and outcome, without building path arrays."""
    agg = hits.groupBy("session_id").agg(F.count(F.lit(1)).alias("path_length"), F.max("transactions").alias("t"))
    return agg.select("session_id", "path_length", (F.col("t") > 0).alias("converted"))
