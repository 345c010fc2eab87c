"""Batch reports over a folder of clickstream tables.

Every function takes a Spark session and the folder holding the Parquet
tables, reads what it needs, and returns the report as a DataFrame (lazy;
nothing runs until the caller acts on it). Each has a reference SQL
statement beside it, in DuckDB's dialect over the same tables, used by the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import conversion, hits as hit_ops, journeys, pages, patterns, profiling, sessions as sess
from trailmark.plans.common_sql import (
    CLEAN_HITS_CTE,
    HIT_ORDER_SQL,
    KEYED_HITS_CTE,
    PAIRS_CTE,
    SESSIONS_CTE,
    with_ctes,
)
from trailmark.session import run_folder, stage, written_once
from trailmark.sources.tables import read_web_hits


def load_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned hits of the folder's `web_hits` table."""
    return hit_ops.clean_hits(read_web_hits(spark, folder))


def load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session metrics of the folder's hits."""
    return sess.session_metrics(load_hits(spark, folder))


# --- cleaning and profile -------------------------------------------------


def hit_cleaning(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write delivered hits as a table of cleaned hits, one row per input row; returns the written table."""
    return stage(load_hits(spark, folder), out_dir or run_folder(spark, "cleaned_hits", folder))


HIT_CLEANING_SQL = with_ctes(CLEAN_HITS_CTE, "SELECT * FROM hits")


def hit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered hits with exact redelivered copies removed."""
    return hit_ops.dedup_hits(read_web_hits(spark, folder))


HIT_DEDUP_SQL = "SELECT DISTINCT * FROM web_hits"


def visit_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest session start over all hits."""
    return profiling.visit_time_range(load_hits(spark, folder))


VISIT_TIME_RANGE_SQL = with_ctes(
    CLEAN_HITS_CTE, "SELECT min(visit_start_time) AS min_visit_time, max(visit_start_time) AS max_visit_time FROM hits"
)


def unique_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct sessions and visitors."""
    return profiling.unique_counts(load_hits(spark, folder))


UNIQUE_COUNTS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT count(DISTINCT session_id) AS sessions, count(DISTINCT fullVisitorId) AS visitors FROM hits",
)


def null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per hit column, for columns with any."""
    return profiling.null_rates(hit_ops.keyed_hits(read_web_hits(spark, folder)))


_NULL_RATE_COLS = (
    "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "device_category", "channel_group",
    "traffic_source", "traffic_medium", "pageviews", "bounces", "transactions", "revenue_usd",
    "hitNumber", "hit_time_ms", "hit_type", "pagePath", "pageTitle", "isExit", "isEntrance",
    "is_new_visitor", "received_at", "session_id", "hit_time_seconds",
)
NULL_RATES_SQL = with_ctes(
    KEYED_HITS_CTE,
    "SELECT column_name, null_rate FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL"
        + (" OR isnan(revenue_usd)" if c == "revenue_usd" else "")
        + " THEN 1.0 ELSE 0.0 END) AS null_rate FROM keyed"
        for c in _NULL_RATE_COLS
    )
    + "\n) WHERE null_rate > 0",
)


def flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per normalised exit and new-visitor flag value."""
    return profiling.flag_distribution(load_hits(spark, folder))


FLAG_DISTRIBUTION_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT 'isExit' AS flag, isExit AS value, count(*) AS count FROM hits GROUP BY isExit "
    "UNION ALL SELECT 'is_new_visitor', is_new_visitor, count(*) FROM hits GROUP BY is_new_visitor",
)


def transactions_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of coerced hit-level transactions."""
    return profiling.transactions_summary(load_hits(spark, folder))


TRANSACTIONS_SUMMARY_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT count(transactions) AS count, avg(transactions) AS mean, stddev_samp(transactions) AS std, "
    "min(transactions) AS min, quantile_cont(transactions, 0.25) AS p25, quantile_cont(transactions, 0.5) AS p50, "
    "quantile_cont(transactions, 0.75) AS p75, max(transactions) AS max, "
    "CAST(count_if(transactions > 0) AS BIGINT) AS non_zero FROM hits",
)


def ordered_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned hits in display order with a position from 1."""
    return hit_ops.ordered_hits(load_hits(spark, folder))


ORDERED_HITS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT row_number() OVER (ORDER BY session_id, " + HIT_ORDER_SQL + ", received_at NULLS FIRST, "
    "isExit NULLS FIRST, transactions NULLS FIRST, device_category NULLS FIRST, channel_group NULLS FIRST) AS position, "
    "session_id, hitNumber, pagePath_clean, received_at, isExit, transactions, device_category, channel_group FROM hits",
)


def session_trace(spark: SparkSession, folder: str, session_id: str | None = None) -> DataFrame:
    """The ordered hits of one session, by default the smallest session id."""
    return hit_ops.session_trace(load_hits(spark, folder), session_id)


SESSION_TRACE_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT row_number() OVER (ORDER BY " + HIT_ORDER_SQL + ") AS position, hitNumber, pagePath_clean "
    "FROM hits WHERE session_id = (SELECT min(session_id) FROM hits)",
)


# --- sessions -------------------------------------------------------------


def session_metrics_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the session table, one row per session with measures, flags and depth group; returns the written table."""
    return stage(load_sessions(spark, folder), out_dir or run_folder(spark, "session_metrics", folder))


_SESSION_COLS = (
    "session_id, pages_viewed, unique_pages, exit_count, transactions, session_duration, device, channel, "
    "new_user, is_bounce, converted, has_loop, depth_group"
)
SESSION_METRICS_BUILD_SQL = with_ctes(SESSIONS_CTE, f"SELECT {_SESSION_COLS} FROM sessions")


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of pages viewed and duration over sessions."""
    return sess.session_summary(load_sessions(spark, folder))


SESSION_SUMMARY_SQL = with_ctes(
    SESSIONS_CTE,
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, "
        f"CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50, "
        f"quantile_cont({m}, 0.75) AS p75, CAST(max({m}) AS DOUBLE) AS max FROM sessions"
        for m in ("pages_viewed", "session_duration")
    ),
)


def overall_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Site bounce, conversion and loop rates."""
    return sess.overall_rates(load_sessions(spark, folder))


OVERALL_RATES_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT count_if(is_bounce) / count(*) AS bounce_rate, count_if(converted) / count(*) AS conversion_rate, "
    "count_if(has_loop) / count(*) AS loop_rate FROM sessions",
)


def depth_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per depth group including empty groups."""
    return sess.depth_distribution(load_sessions(spark, folder))


DEPTH_DISTRIBUTION_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT g.depth_order, g.depth_group, CAST(count(s.session_id) AS BIGINT) AS sessions FROM "
    "(VALUES (1, 'Bounce (1)'), (2, 'Shallow (2–3)'), (3, 'Medium (4–7)'), (4, 'Deep (8+)')) g(depth_order, depth_group) "
    "LEFT JOIN sessions s ON s.depth_group = g.depth_group GROUP BY g.depth_order, g.depth_group",
)


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's ordered pages with its hit count."""
    return sess.session_paths(load_hits(spark, folder))


SESSION_PATHS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    f"SELECT session_id, list(pagePath_clean ORDER BY {HIT_ORDER_SQL}) AS page_paths, count(*) AS path_length "
    "FROM hits GROUP BY session_id",
)


def session_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's path with outcome and attributes."""
    return sess.session_analysis(load_hits(spark, folder))


SESSION_ANALYSIS_SQL = with_ctes(
    SESSIONS_CTE,
    f"SELECT s.session_id, p.page_paths, s.path_length, converted, device, channel, is_bounce, has_loop, new_user, "
    f"session_duration, depth_group FROM sessions s JOIN (SELECT session_id, list(pagePath_clean ORDER BY {HIT_ORDER_SQL}) "
    "AS page_paths FROM hits GROUP BY session_id) p USING (session_id)",
)


# --- conversion -----------------------------------------------------------


def conversion_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Session conversion by device."""
    return conversion.conversion_by_device(load_sessions(spark, folder))


def _conv_sql(dim: str, order: str = "") -> str:
    return with_ctes(
        SESSIONS_CTE,
        f"SELECT {dim}, CAST(count_if(NOT converted) AS BIGINT) AS non_converted, "
        f"CAST(count_if(converted) AS BIGINT) AS converted_count, count_if(converted) / count(*) AS conversion_rate "
        f"FROM sessions WHERE {dim} IS NOT NULL GROUP BY {dim} {order}",
    )


CONVERSION_BY_DEVICE_SQL = _conv_sql("device", "ORDER BY device")


def conversion_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Session conversion by channel, best first."""
    return conversion.conversion_by_channel(load_sessions(spark, folder))


CONVERSION_BY_CHANNEL_SQL = _conv_sql("channel", "ORDER BY conversion_rate DESC, channel")


def conversion_by_visitor_type(spark: SparkSession, folder: str) -> DataFrame:
    """Session conversion of new against returning visitors."""
    return conversion.conversion_by_visitor_type(load_sessions(spark, folder))


CONVERSION_BY_VISITOR_TYPE_SQL = _conv_sql("new_user", "ORDER BY new_user")


def conversion_by_looping(spark: SparkSession, folder: str) -> DataFrame:
    """Session conversion of looping against non-looping sessions."""
    return conversion.conversion_by_looping(load_sessions(spark, folder))


CONVERSION_BY_LOOPING_SQL = _conv_sql("has_loop", "ORDER BY has_loop")


def segment_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion by device, channel, visitor type and looping in one table."""
    return conversion.segment_conversion_report(load_sessions(spark, folder))


SEGMENT_CONVERSION_REPORT_SQL = with_ctes(
    SESSIONS_CTE,
    "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, CAST(count_if(NOT converted) AS BIGINT) AS non_converted, "
        f"CAST(count_if(converted) AS BIGINT) AS converted_count, count_if(converted) / count(*) AS conversion_rate "
        f"FROM sessions WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("device", "channel", "new_user", "has_loop")
    ),
)


def conversion_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion for every combination of device, channel and visitor type, with subtotals."""
    return conversion.conversion_cube(load_sessions(spark, folder))


CONVERSION_CUBE_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT device, channel, new_user, grouping(device) = 1 AS all_device, grouping(channel) = 1 AS all_channel, "
    "grouping(new_user) = 1 AS all_new_user, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_count, "
    "count_if(converted) / count(*) AS conversion_rate FROM sessions WHERE device IS NOT NULL AND channel IS NOT NULL "
    "GROUP BY CUBE (device, channel, new_user)",
)


def converter_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median path length and duration by outcome."""
    return conversion.converter_comparison(sess.session_analysis(load_hits(spark, folder)))


CONVERTER_COMPARISON_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT converted, avg(path_length) AS path_length_mean, CAST(median(path_length) AS DOUBLE) AS path_length_median, "
    "avg(session_duration) AS session_duration_mean, median(session_duration) AS session_duration_median "
    "FROM sessions GROUP BY converted",
)


def path_length_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of path length by outcome."""
    return conversion.path_length_box(sess.path_lengths(load_hits(spark, folder)))


PATH_LENGTH_BOX_SQL = with_ctes(
    SESSIONS_CTE,
    ", q AS (SELECT converted, quantile_cont(path_length, 0.25) AS q1, quantile_cont(path_length, 0.5) AS median, "
    "quantile_cont(path_length, 0.75) AS q3 FROM sessions GROUP BY converted) "
    "SELECT q.converted, q1, median, q3, "
    "least(q1, min(CASE WHEN path_length >= q1 - 1.5 * (q3 - q1) THEN path_length END)) AS whisker_low, "
    "greatest(q3, max(CASE WHEN path_length <= q3 + 1.5 * (q3 - q1) THEN path_length END)) AS whisker_high "
    "FROM sessions s JOIN q USING (converted) GROUP BY q.converted, q1, median, q3",
)


def path_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and converting sessions per path length."""
    return conversion.path_length_distribution(sess.path_lengths(load_hits(spark, folder)))


PATH_LENGTH_DISTRIBUTION_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT path_length, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions "
    "FROM sessions GROUP BY path_length",
)


def duration_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, mean and median duration per channel and outcome."""
    return conversion.duration_by_channel(load_sessions(spark, folder))


DURATION_BY_CHANNEL_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT channel, converted, count(*) AS sessions, avg(session_duration) AS mean_duration, "
    "median(session_duration) AS median_duration FROM sessions WHERE channel IS NOT NULL GROUP BY channel, converted",
)


# --- journeys -------------------------------------------------------------


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive page pairs within each session."""
    return journeys.page_transitions(load_hits(spark, folder))


PAGE_TRANSITIONS_SQL = with_ctes(PAIRS_CTE, "SELECT session_id, step, from_page, to_page FROM pairs")


def top_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent whole session paths, as text."""
    return journeys.top_paths(sess.session_paths(load_hits(spark, folder)))


TOP_PATHS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    f", p AS (SELECT session_id, list(coalesce(pagePath_clean, '(null)') ORDER BY {HIT_ORDER_SQL}) AS pages "
    "FROM hits GROUP BY session_id) "
    "SELECT array_to_string(pages, ' → ') AS path, count(*) AS count FROM p GROUP BY pages "
    "ORDER BY count(*) DESC, min(session_id) LIMIT 10",
)


def top_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent page pairs."""
    return journeys.top_transitions(journeys.transition_counts(load_hits(spark, folder)))


_TOP_PAIRS = (
    ", top AS (SELECT from_page, to_page, count(*) AS count FROM pairs GROUP BY from_page, to_page "
    "ORDER BY count(*) DESC, min(session_id || chr(1) || lpad(CAST(step AS VARCHAR), 20, '0')) LIMIT 20) "
)
TOP_TRANSITIONS_SQL = with_ctes(PAIRS_CTE, _TOP_PAIRS + "SELECT * FROM top")


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the top twenty pairs, normalised within the top pairs."""
    return journeys.transition_probabilities(journeys.transition_counts(load_hits(spark, folder)))


TRANSITION_PROBABILITIES_SQL = with_ctes(
    PAIRS_CTE,
    _TOP_PAIRS
    + "SELECT from_page, to_page, count, sum(count) OVER (PARTITION BY from_page) AS total_from, "
    "count / sum(count) OVER (PARTITION BY from_page) AS transition_prob FROM top WHERE from_page IS NOT NULL",
)


def transitions_by_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all non-null page pairs by session outcome."""
    hits = load_hits(spark, folder)
    return journeys.transitions_by_conversion(hits, sess.session_metrics(hits))


TRANSITIONS_BY_CONVERSION_SQL = with_ctes(
    PAIRS_CTE,
    "SELECT from_page, to_page, converted, count(*) AS count FROM pairs JOIN sessions USING (session_id) "
    "WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY from_page, to_page, converted",
)


def full_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transition probabilities over all pairs leaving each page."""
    return journeys.full_transition_matrix(journeys.transition_counts(load_hits(spark, folder)))


FULL_TRANSITION_MATRIX_SQL = with_ctes(
    PAIRS_CTE,
    ", c AS (SELECT from_page, to_page, count(*) AS count FROM pairs WHERE from_page IS NOT NULL GROUP BY ALL) "
    "SELECT from_page, to_page, count, sum(count) OVER (PARTITION BY from_page) AS total_from, "
    "count / sum(count) OVER (PARTITION BY from_page) AS transition_prob FROM c",
)


def next_page_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely next page per page."""
    return journeys.next_page_prediction(journeys.transition_counts(load_hits(spark, folder)))


NEXT_PAGE_PREDICTION_SQL = with_ctes(
    PAIRS_CTE,
    ", c AS (SELECT from_page, to_page, count(*) AS n FROM pairs WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY ALL) "
    "SELECT from_page, arg_min(to_page, (-n, to_page)) AS next_page, max(n) / sum(n) AS probability, "
    "CAST(sum(n) AS BIGINT) AS support FROM c GROUP BY from_page",
)


def transition_conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion lift of sessions containing each frequent page pair."""
    hits = load_hits(spark, folder)
    return journeys.transition_conversion_lift(hits, sess.session_metrics(hits))


TRANSITION_CONVERSION_LIFT_SQL = with_ctes(
    PAIRS_CTE,
    ", ps AS (SELECT DISTINCT session_id, from_page, to_page FROM pairs WHERE from_page IS NOT NULL AND to_page IS NOT NULL), "
    "site AS (SELECT count_if(converted) / count(*) AS r FROM sessions) "
    "SELECT from_page, to_page, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions, "
    "count_if(converted) / count(*) AS conversion_rate, "
    "CASE WHEN (SELECT r FROM site) <> 0 THEN count_if(converted) / count(*) / (SELECT r FROM site) END AS lift "
    "FROM ps JOIN sessions USING (session_id) GROUP BY from_page, to_page HAVING count(*) >= 50",
)


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions reaching each checkout step in order."""
    return journeys.checkout_funnel(load_hits(spark, folder))


def _funnel_sql() -> str:
    # Hit order as two parts: a number (missing numbers after all others) and the page.
    key = "CASE WHEN hitNumber IS NULL THEN 9223372036854775807 ELSE hitNumber END"
    ctes = [f", f AS (SELECT session_id, pagePath_clean AS p, {key} AS k1 FROM hits)"]
    for i, page in enumerate(journeys.CHECKOUT_STEPS, start=1):
        if i == 1:
            ctes.append(
                f"s1 AS (SELECT session_id, arg_min(k1, (k1, p)) AS k1, arg_min(p, (k1, p)) AS p FROM f "
                f"WHERE p = '{page}' GROUP BY session_id)"
            )
        else:
            ctes.append(
                f"s{i} AS (SELECT f.session_id, arg_min(f.k1, (f.k1, f.p)) AS k1, arg_min(f.p, (f.k1, f.p)) AS p "
                f"FROM f JOIN s{i - 1} s USING (session_id) WHERE f.p = '{page}' "
                f"AND (f.k1 > s.k1 OR (f.k1 = s.k1 AND f.p > s.p)) GROUP BY f.session_id)"
            )
    counts = ", ".join(f"(SELECT count(*) FROM s{i}) AS c{i}" for i in range(1, len(journeys.CHECKOUT_STEPS) + 1))
    ctes.append(f"c AS (SELECT (SELECT count(DISTINCT session_id) FROM hits) AS c0, {counts})")
    rows = " UNION ALL ".join(
        f"SELECT {i} AS step, '{page}' AS page, c{i} AS sessions, CASE WHEN c{i - 1} > 0 THEN c{i} / c{i - 1} END "
        f"AS share_of_previous FROM c"
        for i, page in enumerate(journeys.CHECKOUT_STEPS, start=1)
    )
    return with_ctes(CLEAN_HITS_CTE, ", ".join(ctes) + " " + rows)


CHECKOUT_FUNNEL_SQL = _funnel_sql()


# --- pages ----------------------------------------------------------------


def entry_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common entry pages."""
    return pages.entry_pages(pages.session_entries(load_hits(spark, folder)))


ENTRY_PAGES_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT entry_page AS pagePath_clean, count(*) AS count FROM sessions WHERE entry_page IS NOT NULL "
    "GROUP BY entry_page ORDER BY count(*) DESC, entry_page LIMIT 10",
)


def page_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per cleaned page."""
    return pages.page_hits(load_hits(spark, folder))


PAGE_HITS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    "SELECT pagePath_clean, count(*) AS total_hits FROM hits WHERE pagePath_clean IS NOT NULL GROUP BY pagePath_clean",
)


def exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty pages with most exits, with exit rate."""
    return pages.exit_pages(load_hits(spark, folder))


_EXIT_PAGES = (
    ", ex AS (SELECT pagePath_clean, CAST(count_if(isExit) AS BIGINT) AS exit_count, count(*) AS total_hits, "
    "count_if(isExit) / count(*) AS exit_rate FROM hits WHERE pagePath_clean IS NOT NULL GROUP BY pagePath_clean) "
)
EXIT_PAGES_SQL = with_ctes(
    CLEAN_HITS_CTE,
    _EXIT_PAGES + "SELECT * FROM ex WHERE exit_count > 0 ORDER BY exit_count DESC, pagePath_clean LIMIT 20",
)


def exit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the share of exit hits whose session converted."""
    hits = load_hits(spark, folder)
    return pages.exit_conversion(hits, sess.session_metrics(hits))


EXIT_CONVERSION_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT pagePath_clean, avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS conversion_rate_when_exit "
    "FROM hits JOIN sessions USING (session_id) WHERE isExit AND pagePath_clean IS NOT NULL GROUP BY pagePath_clean",
)


def top_exit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Highest exit rates among the top exit pages with enough traffic."""
    return pages.top_exit_rates(pages.exit_pages(load_hits(spark, folder)))


TOP_EXIT_RATES_SQL = with_ctes(
    CLEAN_HITS_CTE,
    _EXIT_PAGES
    + ", t AS (SELECT * FROM ex WHERE exit_count > 0 ORDER BY exit_count DESC, pagePath_clean LIMIT 20) "
    "SELECT *, right(pagePath_clean, 40) AS label FROM t WHERE total_hits >= 50 "
    "ORDER BY exit_rate DESC, exit_count DESC, pagePath_clean LIMIT 15",
)


def exit_rate_ranking_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-rate ranking over all pages with enough traffic."""
    return pages.exit_rate_ranking(load_hits(spark, folder))


EXIT_RATE_RANKING_ALL_PAGES_SQL = with_ctes(
    CLEAN_HITS_CTE,
    _EXIT_PAGES
    + "SELECT row_number() OVER (ORDER BY exit_rate DESC, exit_count DESC, pagePath_clean) AS rank, * FROM ex "
    "WHERE exit_count > 0 AND total_hits >= 50 ORDER BY exit_rate DESC, exit_count DESC, pagePath_clean LIMIT 15",
)


def exit_diagnostics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's hits, exits, exit rate and exit conversion share."""
    hits = load_hits(spark, folder)
    return pages.exit_diagnostics(hits, sess.session_metrics(hits))


EXIT_DIAGNOSTICS_REPORT_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT pagePath_clean, count(*) AS total_hits, CAST(count_if(isExit) AS BIGINT) AS exit_count, "
    "count_if(isExit) / count(*) AS exit_rate, "
    "CASE WHEN count_if(isExit) > 0 THEN count_if(isExit AND converted) / count_if(isExit) END AS conversion_rate_when_exit "
    "FROM hits JOIN sessions USING (session_id) WHERE pagePath_clean IS NOT NULL GROUP BY pagePath_clean",
)


def exit_pages_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages with most exits for each device."""
    hits = load_hits(spark, folder)
    return pages.exit_pages_by_device(hits, sess.session_metrics(hits))


EXIT_PAGES_BY_DEVICE_SQL = with_ctes(
    SESSIONS_CTE,
    ", d AS (SELECT device, pagePath_clean, CAST(count_if(isExit) AS BIGINT) AS exit_count, count(*) AS total_hits "
    "FROM hits JOIN sessions USING (session_id) WHERE pagePath_clean IS NOT NULL AND device IS NOT NULL GROUP BY ALL) "
    "SELECT device, rank, pagePath_clean, exit_count, total_hits, exit_rate FROM ("
    "SELECT *, row_number() OVER (PARTITION BY device ORDER BY exit_count DESC, pagePath_clean) AS rank, "
    "exit_count / total_hits AS exit_rate FROM d WHERE exit_count > 0) WHERE rank <= 10",
)


def landing_page_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, bounce and conversion rate per entry page."""
    return pages.landing_page_performance(pages.session_entries(load_hits(spark, folder)))


LANDING_PAGE_PERFORMANCE_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT entry_page AS pagePath_clean, count(*) AS sessions, count_if(is_bounce) / count(*) AS bounce_rate, "
    "count_if(converted) / count(*) AS conversion_rate FROM sessions WHERE entry_page IS NOT NULL GROUP BY entry_page",
)


def top_entry_pages_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The five most common entry pages of each channel."""
    return pages.top_entry_pages_by_channel(pages.session_entries(load_hits(spark, folder)))


TOP_ENTRY_PAGES_BY_CHANNEL_SQL = with_ctes(
    SESSIONS_CTE,
    ", c AS (SELECT channel, entry_page, count(*) AS sessions FROM sessions WHERE channel IS NOT NULL AND entry_page IS NOT NULL GROUP BY ALL) "
    "SELECT channel, rank, entry_page AS pagePath_clean, sessions FROM (SELECT *, row_number() OVER "
    "(PARTITION BY channel ORDER BY sessions DESC, entry_page) AS rank FROM c) WHERE rank <= 5",
)


def loop_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages most often viewed more than once in the same session."""
    return pages.loop_pages(load_hits(spark, folder))


LOOP_PAGES_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", sp AS (SELECT session_id, pagePath_clean, count(*) AS n FROM hits WHERE pagePath_clean IS NOT NULL GROUP BY ALL) "
    "SELECT pagePath_clean, count(*) AS sessions, CAST(count_if(n >= 2) AS BIGINT) AS repeat_sessions, "
    "count_if(n >= 2) / count(*) AS repeat_share FROM sp GROUP BY pagePath_clean HAVING count_if(n >= 2) > 0",
)


def time_on_page(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds on each page up to the session's next hit."""
    return pages.time_on_page(load_hits(spark, folder))


TIME_ON_PAGE_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", d AS (SELECT DISTINCT * FROM hits), o AS (SELECT pagePath_clean, "
    f"lead(hit_time_seconds) OVER (PARTITION BY session_id ORDER BY {HIT_ORDER_SQL}, hit_time_seconds) - hit_time_seconds AS dwell "
    "FROM d) SELECT pagePath_clean, count(*) AS views_timed, avg(dwell) AS mean_seconds, median(dwell) AS median_seconds "
    "FROM o WHERE pagePath_clean IS NOT NULL AND dwell IS NOT NULL GROUP BY pagePath_clean",
)


def frequent_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Page sequences that at least one session in a hundred follows, and how many of those sessions convert."""
    return patterns.frequent_journeys(load_hits(spark, folder), min_support=0.01)


def next_page_by_history(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely next page after the last pages of a session, from as many pages back as that helps."""
    return patterns.next_page_by_history(load_hits(spark, folder))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For every page the five pages most often viewed in the same sessions."""
    return patterns.related_pages(load_hits(spark, folder), k=5)


RELATED_PAGES_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", v AS (SELECT DISTINCT session_id, pagePath_clean AS page FROM hits WHERE pagePath_clean IS NOT NULL), "
    "n AS (SELECT page, count(*) AS n FROM v GROUP BY page), "
    "p AS (SELECT a.page, b.page AS related_page, count(*) AS shared_sessions FROM v a JOIN v b USING (session_id) "
    "WHERE a.page <> b.page GROUP BY ALL), "
    "s AS (SELECT p.*, shared_sessions / (a.n + b.n - shared_sessions) AS similarity FROM p "
    "JOIN n a ON a.page = p.page JOIN n b ON b.page = p.related_page) "
    "SELECT page, row_number() OVER (PARTITION BY page ORDER BY similarity DESC, shared_sessions DESC, related_page) AS rank, "
    "related_page, shared_sessions, similarity FROM s QUALIFY rank <= 5",
)


# --- previews -------------------------------------------------------------


def report_previews(spark: SparkSession, folder: str) -> DataFrame:
    """The printed samples of the report as one table of (preview, row, text).

    Ten raw and cleaned URLs, five sessions, twenty rows of pair conversion
    and twenty of exit conversion, each in a defined order.
    """
    hits = load_hits(spark, folder)
    # Written once, as three of the samples read them.
    sessions = written_once(sess.session_metrics(hits), "preview-sessions")

    def lines(df: DataFrame, name: str, order: list, n: int) -> DataFrame:
        text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        return df.orderBy(*order).limit(n).select(F.lit(name).alias("preview"), text.alias("text"))

    urls = hits.select("session_id", "hitNumber", "pagePath", "pagePath_clean")
    parts = [
        lines(urls, "cleaned_urls", [F.col("session_id"), F.col("hitNumber").asc_nulls_last(), F.col("pagePath_clean").asc_nulls_first(), F.col("pagePath").asc_nulls_first()], 10),
        lines(sessions, "sessions", [F.col("session_id")], 5),
        lines(journeys.transitions_by_conversion(hits, sessions), "transitions_by_conversion", ["from_page", "to_page", "converted"], 20),
        lines(pages.exit_conversion(hits, sessions), "exit_conversion", ["conversion_rate_when_exit", "pagePath_clean"], 20),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conversion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Session attributes ranked by how strongly they go together with conversion."""
    return conversion.conversion_drivers(load_sessions(spark, folder))


CONVERSION_DRIVERS_SQL = with_ctes(
    SESSIONS_CTE,
    ", l AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, converted FROM sessions" for a in conversion.DRIVER_ATTRIBUTES
    )
    + "), v AS (SELECT attribute, value, count(*) AS n, count_if(converted) AS won FROM l WHERE value IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT attribute, count(*) AS segments, sum(n) AS total, sum(won) AS total_won FROM v GROUP BY attribute), "
    "x AS (SELECT attribute, n * total_won / total AS e1, n * (total - total_won) / total AS e0, won, n - won AS lost FROM v JOIN t USING (attribute)), "
    "q AS (SELECT attribute, sum((won - e1) ** 2 / e1 + (lost - e0) ** 2 / e0) AS chi FROM x WHERE e1 > 0 AND e0 > 0 GROUP BY attribute), "
    "r AS (SELECT attribute, segments, CAST(total AS BIGINT) AS sessions, CASE WHEN segments > 1 THEN chi END AS chi_square "
    "FROM t LEFT JOIN q USING (attribute)) "
    "SELECT row_number() OVER (ORDER BY sqrt(chi_square / sessions) DESC NULLS LAST, attribute) AS rank, attribute, segments, "
    "sessions, chi_square, sqrt(chi_square / sessions) AS strength FROM r",
)


def conversion_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why conversion since February 2017 differs from before: segments that changed in traffic share or in rate."""
    return conversion.conversion_change_drivers(load_hits(spark, folder), split="2017-02-01")


def _segment_sql() -> str:
    parts = ", ".join(
        f"CASE WHEN grouping({a}) = 0 THEN '{a}=' || coalesce(CAST({a} AS VARCHAR), '(null)') END" for a in conversion.DRIVER_ATTRIBUTES
    )
    return f"concat_ws(' & ', {parts})"


CONVERSION_CHANGE_DRIVERS_SQL = with_ctes(
    SESSIONS_CTE,
    ", p AS (SELECT *, first_start >= TIMESTAMPTZ '2017-02-01 00:00:00+00' AS later FROM sessions), "
    f"g AS (SELECT {_segment_sql()} AS segment, count_if(NOT later) AS n0, count_if(later) AS n1, "
    "count_if(NOT later AND converted) AS w0, count_if(later AND converted) AS w1 "
    f"FROM p GROUP BY CUBE ({', '.join(conversion.DRIVER_ATTRIBUTES)})), "
    "s AS (SELECT n0 AS a0, n1 AS a1, (w0 / n0 + w1 / n1) / 2 AS m FROM g WHERE segment = ''), "
    "r AS (SELECT segment, n0 / a0 AS share_before, n1 / a1 AS share_after, w0 / nullif(n0, 0) AS rate_before, "
    "w1 / nullif(n1, 0) AS rate_after, m FROM g, s WHERE segment <> '' AND a0 > 0 AND a1 > 0) "
    "SELECT segment, share_before, share_after, rate_before, rate_after, "
    "(share_after - share_before) * ((coalesce(rate_before, rate_after) + coalesce(rate_after, rate_before)) / 2 - m) AS mix_effect, "
    "(coalesce(rate_after, rate_before) - coalesce(rate_before, rate_after)) * (share_before + share_after) / 2 AS rate_effect "
    "FROM r WHERE share_before >= 0.01 OR share_after >= 0.01",
)
