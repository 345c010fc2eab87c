"""Visitor, traffic and export-summary reports over a folder of clickstream tables.

Same shape as `trailmark.plans.reports`: each function takes a Spark session
and the tables folder and returns a lazy DataFrame, with DuckDB reference SQL
beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.operators import hits as hit_ops, journeys, quality, totals, traffic, visitors
from trailmark.plans.common_sql import CLEAN_HITS_CTE, HIT_ORDER_SQL, PAIRS_CTE, SESSIONS_CTE, with_ctes
from trailmark.plans.reports import load_hits
from trailmark.sources.tables import read_visit_totals, read_web_hits

# --- visitors -------------------------------------------------------------


def visitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visitor with visits, conversions, transactions and first and last visit."""
    return visitors.visitor_summary(visitors.visitor_sessions(load_hits(spark, folder)))


VISITOR_SUMMARY_SQL = with_ctes(
    SESSIONS_CTE,
    ", vs AS (SELECT session_id, max(fullVisitorId) AS v, min(visit_start_time) AS a, max(visit_start_time) AS b "
    "FROM hits WHERE fullVisitorId IS NOT NULL GROUP BY session_id) "
    "SELECT v AS fullVisitorId, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions, "
    "sum(transactions) AS transactions, min(a) AS first_visit, max(b) AS last_visit "
    "FROM vs JOIN sessions USING (session_id) GROUP BY v",
)


def visits_to_first_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many visits visitors make up to their first converting visit."""
    return visitors.visits_to_first_conversion(visitors.visitor_sessions(load_hits(spark, folder)))


VISITS_TO_FIRST_CONVERSION_SQL = with_ctes(
    SESSIONS_CTE,
    ", vs AS (SELECT session_id, max(fullVisitorId) AS v, min(visit_start_time) AS a FROM hits "
    "WHERE fullVisitorId IS NOT NULL GROUP BY session_id), "
    "o AS (SELECT v, converted, row_number() OVER (PARTITION BY v ORDER BY a, session_id) AS n "
    "FROM vs JOIN sessions USING (session_id)), "
    "f AS (SELECT v, min(n) AS visits FROM o WHERE converted GROUP BY v) "
    "SELECT visits, count(*) AS visitors FROM f GROUP BY visits",
)


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors active in each week after their first week, by cohort week."""
    return visitors.weekly_retention_cohorts(load_hits(spark, folder))


WEEKLY_RETENTION_COHORTS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", w AS (SELECT DISTINCT fullVisitorId, CAST(date_trunc('week', visit_start_time AT TIME ZONE 'UTC') AS DATE) AS week "
    "FROM hits WHERE fullVisitorId IS NOT NULL), "
    "c AS (SELECT *, min(week) OVER (PARTITION BY fullVisitorId) AS cohort_week FROM w), "
    "o AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS BIGINT) AS week_offset FROM c) "
    "SELECT cohort_week, week_offset, count(*) AS active_visitors, "
    "max(count(*) FILTER (WHERE week_offset = 0)) OVER (PARTITION BY cohort_week) AS cohort_size "
    "FROM o GROUP BY cohort_week, week_offset",
)


def inactivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per visitor re-derived from a thirty-minute inactivity gap."""
    distinct = hit_ops.clean_hits(hit_ops.dedup_hits(read_web_hits(spark, folder)))
    return visitors.inactivity_sessions(distinct)


INACTIVITY_SESSIONS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM web_hits WHERE fullVisitorId IS NOT NULL "
    "AND fullVisitorId NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')), "
    "t AS (SELECT fullVisitorId, visitId, visitStartTime * 1000000 + hit_time_ms * 1000 AS t FROM d), "
    "g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY fullVisitorId ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS s FROM t), "
    "n AS (SELECT *, sum(s) OVER (PARTITION BY fullVisitorId ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS visit_no FROM g) "
    "SELECT fullVisitorId, CAST(visit_no AS BIGINT) AS visit_no, make_timestamp(min(t)) AS start_time, "
    "make_timestamp(max(t)) AS end_time, count(*) AS hits, count(DISTINCT visitId) AS source_visits "
    "FROM n GROUP BY fullVisitorId, visit_no"
)


def visitor_activity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred visitors with most hits."""
    return visitors.visitor_activity_ranking(visitors.visitor_sessions(load_hits(spark, folder)))


VISITOR_ACTIVITY_RANKING_SQL = with_ctes(
    SESSIONS_CTE,
    ", v AS (SELECT h.fullVisitorId, count(*) AS hits, count(DISTINCT h.session_id) AS sessions, "
    "CAST(count(DISTINCT CASE WHEN s.converted THEN h.session_id END) AS BIGINT) AS converted_sessions "
    "FROM hits h JOIN sessions s USING (session_id) WHERE h.fullVisitorId IS NOT NULL GROUP BY h.fullVisitorId) "
    "SELECT row_number() OVER (ORDER BY hits DESC, fullVisitorId) AS rank, fullVisitorId, hits, sessions, "
    "converted_sessions, hits / sessions AS hits_per_session FROM v ORDER BY hits DESC, fullVisitorId LIMIT 100",
)


def channel_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions credited to the first and the last channel of each converting visitor's journey."""
    return visitors.channel_touch_attribution(visitors.visitor_sessions(load_hits(spark, folder)))


CHANNEL_TOUCH_ATTRIBUTION_SQL = with_ctes(
    SESSIONS_CTE,
    ", vs AS (SELECT session_id, max(fullVisitorId) AS v, min(visit_start_time) AS a FROM hits "
    "WHERE fullVisitorId IS NOT NULL GROUP BY session_id), "
    "j AS (SELECT v, a, session_id, channel, converted FROM vs JOIN sessions USING (session_id) "
    "WHERE channel IS NOT NULL), "
    "o AS (SELECT v, channel, converted, row_number() OVER (PARTITION BY v ORDER BY a, session_id) AS n FROM j), "
    "fc AS (SELECT v, min(n) AS n FROM o WHERE converted GROUP BY v), "
    "ft AS (SELECT o.channel, count(*) AS c FROM o JOIN fc USING (v) WHERE o.n = 1 GROUP BY o.channel), "
    "lt AS (SELECT o.channel, count(*) AS c FROM o JOIN fc USING (v, n) GROUP BY o.channel), "
    "ch AS (SELECT DISTINCT channel FROM j), "
    "tot AS (SELECT count(*) AS t FROM fc) "
    "SELECT ch.channel, coalesce(ft.c, 0) AS first_touch_conversions, coalesce(lt.c, 0) AS last_touch_conversions, "
    "coalesce(ft.c, 0) / nullif(tot.t, 0) AS first_touch_share, coalesce(lt.c, 0) / nullif(tot.t, 0) AS last_touch_share "
    "FROM ch, tot LEFT JOIN ft ON ft.channel = ch.channel LEFT JOIN lt ON lt.channel = ch.channel",
)


def path_exit_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per page pair, the sessions containing it and the share of them that end with it."""
    return journeys.path_exit_attribution(load_hits(spark, folder))


PATH_EXIT_ATTRIBUTION_SQL = with_ctes(
    PAIRS_CTE,
    ", marked AS (SELECT *, step = max(step) OVER (PARTITION BY session_id) AS is_last FROM pairs) "
    "SELECT from_page, to_page, count(DISTINCT session_id) AS sessions_with_pair, "
    "count(DISTINCT session_id) FILTER (WHERE is_last) AS sessions_ending, "
    "count(DISTINCT session_id) FILTER (WHERE is_last) / count(DISTINCT session_id) AS exit_share "
    "FROM marked WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY from_page, to_page",
)


# --- traffic --------------------------------------------------------------


def daily_site_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions, visitors, rates and transactions."""
    return traffic.daily_site_kpis(load_hits(spark, folder))


DAILY_SITE_KPIS_SQL = with_ctes(
    SESSIONS_CTE,
    "SELECT CAST(first_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions, "
    "count(DISTINCT fullVisitorId) AS visitors, count_if(is_bounce) / count(*) AS bounce_rate, "
    "count_if(converted) / count(*) AS conversion_rate, count_if(has_loop) / count(*) AS loop_rate, "
    "sum(transactions) AS transactions FROM sessions GROUP BY 1",
)


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and distinct sessions by weekday and hour."""
    return traffic.hourly_traffic_profile(load_hits(spark, folder))


_EVENT_TIME_SQL = "make_timestamp(epoch_us(visit_start_time) + hit_time_ms * 1000)"
HOURLY_TRAFFIC_PROFILE_SQL = with_ctes(
    CLEAN_HITS_CTE,
    f", t AS (SELECT session_id, {_EVENT_TIME_SQL} AS ts FROM hits) "
    "SELECT CAST(isodow(ts) AS BIGINT) AS weekday, CAST(hour(ts) AS BIGINT) AS hour, count(*) AS hits, "
    "count(DISTINCT session_id) AS sessions FROM t GROUP BY ALL",
)


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per arrival day and lateness band."""
    return traffic.late_arrival_audit(load_hits(spark, folder))


LATE_ARRIVAL_AUDIT_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", t AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day, "
    "(epoch_us(received_at) - epoch_us(visit_start_time) - hit_time_ms * 1000) / 1000000.0 AS s FROM hits) "
    "SELECT received_day, CASE WHEN s < 60 THEN '<1m' WHEN s < 3600 THEN '1m-1h' WHEN s < 86400 THEN '1h-1d' "
    "WHEN s < 604800 THEN '1d-7d' ELSE '>=7d' END AS band, count(*) AS hits FROM t GROUP BY ALL",
)


def pageview_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session page counts, bounces, loops and depth from page-view hits only."""
    return traffic.pageview_sessions(load_hits(spark, folder))


PAGEVIEW_SESSIONS_SQL = with_ctes(
    SESSIONS_CTE,
    ", p AS (SELECT session_id, count(pagePath_clean) AS pages_viewed, count(DISTINCT pagePath_clean) AS unique_pages "
    "FROM hits WHERE hit_type = 'PAGE' GROUP BY session_id) "
    "SELECT p.session_id, p.pages_viewed, p.unique_pages, p.pages_viewed = 1 AS is_bounce, "
    "p.pages_viewed > p.unique_pages AS has_loop, "
    "CASE WHEN p.pages_viewed = 1 THEN 'Bounce (1)' WHEN p.pages_viewed BETWEEN 2 AND 3 THEN 'Shallow (2–3)' "
    "WHEN p.pages_viewed BETWEEN 4 AND 7 THEN 'Medium (4–7)' WHEN p.pages_viewed >= 8 THEN 'Deep (8+)' END AS depth_group, "
    "s.converted FROM p JOIN sessions s USING (session_id)",
)


def rolling_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors active in the last 1, 7 and 28 days, for every day."""
    return visitors.rolling_active_visitors(load_hits(spark, folder), windows=(1, 7, 28))


ROLLING_ACTIVE_VISITORS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", d AS (SELECT DISTINCT fullVisitorId AS v, CAST(visit_start_time AT TIME ZONE 'UTC' AS DATE) AS a "
    "FROM hits WHERE fullVisitorId IS NOT NULL), "
    "c AS (SELECT CAST(unnest(generate_series(min(a), max(a), INTERVAL 1 DAY)) AS DATE) AS day FROM d) "
    "SELECT day, count(DISTINCT v) FILTER (WHERE a = day) AS active_1, count(DISTINCT v) FILTER (WHERE a > day - 7) AS active_7, "
    "count(DISTINCT v) AS active_28 FROM c LEFT JOIN d ON a <= day AND a > day - 28 GROUP BY day",
)


def time_to_first_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How long visitors take from their first visit to their first conversion, by channel."""
    return visitors.time_to_first_conversion(load_hits(spark, folder))


TIME_TO_FIRST_CONVERSION_SQL = with_ctes(
    SESSIONS_CTE,
    ", o AS (SELECT session_id, fullVisitorId AS v, first_start AS a, channel, converted FROM sessions WHERE fullVisitorId IS NOT NULL), "
    "f AS (SELECT v, min(a) AS since, first(coalesce(channel, '(none)') ORDER BY a, session_id) AS channel, "
    "min(a) FILTER (WHERE converted) AS won FROM o GROUP BY v), "
    "t AS (SELECT channel, won IS NOT NULL AS won, CAST(floor((epoch(coalesce(won, (SELECT max(visit_start_time) FROM hits))) "
    "- epoch(since)) / 86400) AS BIGINT) AS day FROM f WHERE channel <> '(none)'), "
    "r AS (SELECT c.channel, c.day, count(*) AS at_risk, count(*) FILTER (WHERE t.won AND t.day = c.day) AS converted "
    "FROM (SELECT DISTINCT channel, day FROM t WHERE won) c JOIN t ON t.channel = c.channel AND t.day >= c.day GROUP BY ALL) "
    "SELECT channel, day, at_risk, converted, "
    "product(1 - converted / at_risk) OVER (PARTITION BY channel ORDER BY day) AS unconverted_share FROM r",
)


# --- exported summaries ---------------------------------------------------


def hits_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered hits per session against the current exported summary."""
    current = totals.latest_exports(read_visit_totals(spark, folder))
    return totals.hits_totals_reconciliation(read_web_hits(spark, folder), current)


HITS_TOTALS_RECONCILIATION_SQL = (
    "WITH d AS (SELECT fullVisitorId, visitId, count(*) AS delivered_hits FROM (SELECT DISTINCT * FROM web_hits "
    "WHERE fullVisitorId IS NOT NULL) GROUP BY ALL), "
    "c AS (SELECT fullVisitorId, visitId, hits AS reported_hits FROM (SELECT *, row_number() OVER "
    "(PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) AS rn FROM visit_totals) WHERE rn = 1) "
    "SELECT coalesce(d.fullVisitorId, c.fullVisitorId) AS fullVisitorId, coalesce(d.visitId, c.visitId) AS visitId, "
    "delivered_hits, reported_hits, CASE WHEN reported_hits IS NULL THEN 'missing_summary' "
    "WHEN delivered_hits IS NULL THEN 'missing_hits' WHEN delivered_hits = reported_hits THEN 'match' "
    "ELSE 'mismatch' END AS status FROM d FULL OUTER JOIN c ON d.fullVisitorId = c.fullVisitorId AND d.visitId = c.visitId"
)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Current sessions, transactions and revenue per channel from exported summaries."""
    return totals.revenue_by_channel(totals.latest_exports(read_visit_totals(spark, folder)))


REVENUE_BY_CHANNEL_SQL = (
    "WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId "
    "ORDER BY exported_at DESC) AS rn FROM visit_totals) WHERE rn = 1) "
    "SELECT channel_group, count(*) AS sessions, count(*) FILTER (WHERE transactions > 0) AS converting_sessions, "
    "CAST(sum(coalesce(transactions, 0)) AS BIGINT) AS transactions, sum(coalesce(revenue_usd, 0.0)) AS revenue_usd, "
    "sum(coalesce(revenue_usd, 0.0)) / count(*) AS revenue_per_session FROM c GROUP BY channel_group"
)


def page_value(spark: SparkSession, folder: str) -> DataFrame:
    """What each page is worth: current revenue of the sessions that viewed it."""
    current = totals.latest_exports(read_visit_totals(spark, folder))
    return totals.page_value(load_hits(spark, folder), current)


PAGE_VALUE_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId "
    "ORDER BY exported_at DESC) AS rn FROM visit_totals) WHERE rn = 1), "
    "v AS (SELECT DISTINCT fullVisitorId, visitId, pagePath_clean FROM hits WHERE pagePath_clean IS NOT NULL), "
    "j AS (SELECT pagePath_clean, CASE WHEN revenue_usd IS NULL OR isnan(revenue_usd) THEN 0.0 ELSE revenue_usd END AS r "
    "FROM v JOIN c USING (fullVisitorId, visitId)) "
    "SELECT pagePath_clean, count(*) AS sessions, sum(r) AS revenue_usd, sum(r) / count(*) AS page_value FROM j GROUP BY 1",
)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Which tagged campaigns bring sessions that convert and earn."""
    current = totals.latest_exports(read_visit_totals(spark, folder))
    return totals.campaign_performance(read_web_hits(spark, folder), current)


CAMPAIGN_PERFORMANCE_SQL = (
    "WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId "
    "ORDER BY exported_at DESC) AS rn FROM visit_totals) WHERE rn = 1), "
    "q AS (SELECT fullVisitorId, visitId, hitNumber, "
    "regexp_extract('&' || regexp_extract(pagePath, '^[^?]*\\?([^#]*)', 1), '&utm_campaign=([^&]+)', 1) AS v FROM web_hits), "
    "t AS (SELECT *, url_decode(replace(v, '+', ' ')) AS campaign FROM q WHERE v <> '' AND fullVisitorId IS NOT NULL), "
    "s AS (SELECT fullVisitorId, visitId, first(campaign ORDER BY hitNumber NULLS LAST, campaign) AS campaign FROM t GROUP BY ALL), "
    "j AS (SELECT campaign, transactions, CASE WHEN revenue_usd IS NULL OR isnan(revenue_usd) THEN 0.0 ELSE revenue_usd END AS r "
    "FROM s JOIN c USING (fullVisitorId, visitId)) "
    "SELECT campaign, count(*) AS sessions, count(*) FILTER (WHERE transactions > 0) AS converting_sessions, "
    "sum(r) AS revenue_usd, sum(r) / count(*) AS revenue_per_session FROM j GROUP BY campaign"
)


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per channel as the exports showed it 2, 7 and 30 days after each visit."""
    return totals.revenue_as_known(read_visit_totals(spark, folder), ages=(2, 7, 30))


REVENUE_AS_KNOWN_SQL = (
    "WITH e AS (SELECT fullVisitorId AS v, visitId AS i, exported_at AS seen, visitStartTime AS start, channel_group, "
    "coalesce(transactions, 0) AS t, CASE WHEN revenue_usd IS NULL OR isnan(revenue_usd) THEN 0.0 ELSE revenue_usd END AS r "
    "FROM (SELECT DISTINCT * FROM visit_totals)), "
    "c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY v, i ORDER BY seen DESC) = 1), "
    "a AS (SELECT c.*, CAST(unnest([2, 7, 30]) AS BIGINT) AS age_days FROM c), "
    "k AS (SELECT a.v, a.i, a.age_days, e.t, e.r FROM a JOIN e ON a.v = e.v AND a.i = e.i AND epoch_us(e.seen) <= (a.start + a.age_days * 86400) * 1000000 "
    "QUALIFY row_number() OVER (PARTITION BY a.v, a.i, a.age_days ORDER BY e.seen DESC) = 1) "
    "SELECT channel_group, age_days, count(*) AS sessions, count(k.t) AS known_sessions, CAST(coalesce(sum(k.t), 0) AS BIGINT) AS transactions, "
    "coalesce(sum(k.r), 0.0) AS revenue_usd, sum(a.r) AS final_revenue_usd, "
    "coalesce(sum(k.r), 0.0) / nullif(sum(a.r), 0.0) AS known_share FROM a LEFT JOIN k USING (v, i, age_days) GROUP BY ALL"
)


# --- data quality ------------------------------------------------------------


def hit_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose hit numbers skip values, repeat or are missing."""
    return quality.hit_sequence_gaps(load_hits(spark, folder))


HIT_SEQUENCE_GAPS_SQL = with_ctes(
    CLEAN_HITS_CTE,
    ", pn AS (SELECT session_id, hitNumber, count(*) AS n FROM hits GROUP BY ALL), "
    "s AS (SELECT session_id, CAST(sum(n) AS BIGINT) AS hits, count(hitNumber) AS distinct_numbers, "
    "min(hitNumber) AS min_number, max(hitNumber) AS max_number, "
    "CAST(coalesce(max(hitNumber) - least(min(hitNumber), 1) + 1 - count(hitNumber), 0) AS BIGINT) AS missing_numbers, "
    "CAST(sum(CASE WHEN hitNumber IS NOT NULL THEN n - 1 ELSE 0 END) AS BIGINT) AS repeated_hits, "
    "CAST(sum(CASE WHEN hitNumber IS NULL THEN n ELSE 0 END) AS BIGINT) AS unnumbered_hits FROM pn GROUP BY session_id) "
    "SELECT * FROM s WHERE missing_numbers > 0 OR repeated_hits > 0 OR unnumbered_hits > 0",
)


def exit_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by number of exit flags and whether their last hit carries one."""
    return quality.exit_flag_audit(load_hits(spark, folder))


EXIT_FLAG_AUDIT_SQL = with_ctes(
    CLEAN_HITS_CTE,
    f", s AS (SELECT session_id, count_if(isExit) AS exits, "
    f"last(isExit ORDER BY {HIT_ORDER_SQL}, isExit) AS last_flagged FROM hits GROUP BY session_id) "
    "SELECT CASE WHEN exits >= 2 THEN '2+' ELSE CAST(exits AS VARCHAR) END AS exit_flags, count(*) AS sessions, "
    "count(*) FILTER (WHERE last_flagged) AS last_hit_flagged FROM s GROUP BY 1",
)
