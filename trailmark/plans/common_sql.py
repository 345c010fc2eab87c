"""Reference SQL fragments (DuckDB dialect) that restate the cleaning and session rules.

Each report module appends its own final query to these common table
expressions; tests run the result in DuckDB over the same Parquet tables and
compare it with the Spark job.
"""

from __future__ import annotations

from trailmark.schema import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _flag(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN false "
        f"WHEN TRY_CAST({c} AS DOUBLE) IS NOT NULL THEN TRY_CAST({c} AS DOUBLE) <> 0 "
        f"WHEN lower({c}) = 'true' THEN true WHEN lower({c}) = 'false' THEN false "
        f"WHEN {c} = 'no' THEN false ELSE true END"
    )


_STRING_COLUMNS = (
    "fullVisitorId", "device_category", "channel_group", "traffic_source", "traffic_medium",
    "transactions", "hit_type", "pagePath", "pageTitle", "isExit", "isEntrance", "is_new_visitor",
)

# Hits after token blanking, with session key, start time and seconds (the
# state the null-rate profile reads).
KEYED_HITS_CTE = f"""
blanked AS (
  SELECT visitId, visitNumber, visitStartTime, pageviews, bounces, revenue_usd, hitNumber,
         hit_time_ms, received_at,
         {", ".join(_blank(c) for c in _STRING_COLUMNS)}
  FROM web_hits
),
keyed AS (
  SELECT *,
         coalesce(fullVisitorId, 'nan') || '_' || coalesce(CAST(visitId AS VARCHAR), 'nan') AS session_id,
         to_timestamp(visitStartTime) AS visit_start_time,
         hit_time_ms / 1000.0 AS hit_time_seconds
  FROM blanked
)"""

# Cleaned hits as the library defines them.
CLEAN_HITS_CTE = KEYED_HITS_CTE + f""",
hits AS (
  SELECT session_id, fullVisitorId, visitId, visitNumber, visit_start_time, device_category,
         channel_group, traffic_source, traffic_medium, pageviews, bounces,
         coalesce(CASE WHEN isnan(TRY_CAST(transactions AS DOUBLE)) THEN NULL
                       ELSE TRY_CAST(transactions AS DOUBLE) END, 0.0) AS transactions,
         revenue_usd, hitNumber, hit_time_ms, hit_time_seconds, hit_type, pagePath,
         CASE WHEN pagePath IS NULL THEN NULL
              WHEN lower(rtrim(split_part(pagePath, '?', 1), '/')) = '' THEN '/'
              ELSE lower(rtrim(split_part(pagePath, '?', 1), '/')) END AS pagePath_clean,
         pageTitle, {_flag("isExit")} AS isExit, isEntrance,
         {_flag("is_new_visitor")} AS is_new_visitor, received_at
  FROM keyed
)"""

# Sort keys of hit order: hit number ascending with nulls last, then page
# ascending with nulls first.
HIT_ORDER_SQL = "hitNumber ASC NULLS LAST, pagePath_clean ASC NULLS FIRST"

# One row per session: measures, flags and depth group.
SESSIONS_CTE = CLEAN_HITS_CTE + f""",
measures AS (
  SELECT session_id,
         count(pagePath_clean) AS pages_viewed,
         count(DISTINCT pagePath_clean) AS unique_pages,
         CAST(count_if(isExit) AS BIGINT) AS exit_count,
         max(transactions) AS transactions,
         max(hit_time_seconds) AS session_duration,
         first(device_category ORDER BY {HIT_ORDER_SQL}, device_category) FILTER (WHERE device_category IS NOT NULL) AS device,
         first(channel_group ORDER BY {HIT_ORDER_SQL}, channel_group) FILTER (WHERE channel_group IS NOT NULL) AS channel,
         first(is_new_visitor ORDER BY {HIT_ORDER_SQL}, is_new_visitor) AS new_user,
         first(pagePath_clean ORDER BY {HIT_ORDER_SQL}) FILTER (WHERE pagePath_clean IS NOT NULL) AS entry_page,
         count(*) AS path_length,
         min(visit_start_time) AS first_start,
         min(fullVisitorId) AS fullVisitorId
  FROM hits GROUP BY session_id
),
sessions AS (
  SELECT *,
         pages_viewed = 1 AS is_bounce,
         transactions > 0 AS converted,
         pages_viewed > unique_pages AS has_loop,
         CASE WHEN pages_viewed = 1 THEN 'Bounce (1)'
              WHEN pages_viewed BETWEEN 2 AND 3 THEN 'Shallow (2–3)'
              WHEN pages_viewed BETWEEN 4 AND 7 THEN 'Medium (4–7)'
              WHEN pages_viewed >= 8 THEN 'Deep (8+)' END AS depth_group
  FROM measures
)"""

# Consecutive page pairs of each session in hit order.
PAIRS_CTE = SESSIONS_CTE + f""",
ordered AS (
  SELECT session_id, pagePath_clean,
         row_number() OVER (PARTITION BY session_id ORDER BY {HIT_ORDER_SQL}) AS pos,
         lead(pagePath_clean) OVER (PARTITION BY session_id ORDER BY {HIT_ORDER_SQL}) AS next_page,
         lead(1) OVER (PARTITION BY session_id ORDER BY {HIT_ORDER_SQL}) AS has_next
  FROM hits
),
pairs AS (
  SELECT session_id, pos AS step, pagePath_clean AS from_page, next_page AS to_page
  FROM ordered WHERE has_next IS NOT NULL
)"""


def with_ctes(ctes: str, query: str) -> str:
    """A full statement: `WITH <ctes> <query>`."""
    return f"WITH {ctes.strip()}\n{query.strip()}\n"
