"""Column names, types and constants of the hit-level clickstream data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Missing-value tokens of a pandas CSV reader (its defaults): a string field equal
# to one of these is treated as missing everywhere in the library.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The twenty documented hit columns with their typed form after reading.
HIT_COLUMNS = (
    ("fullVisitorId", T.StringType()),
    ("visitId", T.LongType()),
    ("visitNumber", T.LongType()),
    ("visitStartTime", T.LongType()),
    ("device_category", T.StringType()),
    ("channel_group", T.StringType()),
    ("traffic_source", T.StringType()),
    ("traffic_medium", T.StringType()),
    ("pageviews", T.LongType()),
    ("bounces", T.LongType()),
    ("transactions", T.StringType()),
    ("revenue_usd", T.DoubleType()),
    ("hitNumber", T.LongType()),
    ("hit_time_ms", T.LongType()),
    ("hit_type", T.StringType()),
    ("pagePath", T.StringType()),
    ("pageTitle", T.StringType()),
    ("isExit", T.StringType()),
    ("isEntrance", T.StringType()),
    ("is_new_visitor", T.StringType()),
)
HIT_COLUMN_NAMES = tuple(name for name, _ in HIT_COLUMNS)
HIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HIT_COLUMNS])

# Delivered hits carry the collector's arrival time as a 21st column.
DELIVERED_HIT_COLUMN_NAMES = HIT_COLUMN_NAMES + ("received_at",)

# Columns of the cleaned hit table, in output order.
CLEAN_HIT_COLUMN_NAMES = (
    "session_id", "fullVisitorId", "visitId", "visitNumber", "visit_start_time",
    "device_category", "channel_group", "traffic_source", "traffic_medium",
    "pageviews", "bounces", "transactions", "revenue_usd", "hitNumber",
    "hit_time_ms", "hit_time_seconds", "hit_type", "pagePath", "pagePath_clean",
    "pageTitle", "isExit", "isEntrance", "is_new_visitor", "received_at",
)

# Columns of the session metrics table, in output order.
SESSION_METRIC_COLUMNS = (
    "session_id", "pages_viewed", "unique_pages", "exit_count", "transactions",
    "session_duration", "device", "channel", "new_user", "is_bounce",
    "converted", "has_loop", "depth_group",
)

# Engagement depth bins over pages viewed: (order, label, lowest, highest).
# Labels use U+2013 dashes; zero pages falls in no bin.
DEPTH_GROUPS = (
    (1, "Bounce (1)", 1, 1),
    (2, "Shallow (2–3)", 2, 3),
    (3, "Medium (4–7)", 4, 7),
    (4, "Deep (8+)", 8, None),
)

# Placeholder written for a missing part of a session id.
MISSING_ID_TEXT = "nan"

# Separator used when a path is shown as one line of text, and the text
# shown for a missing page in it.
PATH_ARROW = " → "
NULL_PAGE_TEXT = "(null)"

# Tables of a clickstream folder.
WEB_HITS = "web_hits"
VISIT_TOTALS = "visit_totals"
HIT_CSV_LINES = "hit_csv_lines"
