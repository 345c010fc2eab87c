"""Hit-level operators: missing tokens, cleaning, de-duplication, display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.functions.cleaning import (
    clean_page_path,
    coerce_transactions,
    hit_time_seconds,
    normalize_flag,
    null_na_tokens,
    session_key,
    visit_start_time,
)
from trailmark.functions.ordering import hit_order_columns
from trailmark.operators.sequence import with_position
from trailmark.schema import CLEAN_HIT_COLUMN_NAMES


def blank_na_tokens(df: DataFrame) -> DataFrame:
    """Every string column: a value equal to a missing-value token becomes null."""
    cols = [
        null_na_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def keyed_hits(df: DataFrame) -> DataFrame:
    """Hits after token blanking with the session key, start time and seconds added.

    This is the state the data-quality profile looks at: flags and
    transactions are still raw text.
    """
    df = blank_na_tokens(df)
    return df.withColumns(
        {
            "session_id": session_key("fullVisitorId", "visitId"),
            "visit_start_time": visit_start_time("visitStartTime"),
            "hit_time_seconds": hit_time_seconds("hit_time_ms"),
        }
    )


def clean_hits(df: DataFrame) -> DataFrame:
    """Delivered hits to cleaned hits, one row per input row.

    Adds `session_id`, `visit_start_time`, `hit_time_seconds` and
    `pagePath_clean`; turns `isExit` and `is_new_visitor` into booleans and
    `transactions` into a double. Other columns pass through unchanged.
    `received_at` is kept when the input has it.
    """
    k = keyed_hits(df)
    k = k.withColumns(
        {
            "isExit": normalize_flag("isExit"),
            "is_new_visitor": normalize_flag("is_new_visitor"),
            "transactions": coerce_transactions("transactions"),
            "pagePath_clean": clean_page_path("pagePath"),
        }
    )
    names = [c for c in CLEAN_HIT_COLUMN_NAMES if c in k.columns]
    return k.select(*names)


def dedup_hits(df: DataFrame) -> DataFrame:
    """Exact copies collapse to one row; null equals null and NaN equals NaN.

    A hash aggregate with map-side combine, so a group of copies holding a
    large share of the rows is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def display_order(extra: list[str] | None = None) -> list[Column]:
    """Display order of cleaned hits: session id as binary text, then hit order."""
    cols = [F.col("session_id").asc()] + hit_order_columns()
    cols.append(F.col("received_at").asc_nulls_first())
    for c in extra or []:
        cols.append(F.col(c).asc_nulls_first())
    return cols


ORDERED_HIT_COLUMNS = (
    "session_id", "hitNumber", "pagePath_clean", "received_at", "isExit",
    "transactions", "device_category", "channel_group",
)


def ordered_hits(hits: DataFrame) -> DataFrame:
    """Cleaned hits in display order with a 1-based `position`.

    The order is total over the output columns, so rows that still tie are
    identical and their positions interchangeable. The position is assigned
    by a distributed sort, never by a single-task window.
    """
    if "received_at" not in hits.columns:
        hits = hits.withColumn("received_at", F.lit(None).cast("timestamp"))
    h = hits.select(*ORDERED_HIT_COLUMNS)
    rest = [c for c in ORDERED_HIT_COLUMNS if c not in ("session_id", "hitNumber", "pagePath_clean", "received_at")]
    ordered = with_position(h, display_order(rest))
    return ordered.select("position", *ORDERED_HIT_COLUMNS)


def session_trace(hits: DataFrame, session_id: str | None = None) -> DataFrame:
    """The hits of one session in hit order, with a 1-based `position`.

    By default the session with the smallest id in binary text order, found by
    a scalar subquery. Empty when the session does not exist.
    """
    if session_id is None:
        target = hits.select(F.min("session_id")).scalar()
    else:
        target = F.lit(session_id)
    one = hits.where(F.col("session_id") == target).select("hitNumber", "pagePath_clean")
    traced = with_position(one, hit_order_columns())
    return traced.select("position", "hitNumber", "pagePath_clean")


def url_preview(hits: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` raw and cleaned page paths in display order."""
    return hits.orderBy(*display_order()).select("session_id", "hitNumber", "pagePath", "pagePath_clean").limit(n)
