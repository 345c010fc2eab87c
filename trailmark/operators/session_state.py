"""Mergeable per-session state, for building session metrics batch by batch.

Every session measure is kept in a form that merges associatively: counts
add, maxima take the maximum, the distinct pages form a set union, and the
first device, channel and visitor flag are kept with their position in hit
order so that the minimum wins. Merging any split of the hits, in any
order, gives exactly the state of all of them at once, and `finalize`
turns a state into the session metrics row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.ordering import hit_order_key
from trailmark.operators.sessions import session_flags
from trailmark.schema import SESSION_METRIC_COLUMNS

STATE_COLUMNS = (
    "session_id", "pages_viewed", "page_set", "exit_count", "transactions",
    "session_duration", "device_first", "channel_first", "new_first",
)


def partial_state(hits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The state of each session over the given cleaned hits only, optionally per extra keys."""
    order = hit_order_key()
    dev, chan = F.col("device_category"), F.col("channel_group")
    return hits.groupBy(*by, "session_id").agg(
        F.count("pagePath_clean").alias("pages_viewed"),
        F.collect_set("pagePath_clean").alias("page_set"),
        F.count_if("isExit").alias("exit_count"),
        F.max("transactions").alias("transactions"),
        F.max("hit_time_seconds").alias("session_duration"),
        F.min(F.when(dev.isNotNull(), F.struct(order.alias("k"), dev.alias("v")))).alias("device_first"),
        F.min(F.when(chan.isNotNull(), F.struct(order.alias("k"), chan.alias("v")))).alias("channel_first"),
        F.min(F.struct(order.alias("k"), F.col("is_new_visitor").alias("v"))).alias("new_first"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine any number of state rows per session into one."""
    return states.groupBy("session_id").agg(
        F.sum("pages_viewed").alias("pages_viewed"),
        F.array_distinct(F.flatten(F.collect_list("page_set"))).alias("page_set"),
        F.sum("exit_count").alias("exit_count"),
        F.max("transactions").alias("transactions"),
        F.max("session_duration").alias("session_duration"),
        F.min("device_first").alias("device_first"),
        F.min("channel_first").alias("channel_first"),
        F.min("new_first").alias("new_first"),
    )


def finalize(states: DataFrame) -> DataFrame:
    """Session metrics rows from session states."""
    measures = states.select(
        "session_id",
        F.col("pages_viewed").cast("long").alias("pages_viewed"),
        F.size("page_set").cast("long").alias("unique_pages"),
        F.col("exit_count").cast("long").alias("exit_count"),
        "transactions",
        "session_duration",
        F.col("device_first.v").alias("device"),
        F.col("channel_first.v").alias("channel"),
        F.col("new_first.v").alias("new_user"),
    )
    return session_flags(measures).select(*SESSION_METRIC_COLUMNS)
