"""Traffic over time: daily KPIs, weekly-hourly profile, arrival lateness, page-view sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.cleaning import event_time, utc_date, utc_hour, utc_weekday
from trailmark.operators.sessions import depth_group


def daily_site_kpis(hits: DataFrame) -> DataFrame:
    """Sessions, visitors, bounce, conversion and loop rates and transactions per UTC day.

    A session is dated by the day of its smallest start time.
    """
    per_session = hits.groupBy("session_id").agg(
        F.min("visit_start_time").alias("start"),
        F.max("fullVisitorId").alias("fullVisitorId"),
        F.count("pagePath_clean").alias("pages_viewed"),
        F.count_distinct("pagePath_clean").alias("unique_pages"),
        F.max("transactions").alias("transactions"),
    )
    per_session = per_session.select(
        utc_date("start").alias("day"),
        "fullVisitorId",
        (F.col("pages_viewed") == 1).alias("is_bounce"),
        (F.col("transactions") > 0).alias("converted"),
        (F.col("pages_viewed") > F.col("unique_pages")).alias("has_loop"),
        "transactions",
    )
    n = F.count(F.lit(1))
    return per_session.groupBy("day").agg(
        n.alias("sessions"),
        F.count_distinct("fullVisitorId").alias("visitors"),
        (F.count_if("is_bounce") / n).cast("double").alias("bounce_rate"),
        (F.count_if("converted") / n).cast("double").alias("conversion_rate"),
        (F.count_if("has_loop") / n).cast("double").alias("loop_rate"),
        F.sum("transactions").alias("transactions"),
    )


def hourly_traffic_profile(hits: DataFrame) -> DataFrame:
    """Hits and distinct sessions per UTC weekday (1 Monday) and hour of the hit's own time."""
    t = event_time("visit_start_time", "hit_time_ms")
    slots = hits.select(utc_weekday(t).alias("weekday"), utc_hour(t).alias("hour"), "session_id")
    return slots.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("session_id").alias("sessions")
    )


# Lateness bands, each closed below and open above: (label, upper bound in seconds).
LATENESS_BANDS = (
    ("<1m", 60),
    ("1m-1h", 3600),
    ("1h-1d", 86400),
    ("1d-7d", 7 * 86400),
    (">=7d", None),
)


def late_arrival_audit(hits: DataFrame) -> DataFrame:
    """Hits per UTC day of arrival and lateness band (arrival minus the hit's own time)."""
    lateness = (
        F.unix_micros("received_at") - F.unix_micros(event_time("visit_start_time", "hit_time_ms"))
    ) / F.lit(1_000_000.0)
    band = None
    for label, upper in LATENESS_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            cond = lateness < upper
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    rows = hits.select(utc_date("received_at").alias("received_day"), band.alias("band"))
    return rows.groupBy("received_day", "band").agg(F.count(F.lit(1)).alias("hits"))


def pageview_sessions(hits: DataFrame) -> DataFrame:
    """Session page counts, bounce, loop and depth from PAGE hits only.

    Outcome still comes from all of the session's hits; both are conditional
    aggregates of one `groupBy`, so no join is needed.
    """
    page = F.when(F.col("hit_type") == "PAGE", F.col("pagePath_clean"))
    agg = hits.groupBy("session_id").agg(
        F.count_if(F.col("hit_type") == "PAGE").alias("page_hits"),
        F.count(page).alias("pages_viewed"),
        F.count_distinct(page).alias("unique_pages"),
        F.max("transactions").alias("transactions"),
    )
    agg = agg.where(F.col("page_hits") > 0)
    return agg.select(
        "session_id",
        "pages_viewed",
        "unique_pages",
        (F.col("pages_viewed") == 1).alias("is_bounce"),
        (F.col("pages_viewed") > F.col("unique_pages")).alias("has_loop"),
        depth_group("pages_viewed").alias("depth_group"),
        (F.col("transactions") > 0).alias("converted"),
    )
