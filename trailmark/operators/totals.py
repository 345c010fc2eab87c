"""Exported session summaries: keeping the latest export, reconciling with hits, revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.urls import query_parameter

SESSION_KEY = ("fullVisitorId", "visitId")

VISIT_TOTALS_COLUMNS = (
    "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "visit_date", "device_category",
    "channel_group", "traffic_source", "traffic_medium", "hits", "pageviews", "bounces",
    "transactions", "revenue_usd", "exported_at",
)


def latest_exports(totals: DataFrame) -> DataFrame:
    """The row with the greatest `exported_at` of each session, columns as given.

    `max_by` over a struct of the row combines map-side, so a session that is
    restated very often is reduced before the shuffle. Exact repeats are
    harmless: they carry the same export time and the same values. Null
    transactions or revenue in the latest export stay null.
    """
    value_cols = [c for c in totals.columns if c not in SESSION_KEY]
    latest = totals.groupBy(*SESSION_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct("exported_at", *value_cols)).alias("r")
    )
    return latest.select(*SESSION_KEY, *[F.col("r").getField(c).alias(c) for c in value_cols]).select(
        *[c for c in VISIT_TOTALS_COLUMNS if c in totals.columns]
    )


def merge_exports(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of exports into a current table of latest exports.

    New sessions are inserted, restated ones replaced when the batch's export
    is later, and an older export arriving late changes nothing. Merging is
    associative and idempotent, so any batching and any rerun give the same
    table.
    """
    cols = list(VISIT_TOTALS_COLUMNS)
    return latest_exports(current.select(*cols).unionByName(batch.select(*cols)))


def hits_totals_reconciliation(raw_hits: DataFrame, current: DataFrame) -> DataFrame:
    """Delivered hits per session against the current summary, with a status.

    Delivered hits count distinct delivered rows (exact copies once); hits of
    unknown visitors are left out. A full outer join on the session key, whose
    two sides are both aggregated to one row per session.
    """
    delivered = (
        raw_hits.where(F.col("fullVisitorId").isNotNull())
        .dropDuplicates()
        .groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("delivered_hits"))
    )
    reported = current.select(*SESSION_KEY, F.col("hits").alias("reported_hits"))
    joined = delivered.join(reported, list(SESSION_KEY), "full_outer")
    status = (
        F.when(F.col("reported_hits").isNull(), F.lit("missing_summary"))
        .when(F.col("delivered_hits").isNull(), F.lit("missing_hits"))
        .when(F.col("delivered_hits") == F.col("reported_hits"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(*SESSION_KEY, "delivered_hits", "reported_hits", status.alias("status"))


def revenue_by_channel(current: DataFrame) -> DataFrame:
    """Sessions, converting sessions, transactions and revenue per channel of current summaries."""
    agg = current.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("transactions") > 0).alias("converting_sessions"),
        F.sum(F.coalesce(F.col("transactions"), F.lit(0))).cast("long").alias("transactions"),
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0.0))).alias("revenue_usd"),
    )
    return agg.withColumn("revenue_per_session", (F.col("revenue_usd") / F.col("sessions")).cast("double"))


def known_revenue() -> Column:
    """The revenue of a summary, with a missing or undefined one as 0."""
    return F.nanvl(F.coalesce("revenue_usd", F.lit(0.0)), F.lit(0.0))


def campaign_performance(raw_hits: DataFrame, current: DataFrame) -> DataFrame:
    """Sessions, converting sessions and revenue of each campaign that page addresses name.

    A session belongs to the first campaign in its hits, by hit number (missing
    ones last); of several at one number the smallest name counts. The minimum
    combines map-side, so repeated hits and long sessions are reduced before the
    shuffle. Sessions without a campaign, a visitor or a summary are left out.
    """
    tagged = raw_hits.select(*SESSION_KEY, "hitNumber", query_parameter(F.col("pagePath"), "utm_campaign").alias("campaign"))
    tagged = tagged.where("fullVisitorId IS NOT NULL AND campaign IS NOT NULL")
    first = F.min(F.struct(F.col("hitNumber").isNull(), "hitNumber", "campaign")).getField("campaign")
    sessions = tagged.groupBy(*SESSION_KEY).agg(first.alias("campaign"))
    outcomes = current.select(*SESSION_KEY, "transactions", known_revenue().alias("revenue_usd"))
    agg = sessions.join(outcomes, list(SESSION_KEY)).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("transactions") > 0).alias("converting_sessions"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    return agg.withColumn("revenue_per_session", F.col("revenue_usd") / F.col("sessions"))


def page_value(hits: DataFrame, current: DataFrame) -> DataFrame:
    """Current revenue of the sessions that viewed each page, in all and per session.

    A session counts once for each page it viewed and gives that page its
    whole revenue. Hits of unknown visitors and sessions without a summary are
    left out. The distinct count combines map-side, so repeated hits of one
    session are gone before the join.
    """
    viewed = hits.where("fullVisitorId IS NOT NULL AND pagePath_clean IS NOT NULL").select(*SESSION_KEY, "pagePath_clean")
    revenue = known_revenue().alias("revenue_usd")
    joined = viewed.distinct().join(current.select(*SESSION_KEY, revenue), list(SESSION_KEY))
    agg = joined.groupBy("pagePath_clean").agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue_usd").alias("revenue_usd"))
    return agg.withColumn("page_value", F.col("revenue_usd") / F.col("sessions"))


def revenue_as_known(totals: DataFrame, ages: tuple[int, ...] = (2, 7, 30)) -> DataFrame:
    """What the exports showed of each channel's revenue some days after each visit.

    Joins every session as of `visitStartTime` plus each age (in days): its
    latest export up to then is what was known. Channel and start are those of
    the current summary. Returns sessions, known sessions, transactions and
    revenue as known, final revenue and the known share of it, by `channel_group`
    and `age_days`. Exports and current summaries meet on the session key, and of
    each age only one value per session goes on.
    """
    current = latest_exports(totals).select(
        *SESSION_KEY, "channel_group", "visitStartTime", known_revenue().alias("final_revenue_usd")
    )
    exports = totals.select(*SESSION_KEY, F.unix_micros("exported_at").alias("at"), "transactions", known_revenue().alias("revenue_usd"))
    joined = exports.join(current, list(SESSION_KEY))
    value = F.struct(F.coalesce("transactions", F.lit(0)).alias("transactions"), "revenue_usd")

    def known(age: int) -> Column:
        limit = (F.col("visitStartTime") + F.lit(age * 86_400)) * 1_000_000
        return F.max(F.when(F.col("at") <= limit, F.struct("at", value.alias("value")))).getField("value")

    sessions = joined.groupBy(*SESSION_KEY, "channel_group", "final_revenue_usd").agg(
        F.array(*[F.struct(F.lit(age).cast("long").alias("age_days"), known(age).alias("known")) for age in ages]).alias("ages")
    )
    rows = sessions.select("channel_group", "final_revenue_usd", F.explode("ages").alias("a"))
    agg = rows.groupBy("channel_group", F.col("a.age_days").alias("age_days")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("a.known").alias("known_sessions"),
        F.coalesce(F.sum("a.known.transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("a.known.revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.sum("final_revenue_usd").alias("final_revenue_usd"),
    )
    return agg.withColumn("known_share", F.try_divide("revenue_usd", "final_revenue_usd"))
