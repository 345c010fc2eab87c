"""Approximate reports: sketches that bound memory per group and combine map-side.

* Distinct counts use HLL sketches (`hll_sketch_agg`), which keep exact
  coupon lists while a group is small and switch to about 0.8 % standard
  error (lgK = 14) when it grows; the sketches merge, so daily sketches can
  also be kept and unioned into weekly or monthly counts.
* Quantiles use Spark's mergeable quantile summaries (`percentile_approx`),
  whose rank error is at most 1/accuracy of the group size.
* Heavy pages come from the frequent-items sketch (`DataFrame.stat.freqItems`),
  which returns a superset of the items above the support; only those
  candidates, at most 1/support of them, are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.cleaning import utc_date


def approx_daily_visitors(hits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors and sessions per UTC day of the session start."""
    sketches = hits.groupBy(utc_date("visit_start_time").alias("day")).agg(
        F.hll_sketch_agg("fullVisitorId", lg_config_k).alias("v"),
        F.hll_sketch_agg("session_id", lg_config_k).alias("s"),
    )
    return sketches.select(
        "day", F.hll_sketch_estimate("v").alias("visitors"), F.hll_sketch_estimate("s").alias("sessions")
    )


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact session counts and approximate p50, p90 and p99 of duration per channel."""
    q = F.percentile_approx("session_duration", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    agg = sessions.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")
    )
    return agg.select(
        "channel", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_heavy_pages(hits: DataFrame, share: float = 0.01, slack: float = 0.1) -> DataFrame:
    """Pages with at least `share` of all hits, with their hit counts.

    The frequent-items pass runs with a support a little below `share`, so
    every page at or above it is a candidate; the candidates are a bounded
    list (at most 1/support), broadcast to count their hits exactly.
    """
    pages = hits.select("pagePath_clean")
    support = share * (1.0 - slack)
    candidates = pages.where(F.col("pagePath_clean").isNotNull()).stat.freqItems(["pagePath_clean"], support)
    cand = candidates.select(F.explode("pagePath_clean_freqItems").alias("pagePath_clean"))
    total = hits.select(F.count(F.lit(1))).scalar()
    counted = pages.join(F.broadcast(cand), "pagePath_clean").groupBy("pagePath_clean").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return counted.where(F.col("hits") >= F.lit(share) * total)
