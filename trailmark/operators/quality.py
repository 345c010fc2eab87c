"""Data-quality audits of the hit sequence and the exit flags of sessions.

Both audits are plain aggregations: hit numbers are first reduced to one row
per (session, hit number), so a session with very many hits or copies is
collapsed map-side before its own row is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.ordering import hit_order_key


def hit_sequence_gaps(hits: DataFrame) -> DataFrame:
    """Sessions whose hit numbers skip values, repeat, or are missing.

    Per session: hits; distinct hit numbers; the smallest and largest;
    `missing_numbers`, values from 1 to the largest that no hit carries, so a
    lost first hit counts too;
    `repeated_hits`, numbered hits beyond the first of each number; and
    `unnumbered_hits`. Only sessions with at least one of the three problems
    are returned.
    """
    per_number = hits.groupBy("session_id", "hitNumber").agg(F.count(F.lit(1)).alias("n"))
    agg = per_number.groupBy("session_id").agg(
        F.sum("n").alias("hits"),
        F.count("hitNumber").alias("distinct_numbers"),
        F.min("hitNumber").alias("min_number"),
        F.max("hitNumber").alias("max_number"),
        F.sum(F.when(F.col("hitNumber").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeated_hits"),
        F.sum(F.when(F.col("hitNumber").isNull(), F.col("n")).otherwise(0)).alias("unnumbered_hits"),
    )
    missing = F.coalesce(F.col("max_number") - F.least(F.col("min_number"), F.lit(1)) + 1 - F.col("distinct_numbers"), F.lit(0))
    out = agg.withColumn("missing_numbers", missing.cast("long"))
    out = out.withColumns({c: F.col(c).cast("long") for c in ("hits", "repeated_hits", "unnumbered_hits")})
    return out.where((F.col("missing_numbers") > 0) | (F.col("repeated_hits") > 0) | (F.col("unnumbered_hits") > 0)).select(
        "session_id", "hits", "distinct_numbers", "min_number", "max_number", "missing_numbers",
        "repeated_hits", "unnumbered_hits",
    )


def exit_flag_audit(hits: DataFrame) -> DataFrame:
    """Sessions by number of exit-flagged hits (0, 1, 2 or more) and whether the last hit is flagged.

    The last hit in hit order is found with `max_by` over the null-free order
    key, an aggregate that combines map-side.
    """
    per_session = hits.groupBy("session_id").agg(
        F.count_if("isExit").alias("exits"),
        F.max_by(F.col("isExit"), F.struct(hit_order_key(), F.col("isExit"))).alias("last_flagged"),
    )
    bucket = F.when(F.col("exits") >= 2, F.lit("2+")).otherwise(F.col("exits").cast("string"))
    return per_session.groupBy(bucket.alias("exit_flags")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("last_flagged").alias("last_hit_flagged"),
    )
