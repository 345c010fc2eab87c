"""Conversion analysis over sessions: segment crosstabs, cube, comparisons, box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.quantiles import exact_quantiles
from trailmark.operators.sessions import session_flags, session_measures
from trailmark.session import written_once


def conversion_by(sessions: DataFrame, dim: str) -> DataFrame:
    """Non-converted and converted session counts and the rate per non-null segment.

    Segments are compared exactly. A segment without converters gets 0, and
    the rate is null only when a segment could have no sessions at all.
    """
    agg = (
        sessions.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.count_if(~F.col("converted")).alias("non_converted"), F.count_if("converted").alias("converted_count"))
    )
    rate = F.try_divide(F.col("converted_count"), F.col("non_converted") + F.col("converted_count"))
    return agg.withColumn("conversion_rate", rate.cast("double"))


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    return conversion_by(sessions, "device").orderBy("device")


def conversion_by_channel(sessions: DataFrame) -> DataFrame:
    """Channels by conversion rate, best first; ties by channel."""
    return conversion_by(sessions, "channel").orderBy(F.desc("conversion_rate"), "channel")


def conversion_by_visitor_type(sessions: DataFrame) -> DataFrame:
    return conversion_by(sessions, "new_user").orderBy("new_user")


def conversion_by_looping(sessions: DataFrame) -> DataFrame:
    return conversion_by(sessions, "has_loop").orderBy("has_loop")


SEGMENT_DIMENSIONS = ("device", "channel", "new_user", "has_loop")


def segment_conversion_report(sessions: DataFrame, dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """All segment crosstabs in one long table keyed by (dimension, segment).

    The dimensions are unpivoted first, so one aggregation with one shuffle
    serves all of them.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dims]
    )
    long = sessions.select(F.explode(pairs).alias("p"), "converted").select("p.dimension", "p.segment", "converted")
    agg = (
        long.where(F.col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(F.count_if(~F.col("converted")).alias("non_converted"), F.count_if("converted").alias("converted_count"))
    )
    rate = F.try_divide(F.col("converted_count"), F.col("non_converted") + F.col("converted_count"))
    return agg.withColumn("conversion_rate", rate.cast("double"))


def conversion_cube(sessions: DataFrame) -> DataFrame:
    """Conversion for every subset of (device, channel, new_user), with subtotal markers."""
    base = sessions.where(F.col("device").isNotNull() & F.col("channel").isNotNull())
    cube = base.cube("device", "channel", "new_user").agg(
        F.grouping("device").cast("boolean").alias("all_device"),
        F.grouping("channel").cast("boolean").alias("all_channel"),
        F.grouping("new_user").cast("boolean").alias("all_new_user"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_count"),
    )
    return cube.withColumn("conversion_rate", F.try_divide(F.col("converted_count"), F.col("sessions")).cast("double"))


def converter_comparison(analysis: DataFrame) -> DataFrame:
    """Mean and exact median of path length and duration, by outcome.

    The three statistics read one written table of two numbers a session.
    """
    analysis = written_once(analysis.select("converted", "path_length", "session_duration"), "converter-comparison")
    means = analysis.groupBy("converted").agg(
        F.avg("path_length").alias("path_length_mean"),
        F.avg("session_duration").alias("session_duration_mean"),
    )
    medians = [
        exact_quantiles(analysis, ["converted"], c, [0.5], names=[f"{c}_median"]).drop("n")
        for c in ("path_length", "session_duration")
    ]
    out = means.join(medians[0], "converted", "left").join(medians[1], "converted", "left")
    return out.select(
        "converted", "path_length_mean", "path_length_median", "session_duration_mean", "session_duration_median"
    )


def path_length_box(analysis: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of path length per outcome.

    Quartiles are exact and interpolated. Whiskers end at the farthest length
    within `whis` IQR of the box, never inside it. The quartiles of the (two)
    outcome groups are joined back as a broadcast of at most two rows.
    """
    base = analysis.select("converted", F.col("path_length").cast("double").alias("v"))
    q = exact_quantiles(base, ["converted"], "v", [0.25, 0.5, 0.75], names=["q1", "median", "q3"]).drop("n")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - whis * iqr, F.col("q3") + whis * iqr
    joined = base.join(F.broadcast(q), "converted")
    out = joined.groupBy("converted", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lo"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("hi"),
    )
    return out.select(
        "converted",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("lo")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("hi")).alias("whisker_high"),
    )


def path_length_distribution(lengths: DataFrame) -> DataFrame:
    """Sessions and converting sessions per path length."""
    return lengths.groupBy("path_length").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted_sessions")
    )


def duration_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions, mean and exact median duration per channel and outcome."""
    known = sessions.where(F.col("channel").isNotNull())
    keys = ["channel", "converted"]
    stats = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("session_duration").alias("mean_duration"),
    )
    medians = exact_quantiles(known, keys, "session_duration", [0.5], names=["median_duration"]).drop("n")
    return stats.join(medians, keys, "left").select(*keys, "sessions", "mean_duration", "median_duration")

# Session attributes compared by how strongly they go together with conversion.
DRIVER_ATTRIBUTES = ("device", "channel", "new_user", "has_loop", "depth_group")


def conversion_drivers(sessions: DataFrame) -> DataFrame:
    """Session attributes ranked by their association with conversion, one row each.

    `strength` is the square root of chi-square per session: 0 when outcome
    and attribute are unrelated, 1 when the attribute decides the outcome. It
    is null when there is only one value or one outcome to compare. Sessions
    are first counted by all attributes together, so one pass serves all five.
    """
    counted = sessions.groupBy(*DRIVER_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("won")
    )
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in DRIVER_ATTRIBUTES]
    values = counted.select(F.explode(F.array(*pairs)).alias("p"), "n", "won").where("p.value IS NOT NULL")
    values = values.groupBy("p.attribute", "p.value").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
    # An attribute without any value still has its row.
    names = F.explode(F.array(*map(F.lit, DRIVER_ATTRIBUTES))).alias("attribute")
    unseen = sessions.sparkSession.range(1).select(
        names, F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("won")
    )
    # One row per attribute value: a handful for each attribute.
    whole = Window.partitionBy("attribute")
    values = values.unionByName(unseen).withColumns({"all": F.sum("n").over(whole), "all_won": F.sum("won").over(whole)})
    expected = F.col("n") * F.col("all_won") / F.col("all")
    expected_lost = F.col("n") - expected
    # Without both outcomes an expected count is zero and there is nothing to compare.
    both = (F.col("n") > 0) & F.col("all_won").between(1, F.col("all") - 1)
    cells = F.when(both, F.pow(F.col("won") - expected, F.lit(2)) * (1 / expected + 1 / expected_lost))
    stats = values.groupBy("attribute").agg(
        F.count("value").alias("segments"),
        F.sum("n").alias("sessions"),
        F.when(F.count("value") > 1, F.sum(cells)).alias("chi_square"),
    )
    stats = stats.withColumn("strength", F.sqrt(F.col("chi_square") / F.nullif(F.col("sessions"), F.lit(0))))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("strength"), "attribute")).cast("long").alias("rank")
    return stats.select(rank, "attribute", "segments", "sessions", "chi_square", "strength")


def conversion_change_drivers(hits: DataFrame, split: str, min_share: float = 0.01) -> DataFrame:
    """What a change in conversion between two periods is due to, by segment.

    `split` is a UTC date; sessions that begin earlier are `before`, the others
    `after`. A segment fixes one or more of the DRIVER_ATTRIBUTES. Its change in
    traffic share, at its mean rate against the site's, is the `mix_effect`; its
    change in rate, at its mean share, is the `rate_effect`. Over all segments of
    the same attributes both add up to the site's change. Only segments with at
    least `min_share` of either period are returned, and none if a period is empty.

    Sessions are first counted by all attributes together, so the combinations
    are formed from a small table.
    """
    begins = F.min("visit_start_time").alias("begins")
    sessions = session_flags(hits.groupBy("session_id").agg(*session_measures(), begins))
    later = F.unix_seconds("begins") >= F.unix_seconds(F.to_timestamp(F.lit(f"{split}T00:00:00Z")))
    ones = {"n_before": ~later, "n_after": later, "won_before": ~later & F.col("converted"), "won_after": later & F.col("converted")}
    cells = sessions.groupBy(*DRIVER_ATTRIBUTES).agg(*[F.count_if(c).alias(name) for name, c in ones.items()])
    names = [
        F.when(
            F.grouping(a) == 0, F.concat(F.lit(f"{a}="), F.coalesce(F.col(a).cast("string"), F.lit("(null)")))
        ).alias(f"part_{a}")
        for a in DRIVER_ATTRIBUTES
    ]
    sums = cells.cube(*DRIVER_ATTRIBUTES).agg(*names, *[F.sum(c).alias(c) for c in ones])
    segments = sums.select(F.concat_ws(" & ", *[f"part_{a}" for a in DRIVER_ATTRIBUTES]).alias("segment"), *ones)
    site = F.broadcast(cells.agg(*[F.sum(c).alias(f"all_{c}") for c in ones]).where("all_n_before > 0 AND all_n_after > 0"))
    rows = segments.where("segment != ''").join(site)
    periods = ("before", "after")
    rows = rows.withColumns(
        {f"share_{p}": F.col(f"n_{p}") / F.col(f"all_n_{p}") for p in periods}
        | {f"rate_{p}": F.try_divide(f"won_{p}", f"n_{p}") for p in periods}
    )
    before, after = F.coalesce("rate_before", "rate_after"), F.coalesce("rate_after", "rate_before")
    mean = (F.col("all_won_before") / F.col("all_n_before") + F.col("all_won_after") / F.col("all_n_after")) / 2
    mix = (F.col("share_after") - F.col("share_before")) * ((before + after) / 2 - mean)
    rate = (after - before) * (F.col("share_before") + F.col("share_after")) / 2
    rows = rows.where((F.col("share_before") >= min_share) | (F.col("share_after") >= min_share))
    return rows.select(
        "segment", "share_before", "share_after", "rate_before", "rate_after", mix.alias("mix_effect"), rate.alias("rate_effect")
    )
