"""Exact quantiles per group without holding a group's values in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
in-memory map, which fails when a group (say, all non-converting sessions)
has a vast number of distinct durations. Here the values are counted per
(group, value), range-sorted over all tasks, and given cumulative counts from
per-partition offsets, so the rows at the wanted ranks are found with bounded
work per task. Quantiles interpolate linearly between the closest ranks, as
`percentile` and `median` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.session import written_once


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: Column | str,
    qs: Sequence[float],
    weight: Column | str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group with `n` (non-null values counted) and one column per quantile.

    `weight` gives each row a count (default 1). Quantile `q` of `n` values is
    the value at 0-based rank `q * (n - 1)`, interpolated between the two
    closest ranks. Groups with no non-null value are absent.
    """
    groups = list(groups)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(qs))]
    v = F.col(value) if isinstance(value, str) else value
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    counted = (
        df.select(*groups, v.cast("double").alias("_v"), w.cast("long").alias("_w"))
        .where(F.col("_v").isNotNull())
        .groupBy(*groups, "_v")
        .agg(F.sum("_w").alias("_n"))
    )
    # A range sort spreads even one huge group over many tasks. Written once, its rows stay in
    # the partitions that they are counted in.
    tagged = written_once(counted.orderBy(*groups, "_v").withColumn("_pid", F.spark_partition_id()), "sorted-values")
    # One row per (partition, group): a group's rows before each partition.
    parts = tagged.groupBy("_pid", *groups).agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_k{i}" for i in range(len(groups))]
    parts = parts.select(
        F.col("_pid").alias("_ppid"),
        *[F.col(g).alias(k) for g, k in zip(groups, keys)],
        F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pn").over(Window.partitionBy(*groups)).alias("_total"),
    )
    within = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    # Null group keys form a group of their own, so the keys match null-safely.
    on = [F.col("_pid") == F.col("_ppid")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    ranked = tagged.withColumn("_upto", F.sum("_n").over(within)).join(parts, on).drop("_ppid", *keys)
    # Rows hold 0-based ranks [first, last]; keep only those holding a wanted rank.
    first = F.col("_off") + F.col("_upto") - F.col("_n")
    last = F.col("_off") + F.col("_upto") - 1
    ranks = []
    for q in qs:
        pos = F.lit(float(q)) * (F.col("_total") - 1)
        ranks.append((pos, F.floor(pos), F.ceil(pos)))

    def holds(r: Column) -> Column:
        return (first <= r) & (r <= last)

    wanted = None
    for _, lo, hi in ranks:
        cond = holds(lo) | holds(hi)
        wanted = cond if wanted is None else wanted | cond
    picked = ranked.withColumns({"_first": first, "_last": last}).where(wanted)
    aggs = [F.max("_total").alias("n")]
    for i, (pos, lo, hi) in enumerate(ranks):
        aggs.append(F.max(F.when(holds(lo), F.struct(pos.alias("p"), lo.alias("l"), F.col("_v").alias("v")))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(holds(hi), F.col("_v"))).alias(f"_hi{i}"))
    out = picked.groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("n")]
    for i, name in enumerate(names):
        lo_v, hi_v = F.col(f"_lo{i}.v"), F.col(f"_hi{i}")
        frac = F.col(f"_lo{i}.p") - F.col(f"_lo{i}.l")
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return out.select(*cols)
