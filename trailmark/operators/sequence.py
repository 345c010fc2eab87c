"""Ordered sequences at scale: global positions and per-session successor steps.

Two primitives that keep ordered work distributed even when one key is huge:

* `with_position` numbers rows of a globally sorted DataFrame 1..n. The sort
  is a range shuffle, so a hot key is split over many tasks; each partition's
  offset comes from a table with one row per partition.

* `session_steps` finds, for every hit of a session in hit order, its position
  and its successor, without ever putting one whole session into one task or
  one row. Identical ordering keys are first collapsed into weighted rows
  (map-side combine, so a mass of copies costs one row); the weighted keys are
  cut into chunks of consecutive hit numbers, ordered inside each chunk by a
  window, and the chunk boundaries are stitched by a second window over one
  summary row per chunk. Both windows see bounded partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.ordering import hit_order_columns
from trailmark.session import written_once

# Hit numbers per chunk of a session's ordered keys.
DEFAULT_CHUNK_HITS = 4096
# Chunk index of hits without a hit number, which sort after all numbered hits.
_NULL_CHUNK = 2**62


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort `df` by `order` and add a contiguous 1-based position.

    The sorted rows are written before they are counted, so each row keeps the
    partition and place it was counted in. Rows are returned in position order.
    """
    tagged = written_once(
        df.orderBy(*order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}),
        "sorted-rows",
    )
    # One row per sorted partition: bounded by the partition count, not by data.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local + F.lit(1)).cast("long"))
    return out.drop("_pid", "_mid", "_off").orderBy(name)


def session_steps(
    hits: DataFrame,
    extra: Sequence[str] = (),
    chunk_hits: int = DEFAULT_CHUNK_HITS,
) -> DataFrame:
    """Distinct ordering keys of each session with weight, start position and successor.

    Hit order is `hitNumber` ascending (missing last), then `pagePath_clean`
    ascending (missing first), then each column of `extra` ascending (missing
    first). Returns one row per distinct key with: `session_id`, `hitNumber`,
    `pagePath_clean`, the `extra` columns, `weight` (hits with that key),
    `start` (1-based position of its first hit in the session), `has_next`,
    and `next_page` plus `next_<extra>` of the hit after its last copy.
    """
    keys = ["session_id", "hitNumber", "pagePath_clean", *extra]
    weighted = hits.where("session_id IS NOT NULL").groupBy(*keys).agg(F.count(F.lit(1)).alias("weight"))
    # Never null, so that no filter for nulls sets the two uses of these rows apart and they are shuffled once.
    chunk = F.floor(F.col("hitNumber") / F.lit(chunk_hits)).cast("long")
    weighted = weighted.withColumn("chunk", F.coalesce(chunk, F.lit(_NULL_CHUNK)))
    order = hit_order_columns() + [F.col(e).asc_nulls_first() for e in extra]
    w = Window.partitionBy("session_id", "chunk").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    carried = ["pagePath_clean", *extra]
    local = weighted.withColumns(
        {
            "local_before": F.coalesce(F.sum("weight").over(before), F.lit(0)),
            "local_has_next": F.lead(F.lit(True)).over(w).isNotNull(),
            # Plain columns: a struct of them would be shuffled beside them.
            **{f"local_next_{c}": F.lead(c).over(w) for c in carried},
        }
    )
    # The first row of each chunk stands for it. Only sessions of several chunks need stitching.
    total = F.sum("weight").over(Window.partitionBy("session_id", "chunk"))
    chunks = local.withColumn("chunk_weight", total).where("local_before = 0").select(
        "session_id", "chunk", "chunk_weight", F.struct(*carried).alias("chunk_first")
    )
    cw = Window.partitionBy("session_id").orderBy("chunk")
    chunks = chunks.select(
        "session_id",
        "chunk",
        F.sum("chunk_weight").over(cw.rowsBetween(Window.unboundedPreceding, -1)).alias("chunk_before"),
        F.lead("chunk_first").over(cw).alias("succ_first"),
        F.lead(F.lit(True)).over(cw).alias("succ_exists"),
    ).where("chunk_before IS NOT NULL OR succ_exists")
    out = local.join(chunks, ["session_id", "chunk"], "left")

    def nxt(c: str) -> Column:
        return F.when(F.col("local_has_next"), F.col(f"local_next_{c}")).otherwise(F.col("succ_first").getField(c))

    cols = [F.col(k) for k in keys] + [
        F.col("weight"),
        (F.coalesce("chunk_before", F.lit(0)) + F.col("local_before") + F.lit(1)).cast("long").alias("start"),
        (F.col("local_has_next") | F.col("succ_exists").isNotNull()).alias("has_next"),
    ]
    cols += [nxt(c).alias(f"next_{c}" if c != "pagePath_clean" else "next_page") for c in carried]
    return out.select(*cols)
