"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import written


def _star(spark: SparkSession, pairs: DataFrame, keep: Column, total: int) -> DataFrame:
    """Link to the smallest neighbour of each node (or the node itself) those of its neighbours that `keep` selects."""
    least = pairs.groupBy("node").agg(
        F.least("node", F.min("other")).alias("root"), F.count("*").alias("degree")
    )
    linked = join_facts(pairs.where(keep), least, "node", "degree", total)
    stars = linked.select(F.col("other").alias("node"), F.col("root").alias("other"))
    own = least.select("node", F.col("root").alias("other"))
    return written(spark, stars.union(own).where("node != other").distinct(), "component-links")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (two long columns) that is not the smallest of its component.

    Alternates between tying each node's larger and its smaller neighbours to
    the smallest one it sees, until nothing changes. Trees get flatter in each
    pass, so long chains need few passes, and a node with very many neighbours
    is joined without gathering them in one task.
    """
    a, b = links.columns
    current = written(spark, links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return current.select("node", F.col("other").alias("root"))
        before = state
        both = current.union(current.select("other", "node"))
        larger = _star(spark, both, F.col("other") > F.col("node"), 2 * state[0])
        current = _star(spark, larger, F.lit(True), state[0])
