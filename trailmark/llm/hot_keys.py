"""Joining rows to one fact row per key when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is broadcast: at most 1000 keys can have it.
HOT_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int | None = None) -> DataFrame:
    """`rows` inner-joined to `facts`, which has one row per `key` and its number of rows in `size`.

    Facts of keys holding over a thousandth of all rows are broadcast, so the
    rows of such a key stay in the tasks that read them. As sizes add up to the
    number of rows, there are fewer than HOT_KEYS such keys at any scale. All
    other rows are shuffled by their key. `total` is the sum of sizes, where known. Both inputs are read more than once
    and should be written tables or cheap to compute.
    """
    if total is None:
        total = facts.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(facts.where(F.col(size) * HOT_KEYS > total))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(facts, key))
