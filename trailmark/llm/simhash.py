"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.components import connected_components
from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import map_texts, without_ids, written

SEED = 42
# Fingerprints in blocks of up to this size are compared in pairs; fuller blocks
# are resolved by flipping bits, which finds the same links in linear time.
PAIRED_BLOCK = 64


def fingerprint_text(utf8: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed long.

    A-Z are lower-cased. A text of fewer words is one shingle; one without
    words has fingerprint 0. Shingles are hashed in blocks, so a very long
    text needs little more memory than its words.
    """
    words = utf8.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones, n = np.zeros(64, np.int64), 0
    while True:
        block = [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 32_768)]
        if not block:
            break
        bits = np.unpackbits(np.array(block, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the fingerprint of each whole text."""

    def convert(texts):
        return ((fingerprint_text(utf8, shingle_words),) for utf8 in texts)

    return map_texts(docs, lambda: convert, "fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within `max_distance` agree on at least one.

    The 64 bits are split into three more blocks than bits may differ; whichever
    blocks hold the differing bits, three others are equal. A mask joins three.
    """
    blocks = np.array_split(np.arange(64), max_distance + 3)
    masks = [sum(1 << int(bit) for block in three for bit in block) for three in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _flipped(fingerprint: Column) -> Column:
    """The fingerprint and its 64 neighbours at one differing bit."""
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    return F.array(fingerprint, *(fingerprint.bitwiseXOR(F.lit(f)) for f in flips))


def near_links(spark: SparkSession, distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within `max_distance` (at most 2) bits.

    Close fingerprints share a block, so each is joined to those it shares a
    block with and the bit distance is verified. In a crowded block, say of a
    large group of near copies, pairs would grow with the square of its size.
    There every member is listed with its one-bit neighbours instead: two
    fingerprints are within two bits exactly if their lists meet. A list entry
    has 65 possible owners, whatever the size of the group; each owner is
    linked to the smallest, which loses no connection.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    blocks = F.array(
        *(
            F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(block_masks(max_distance))
        )
    )
    members = distinct.select("fingerprint", F.inline(blocks))
    sizes = members.groupBy("block", "bits").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(spark, members.join(sizes, ["block", "bits"]), "shared-blocks")

    few = shared.where(F.col("members") <= PAIRED_BLOCK)
    left = few.select("block", "bits", F.col("fingerprint").alias("a"))
    right = few.select("block", "bits", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = left.join(right, ["block", "bits"]).where((F.col("a") < F.col("b")) & close).select("a", "b")

    crowd = shared.where(F.col("members") > PAIRED_BLOCK).select("fingerprint").distinct()
    lists = crowd.select(F.col("fingerprint").alias("a"), F.explode(_flipped(F.col("fingerprint"))).alias("entry"))
    owner = F.col("a") if max_distance == 2 else F.when(F.col("a") == F.col("entry"), F.col("a"))
    met = lists.withColumn("b", F.min(owner).over(Window.partitionBy("entry"))).where("a != b").select("a", "b")
    return pairs.union(met if max_distance else met.limit(0)).distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """For every document its fingerprint (long) and component_id, the smallest doc_id reachable over links.

    Documents are linked when their fingerprints differ in at most
    `max_distance` bits; texts without words all have fingerprint 0 and link
    like any other. A row without a doc_id gets a fingerprint and the component
    of that fingerprint, but links only through documents that have an id.
    """
    prints = written(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(
        spark,
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "distinct-fingerprints",
    )
    links = near_links(spark, distinct.where("first_id IS NOT NULL"), max_distance)
    names = distinct.select("fingerprint", "first_id")
    by_id = links.join(names.toDF("a", "id_a"), "a").join(names.toDF("b", "id_b"), "b").select("id_a", "id_b")
    roots = connected_components(spark, by_id.where("id_a != id_b"))
    facts = distinct.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", "copies", F.coalesce("root", "first_id").alias("component_id")
    )
    return join_facts(prints, written(spark, facts, "components"), "fingerprint", "copies").drop("copies")


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with all its columns.

    Documents without a doc_id stay.
    """
    groups = near_duplicates(spark, docs, shingle_words, max_distance)
    return without_ids(spark, docs, groups.where("doc_id != component_id").select("doc_id"), "near-copies")
