"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import text_of, written
from trailmark.session import work_folder
from trailmark.sources.stored_table import read_if_written


class DigestIndex:
    """Digests of all texts seen so far, with the document that stays for each.

    The index is a table bucketed and sorted by digest, so checking a delivery
    against it shuffles the delivery's digests alone. It lives in `location` on
    shared storage: opened again by a later application, it goes on where the
    last one stopped. The number of buckets is fixed when the index is made and
    kept with it; it defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, table: str, location: str, buckets: int | None = None):
        # Readers of the index skip this folder, as its name begins with an underscore.
        noted = os.path.join(location, "_buckets")
        made_with = read_if_written(spark, noted)
        if made_with is None:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(buckets, buckets + 1).coalesce(1).write.parquet(noted)
        else:
            buckets = made_with.first()[0]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        self.spark, self.table = spark, table

    def rows(self) -> DataFrame:
        """One row per distinct text: digest and keep_id."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests of a delivery (doc_id, digest) that the index lacks.

        Of equal texts within the delivery the one with the largest doc_id
        stays; a text that the index knows keeps the document recorded first.
        """
        best = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        best.join(self.rows().hint("merge"), "digest", "left_anti").write.insertInto(self.table)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text; a missing text is the empty text."""
    return docs.select("doc_id", F.unhex(F.sha2(text_of().cast("binary"), 256)).alias("digest"))


def deduplicate(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DigestIndex]:
    """Digests of all documents (a written table) and an index in which the largest doc_id of equal texts stays.

    Documents are loaded newest first, in two deliveries split at the median
    doc_id: what the second shares with the first is found in the index.
    """
    digests = written(spark, text_digests(docs), "text-digests")
    folder = work_folder(spark, "digest-index")
    index = DigestIndex(spark, "digest_index_" + folder.rsplit("/", 1)[-1], folder)
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    newer = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index.add(digests.where(newer))
    index.add(digests.where(~newer))
    return digests, index


def exact_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every document, the group of identical texts it is in and whether it stays.

    Returns doc_id, digest, keep_id (the group's largest doc_id), group_size and
    kept. Texts are compared as they are, without normalisation. A missing text
    equals the empty one. Rows repeated under one doc_id share their decision;
    a group without any doc_id has no keep_id and all its rows count as kept
    (`drop_exact_copies` keeps one of them).
    """
    digests, index = deduplicate(spark, docs)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    facts = written(spark, index.rows().join(sizes, "digest"), "digest-groups")
    return join_facts(digests, facts, "digest", "group_size").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document per distinct text, the one with the largest doc_id, with all its columns.

    Texts are matched by digest and doc_id together, so that copies of one text
    spread over all tasks. Rows repeated under one doc_id become one.
    """
    _, index = deduplicate(spark, docs)
    keys = index.rows().select("digest", F.coalesce("keep_id", F.lit(-1)).alias("id"))
    tagged = docs.select(
        F.struct("*").alias("document"),
        F.unhex(F.sha2(text_of().cast("binary"), 256)).alias("digest"),
        F.coalesce("doc_id", F.lit(-1)).alias("id"),
    )
    kept = tagged.join(keys, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"])
    return kept.select("document.*")
