"""The language of web texts, from the text itself and from what is known about where it stands."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import map_texts, text_of, without_ids, written

# Trigrams of UTF-8 bytes are counted in this many hash buckets.
BUCKETS = 1 << 16
# Trigrams of one text depend on each other: together they weigh as much as this many independent ones.
INDEPENDENT = 40
# A label with fewer texts is taken for a slip, not for a language, unless a hundredth of all texts have it.
LEAST_TEXTS = 10
# Texts are sampled by a hash of their id, in steps of one in this many.
SAMPLE_PARTS = 1_000_000_000
# How often a declared language and an address suffix name the text's own language.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.8
# A host with this many documents counts as much as what its domain, or all hosts together, suggest.
PRIOR_DOCS = 20
# No language of the model: every trigram is equally likely.
UNKNOWN = "und"
ZEROS = bytes.maketrans(b"123456789", b"000000000")


def trigrams(utf8: bytes) -> np.ndarray:
    """Hash buckets of the byte trigrams of a text, A-Z lower-cased. Words with digits belong to no language."""
    words = [w for w in utf8.lower().translate(ZEROS).split() if b"0" not in w]
    b = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint32)
    return (((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2_654_435_761)) >> np.uint32(16)


def fit_trigrams(spark: SparkSession, labelled: DataFrame, texts_each: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of every trigram bucket in each, from rows (doc_id, text, language).

    About `texts_each` texts of each language are used, or all if there are
    fewer, so a language is learnt however small its share of the texts is. A
    label needs LEAST_TEXTS texts, or a hundredth of them all where these are
    few, so stray labels do not become languages.
    """
    known = labelled.where("language IS NOT NULL")
    least = min(LEAST_TEXTS, known.count() / 100)
    sizes = known.groupBy("language").count().where(F.col("count") >= least)
    parts = {row.language: math.ceil(min(1.0, texts_each / row["count"]) * SAMPLE_PARTS) for row in sizes.collect()}
    languages = sorted(parts)
    chosen = F.broadcast(spark.createDataFrame(list(parts.items()), "language string, parts long"))
    sample = labelled.join(chosen, "language").where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PARTS)) < F.col("parts"))
    names = ["language", "bucket", "n"]

    def count(batches):
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[language] += np.bincount(trigrams(text), minlength=BUCKETS)
        for language, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used), pa.array(n[used])], names=names)

    table = np.full((BUCKETS, len(languages) + 1), 0.1)
    found = sample.select("language", text_of().cast("binary"))
    counted = found.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n"))
    for language, bucket, n in counted.toLocalIterator():
        table[bucket, languages.index(language)] += n
    return [*languages, UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32)


def identify(
    spark: SparkSession, texts: DataFrame, languages: list[str], likelihoods: np.ndarray, key: str = "doc_id"
) -> DataFrame:
    """The most probable language of each row of (key, text, declared, suffix, host).

    Returns key, language and confidence, its posterior probability. Evidence is
    multiplied: the text's trigrams, the language that the markup declares, the
    one that the address's suffix stands for, and how common each language is on
    the host. A host's shares are smoothed towards its domain's and these towards
    those of all texts, so a new host starts from what is usual. What is missing
    counts for nothing; an empty text is judged by the rest. UNKNOWN is the
    result where no language explains the text better than chance.
    """
    table = spark.sparkContext.broadcast(likelihoods)
    n = len(languages)

    def start():
        model = table.value

        def convert(batch):
            for utf8 in batch:
                seen = trigrams(utf8)
                weight = min(len(seen), INDEPENDENT) / max(len(seen), 1)
                yield ((model[seen].sum(axis=0, dtype=np.float64) * weight) if len(seen) else np.zeros(n),)

        return convert

    host = F.coalesce("host", F.lit("")).alias("host")
    given = texts.select(key, "declared", "suffix", host, "text")
    heard = map_texts(given, start, "heard array<double>", keep=[key, "declared", "suffix", "host"])
    heard = written(spark, heard, "text-likelihoods").withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0))

    best = F.array_position("heard", F.array_max("heard"))
    votes = [F.count_if(best == i + 1).alias(f"v{i}") for i in range(n)]
    hosts = written(spark, heard.groupBy("host", "domain").agg(F.count("*").alias("texts"), *votes), "hosts")
    sums = [F.sum(f"v{i}").alias(f"v{i}") for i in range(n)]
    total = hosts.agg(F.sum("texts"), *sums).first()
    usual = [(v + 1) / (total[0] + n) for v in total[1:]] if total[0] else [1 / n] * n

    def smoothed(parents: list[Column]) -> list[Column]:
        return [(F.col(f"v{i}") + PRIOR_DOCS * p) / (F.col("texts") + PRIOR_DOCS) for i, p in enumerate(parents)]

    domains = hosts.groupBy("domain").agg(F.count("*").alias("hosts"), F.sum("texts").alias("texts"), *sums)
    domains = domains.select("domain", "hosts", F.array(*smoothed([F.lit(u) for u in usual])).alias("parent"))
    hosts = join_facts(hosts, domains, "domain", "hosts")
    shares = F.array(*smoothed([F.col("parent")[i] for i in range(n)]))
    placed = join_facts(heard.drop("domain"), hosts.select("host", "texts", shares.alias("shares")), "host", "texts")

    def says(column: str, right: float) -> list[Column]:
        known = F.col(column).isin(languages[:-1])
        wrong = math.log((1 - right) / max(n - 1, 1))
        return [F.when(known, F.when(F.col(column) == name, math.log(right)).otherwise(wrong)).otherwise(0.0) for name in languages]

    evidence = [
        F.col("heard")[i] + F.log(F.col("shares")[i]) + d + s
        for i, (d, s) in enumerate(zip(says("declared", DECLARED_RIGHT), says("suffix", SUFFIX_RIGHT)))
    ]
    top = F.array_max("evidence")
    return placed.withColumn("evidence", F.array(*evidence)).select(
        key,
        F.array(*map(F.lit, languages))[F.array_position("evidence", top).cast("int") - 1].alias("language"),
        (1 / F.aggregate("evidence", F.lit(0.0), lambda sum_, e: sum_ + F.exp(e - top))).alias("confidence"),
    )


def identify_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, language, confidence and `kept` of documents (doc_id, text, lang, source).

    `lang` is the declared language, from a sample of which the trigram model is
    fitted, and `source` the host. Documents stay when their language is known
    and more probable than all others together. All stay where no document
    declares a language, as then none can be learnt.
    """
    languages, likelihoods = fit_trigrams(spark, docs.select("doc_id", "text", F.col("lang").alias("language")))
    rows = docs.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host")
    )
    found = identify(spark, rows, languages, likelihoods)
    if languages == [UNKNOWN]:
        return found.withColumn("kept", F.lit(True))
    return found.withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("confidence") > 0.5))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    rejected = identify_documents(spark, docs).where("NOT kept").select("doc_id")
    return without_ids(spark, docs, rejected, "unknown-languages")
