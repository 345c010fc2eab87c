"""The text operators applied to whole tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import (
    exact,
    languages,
    lexical_search,
    ngram_scores,
    packing,
    quality_rules,
    repeated_passages,
    secret_spans,
    simhash,
    subwords,
    toxicity,
    vector_codes,
    warc,
)
from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import written
from trailmark.session import work_folder
from trailmark.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hex) and group of near copies of every document."""
    groups = simhash.near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays, and the digest of every text."""
    groups = exact.exact_groups(spark, _table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def word_vocabulary() -> str:
    """The word-end BPE tokenizer file, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = subwords.encode_and_decode(_table(spark, folder, "documents"), word_vocabulary())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(spark, _table(spark, folder, "documents"), word_vocabulary(), end_id=2)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a WARC archive and read back: payload size and digest, and what each revisit refers to."""
    path = work_folder(spark, "web-archive")
    warc.write_archive(spark, _table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path).drop("payload"))

    def note(name: str) -> Column:
        return F.col("metadata.headers")[name].cast("long")

    revisit = F.col("response.record_type") == "revisit"
    return captures.select(
        note("page-id").alias("page_id"),
        F.when(revisit, note("payload-length")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        note("refers-to-page").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, whether it fails the basic rules and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    basic = F.lit(quality_rules.policy_mask(1))
    return quality_rules.apply_policy(ledger, version=2).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failures").bitwiseAND(basic) != 0).alias("base_failed"),
        "kept",
    )


def quality_rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What each rule of each policy version rejects, and what only that rule rejects, over all documents.

    The texts are measured once; every policy is judged from the stored ledger.
    """
    ledger = written(spark, quality_rules.rule_ledger(_table(spark, folder, "documents")), "quality-ledger")
    parts = [quality_rules.ablation(ledger, v).withColumn("policy", F.lit(v)) for v in quality_rules.POLICIES]
    return reduce(DataFrame.unionByName, parts).select("policy", "rule", "rejected", "rejected_alone")


def secret_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document: counts by kind, all spans, and a digest of those with fixed patterns."""
    found = secret_spans.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != secret_spans.NAMED)
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _remainder(modulus: int) -> Column:
    """A fixed number below `modulus` for each doc_id; 0 without one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out from what the model learns."""
    held_out = _remainder(10) == 0
    scores = ngram_scores.score_texts(spark, _table(spark, folder, "documents"), training=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, how certain it is, and whether the document stays."""
    return languages.identify_documents(spark, _table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, markup, address and host; the model is fitted on documents."""
    labelled = _table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("language"))
    known, likelihoods = languages.fit_trigrams(spark, labelled)
    in_path = F.regexp_extract("url", r"^\w+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)
    in_host = F.regexp_extract("url", r"^\w+://[^/:?#]+\.([a-z]{2})(?:[:/?#]|$)", 1)
    pages = _table(spark, folder, "pages").select(
        "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang=[\"']?([a-z]+)", 1)).alias("declared"),
        F.when(in_path != "", in_path).otherwise(in_host).alias("suffix"),
        F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)).alias("host"),
    )
    return languages.identify(spark, pages, known, likelihoods, key="page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from what the grammar learns."""
    held_out = _remainder(5) == 0
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = toxicity.score_toxicity(spark, documents, labels, training=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the error of all embeddings with its label."""
    table = _table(spark, folder, "embeddings")
    coded, codebooks = vector_codes.compress_vectors(spark, table, keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Missing labels are a group of their own.
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = written(spark, coded.select("vec_id", code.alias("code"), "error", group.alias("group")), "vector-codes")
    sums = rows.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("size"))
    return join_facts(rows, written(spark, sums, "label-errors"), "group", "size").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by a search over an index of all documents."""
    index = written(spark, lexical_search.build_index(_table(spark, folder, "documents")), "lexical-index")
    return lexical_search.search(spark, index, _table(spark, folder, "benchmark"), k=20)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in an earlier one too, and a digest of the others."""
    cleaned = repeated_passages.remove_repeats(spark, _table(spark, folder, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
