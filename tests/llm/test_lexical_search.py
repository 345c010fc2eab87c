"""Ranked search against scoring every document by hand."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmark.llm import lexical_search
from trailmark.llm.lexical_search import build_index, pack_numbers, search, unpack_numbers

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain_search(docs, queries, k):
    """(key, rank, doc_id, score) by scoring every document."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for key, text in queries:
        scores = []
        for i, c in counted:
            m = 100 - 25 + 25 * c.total() * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms_of(text) if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(key, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 - 1, 2**28, 2**32 - 1])
    packed, ends = pack_numbers(values)
    assert (unpack_numbers(packed) == values).all() and ends[-1] == len(packed)


@pytest.fixture
def small_batches(spark):
    """Tasks get their rows in batches of 40."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("shard_postings", [2000, 4_000_000])
def test_search_equals_scoring_all_documents(spark, small_batches, monkeypatch, shard_postings):
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 2_000)
    chance = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "ärger", "it's", "e-mail", "İ", "x\x1fy"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 5 % 2003, " ".join(chance.choices(words, weights, k=chance.choice([1, 9, 60])))) for i in range(2000)]
    # Odd rows: no text, nothing but punctuation, a very long text, copies, a repeated row and a missing id.
    docs += [(8000, None), (8001, ""), (8002, "?! --"), (8003, " ".join(chance.choices(words, weights, k=40_000)))]
    docs += [(i, docs[7][1]) for i in range(9000, 9040)] + [(9000, docs[7][1]), (None, docs[7][1])]
    queries = [(i, " ".join(chance.choices(words, k=chance.choice([1, 5, 40])))) for i in range(60)]
    queries += [(100, docs[7][1]), (101, None), (102, "unknown"), (103, "W1 w1, W1"), (103, "W1 w1, W1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    table = table.withColumns({"term": F.lit("x"), "a.b": F.lit(1), "shard": F.lit(2)})
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("score", F.lit(0))
    got = search(spark, build_index(table, shard_postings=shard_postings), asked, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, dict(queries).items(), 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(spark, build_index(docs.limit(0)), queries).count() == 0
    assert search(spark, build_index(docs), queries.limit(0)).count() == 0
    assert [r.doc_id for r in search(spark, build_index(docs), queries).collect()] == [1]
