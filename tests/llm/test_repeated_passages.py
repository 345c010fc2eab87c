"""Repeated passages against a plain search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmark.llm import repeated_passages
from trailmark.llm.repeated_passages import pack, remove_repeats, repeated_spans, unpack

SCHEMA = "doc_id long, text string"


def words_of(text):
    return (text or "").encode().split()


def plain_removal(docs, window):
    """(doc_id, words, removed words, kept text) by a table of all windows."""
    first = {}
    for i, text in docs:
        words = words_of(text)
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for i, text in docs:
        words = words_of(text)
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = [w for at, w in enumerate(words) if at not in gone]
        out.append((i, len(words), len(gone), b" ".join(kept).decode()))
    return sorted(out, key=str)


def test_values_survive_packing():
    values = np.array([0, 1, -1, 2**63 - 1, -(2**63), 7])
    assert (unpack(pack(values)) == values).all() and len(unpack(pack(values[:0]))) == 0


@pytest.mark.parametrize("characters", [500, 16_000_000])
def test_removal_equals_a_plain_search(spark, monkeypatch, characters):
    monkeypatch.setattr(repeated_passages, "CHARACTERS_PER_GROUP", characters)
    chance = random.Random(4)
    passages = [[f"p{i}w{chance.randrange(9)}" for _ in range(chance.randrange(3, 40))] for i in range(12)]
    docs = []
    for i in range(400):
        parts = [chance.choice(passages) if chance.random() < 0.5 else [f"w{chance.randrange(6)}" for _ in range(9)] for _ in range(6)]
        words = [w for part in parts for w in part[chance.randrange(3) :]]
        docs.append((i * 7 % 401 - 50, chance.choice([" ", "\n", " \t "]).join(words)))
    # Odd rows: no text, copies, a repeated row, a missing id, one word over and over, other kinds of space, a long text.
    docs += [(500, None), (501, ""), (502, docs[0][1]), (502, docs[0][1]), (None, docs[0][1]), (None, None)]
    docs += [(503, "la " * 300), (499, "la " * 14), (504, "a\xa0b \x1c é " * 20), (505, "a\xa0b \x1c é " * 9)]
    docs += [(506, " ".join(f"long{i % 5000}" for i in range(20_000))), (507, " ".join(f"long{i}" for i in range(4000)))]
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    table = table.withColumns({"group": F.lit("x"), "a.b": F.lit(1), "spans": F.lit(2), "kept": F.lit(3)})
    for window in (5, 13):
        got = remove_repeats(spark, table, window)
        assert got.columns == ["doc_id", "n_words", "n_removed", "kept"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == plain_removal(docs, window)


def test_spans_point_to_their_source(spark):
    chance = random.Random(1)
    passage, other = ([f"{name}{chance.random()}" for _ in range(60)] for name in "ab")
    docs = [(3, " ".join(["x", *passage])), (9, " ".join([*other[:20], "y", *passage[5:], *other])), (5, " ".join(other[10:50]))]
    spans = {tuple(r) for r in repeated_spans(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert spans == {(9, 21, 76, 3, 6), (9, 86, 126, 5, 0)}


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], SCHEMA)
    assert remove_repeats(spark, docs.limit(0)).count() == 0
    assert [tuple(r) for r in remove_repeats(spark, docs).collect()] == [(1, 1, 0, "a")]
