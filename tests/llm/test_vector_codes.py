"""Embedding codes against a plain search of all entries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmark.llm.vector_codes import SplitPointTree, compress_vectors, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in kept], np.float32).astype(np.float64) * 1024).astype(np.int64)
    pieces = whole.reshape(len(kept), parts, -1)
    books = pieces[:entries].copy()

    def assign():
        squares = ((pieces[:, None] - books[None]) ** 2).sum(3)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(parts):
            for entry in set(codes[:, part]):
                mine = pieces[codes[:, part] == entry, part]
                books[entry, part] = mine.sum(0) // len(mine)
    codes, errors = assign()
    return {r[0]: (list(c), e) for r, c, e in zip(kept, codes.tolist(), errors.sum(1).tolist())}, books.swapaxes(0, 1)


@pytest.mark.parametrize("spread", [3, 1000, 1 << 27])
def test_tree_finds_the_nearest_entry(spread):
    random = np.random.default_rng(spread)
    entries = random.integers(-spread, spread, (256, 4))
    entries[200:] = entries[:56]  # equally near entries
    queries = np.vstack([random.integers(-spread, spread, (3000, 4)), entries])
    want = squared_distances(queries, entries)
    entry, distance = SplitPointTree(entries).nearest(queries)
    assert (entry == want.argmin(1)).all() and (distance == want.min(1)).all()


def test_codes_equal_a_plain_search(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(9, 16))
    vectors = [(centres[i % 9] + random.normal(size=16) * 0.1).astype(np.float32).tolist() for i in range(900)]
    rows = [(i * 7 % 900, v, i % 3 or None) for i, v in enumerate(vectors)]
    # Vectors that are left out: missing, with a missing, an undefined and an infinite component.
    rows += [(-1, None, 1), (-2, [None, *vectors[0][1:]], 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, 1)]
    rows += [(2000, vectors[3], 1), (2001, vectors[3], None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"codes": F.lit("x"), "a.b": F.lit(1), "entry": F.lit(2)})
    coded, books = compress_vectors(spark, table, keep=("label",))
    want, want_books = plain_codes(rows)
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == want
    assert (books == want_books).all()


def test_small_and_empty_tables(spark):
    few = [(3, [1.0, 2.0, 3.0, 4.0], 1), (4, [1.0, 2.0, 3.0, 4.5], 1), (4, [1.0, 2.0, 3.0, 4.5], 1)]
    coded, books = compress_vectors(spark, spark.createDataFrame(few, SCHEMA))
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == [
        (3, [0, 0, 0, 0], 0), (4, [0, 0, 0, 1], 0), (4, [0, 0, 0, 1], 0)
    ]
    assert books.shape == (4, 3, 1)
    coded, books = compress_vectors(spark, spark.createDataFrame([(1, None, 1)], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="one length"):
        compress_vectors(spark, spark.createDataFrame([*few, (9, [1.0] * 8, 1)], SCHEMA))
