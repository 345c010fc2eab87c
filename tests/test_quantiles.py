"""Distributed exact quantiles equal Spark's exact percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from trailmark.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(6):
        # Group 0 is hot; values repeat so many rows share a rank range.
        for _ in range(4000 if g == 0 else rnd.randint(1, 40)):
            rows.append((f"g{g}", rnd.choice([None, float(rnd.randint(0, 50)), rnd.random() * 100]), rnd.randint(1, 3)))
    rows.append(("only_null", None, 1))
    rows += [(None, float(x), 1) for x in (5, 1, 3)]
    return spark.createDataFrame(rows, "g string, v double, w long").repartition(7)


@pytest.mark.parametrize("qs", [[0.5], [0.0, 0.25, 0.5, 0.75, 1.0], [0.1, 0.9]])
def test_equal_to_percentile(values, qs):
    got = rows_of(exact_quantiles(values, ["g"], "v", qs))
    want_df = values.where(F.col("v").isNotNull()).groupBy("g").agg(
        F.count("v").alias("n"), *[F.percentile("v", F.lit(q)).alias(f"q{i}") for i, q in enumerate(qs)]
    )
    assert same_rows(got, rows_of(want_df))


def test_weighted_and_global(values):
    got = rows_of(exact_quantiles(values, [], "v", [0.5, 0.75], weight="w"))
    want = values.where(F.col("v").isNotNull()).agg(
        F.sum("w").alias("n"),
        F.percentile("v", F.lit(0.5), F.col("w")).alias("q0"),
        F.percentile("v", F.lit(0.75), F.col("w")).alias("q1"),
    )
    assert got == rows_of(want)
