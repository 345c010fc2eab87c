"""Table reads add nothing to the scan."""

from __future__ import annotations

import os

from trailmark.sources.tables import read_table


def test_reading_a_table_does_not_shuffle(spark, scratch_dir):
    spark.range(0, 1000).coalesce(1).write.parquet(os.path.join(scratch_dir, "one.parquet"))
    df = read_table(spark, scratch_dir, "one")
    assert df.count() == 1000
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
