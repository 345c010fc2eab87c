"""Erasing visitors who ask for it from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators import hits as hit_ops, sessions as sess
from trailmark.operators.totals import latest_exports
from trailmark.plans.incremental import session_period
from trailmark.schema import MISSING_ID_TEXT
from trailmark.sources.stored_table import StoredTable, stored_parts, visit_period


def store(spark: SparkSession, path: str, rows: DataFrame) -> StoredTable:
    """Write `rows` as a stored table by week of visit; they need a `visitId` or a `session_id`."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    period = visit_period(F.col("visitId")) if "visitId" in rows.columns else session_period()
    rows = rows.withColumn("part", period)
    table = StoredTable(spark, path, schema)
    table.replace_all(rows)
    return table


def store_visit_tables(spark: SparkSession, folder: str, raw_hits: DataFrame, exports: DataFrame) -> dict[str, StoredTable]:
    """Store cleaned hits, session metrics, session paths and the latest exports below `folder`."""
    hits = store(spark, f"{folder}/hits", hit_ops.clean_hits(raw_hits))
    cleaned = hits.rows().drop("part")
    return {
        "hits": hits,
        "session_metrics": store(spark, f"{folder}/session_metrics", sess.session_metrics(cleaned)),
        "paths": store(spark, f"{folder}/paths", sess.session_paths(cleaned)),
        "visit_totals": store(spark, f"{folder}/visit_totals", latest_exports(exports)),
    }


def erase_visitors(spark: SparkSession, requests: DataFrame, tables: dict[str, StoredTable]) -> DataFrame:
    """Remove all rows of the requested visitors; returns dataset, rows_before, rows_erased and rows_after.

    `requests` has one column, `fullVisitorId`. Ids are compared exactly, and rows
    without a visitor stay. In tables without that column a row belongs to the
    visitor that its `session_id` begins with.

    Only weeks with a requested visitor are rewritten. The files they replace are
    deleted and no copy is kept, so afterwards no file of a table holds an erased
    visitor. Repeated requests and those for unknown visitors change nothing.
    """
    asked = requests.select(F.col("fullVisitorId").alias("_visitor")).where("_visitor IS NOT NULL").distinct()
    report = []
    for name, table in tables.items():
        rows = table.rows()
        if "fullVisitorId" in rows.columns:
            visitor = F.col("fullVisitorId")
        else:
            visitor = F.nullif(F.regexp_replace("session_id", "_[^_]*$", ""), F.lit(MISSING_ID_TEXT))
        rows = rows.withColumn("_visitor", visitor)
        before = rows.count()
        parts = stored_parts(rows.join(asked, "_visitor", "left_semi"))
        left = rows.where(F.col("part").isin(parts)).join(asked, "_visitor", "left_anti")
        table.replace(parts, left)
        after = table.rows().count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "dataset string, rows_before long, rows_erased long, rows_after long")
