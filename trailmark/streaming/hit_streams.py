"""Structured Streaming jobs over hits landed as files in arrival order.

Hits are read with the file source from a landing folder, oldest files
first, a bounded number of files per micro-batch. Each job is a streaming
aggregation in update mode: Spark keeps the per-key state in its state store
and checkpoint, and every micro-batch delivers the new state of the keys it
changed to `foreachBatch`.

Session-level jobs merge these into a stored table, so it is current after every
micro-batch. They keep no watermark, because a hit for a session may arrive weeks
late and must still count; their state is one small row per session.

Event-time window jobs write them to a changelog folder of the micro-batch
(`batch_id=<n>`). A replay after a restart rewrites exactly that folder, so the
changelog holds no duplicates; the current table is the newest changelog row of
each key. Their watermark equals the lateness they accept, which also bounds
their state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.cleaning import event_time, visit_start_time
from trailmark.functions.ordering import hit_order_key
from trailmark.operators.hits import clean_hits
from trailmark.operators.session_state import finalize, partial_state
from trailmark.plans.incremental import SESSION_SCHEMA, session_period
from trailmark.schema import HIT_SCHEMA
from trailmark.session import written_once
from trailmark.sources.stored_table import StoredTable, stored_parts

DELIVERED_SCHEMA = T.StructType(HIT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)])


def read_hit_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 30) -> DataFrame:
    """Delivered hits from Parquet files landed under `landing`, oldest files first."""
    return (
        spark.readStream.schema(DELIVERED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def start_query(
    agg: DataFrame, work_dir: str, name: str, write: Callable[[DataFrame, int], None] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Run an update-mode aggregation, checkpointed in `<work_dir>/checkpoint`.

    Each micro-batch goes to `write`, by default to a changelog in `<work_dir>/changes`.
    """
    writer = (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(write or _changelog_writer(os.path.join(work_dir, "changes")))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_rows(spark: SparkSession, work_dir: str, keys: list[str]) -> DataFrame:
    """The newest changelog row of every key (the current result of the stream)."""
    changes = spark.read.parquet(os.path.join(work_dir, "changes"))
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("r")
    )
    return latest.select(*keys, *[F.col("r").getField(c).alias(c) for c in values])


def _run(agg: DataFrame, work_dir: str, name: str, write: Callable[[DataFrame, int], None] | None = None) -> None:
    query = start_query(agg, work_dir, name, write)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- per-session state -------------------------------------------------------


def _replace_sessions(table: StoredTable, updated: DataFrame, parts: list[int]) -> None:
    """Put the updated sessions in place of the stored ones; other weeks keep their files."""
    table.replace(parts, table.rows(parts).join(updated, "session_id", "left_anti").unionByName(updated))


def merge_sessions(path: str) -> Callable[[DataFrame, int], None]:
    """A writer that keeps a session metrics table in `path` current.

    Updates hold a session's whole state, so a replayed micro-batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch.sparkSession, path, SESSION_SCHEMA)
        updated = written_once(finalize(batch).withColumn("part", session_period()), "session-updates")
        _replace_sessions(table, updated, stored_parts(updated))

    return write


def streaming_session_metrics(spark: SparkSession, landing: str, work_dir: str, max_files_per_trigger: int = 30) -> DataFrame:
    """Session metrics maintained from the hit stream; returns the table after all landed files."""
    states = partial_state(clean_hits(read_hit_stream(spark, landing, max_files_per_trigger)))
    path = os.path.join(work_dir, "sessions")
    _run(states, work_dir, "session_metrics", merge_sessions(path))
    return StoredTable(spark, path, SESSION_SCHEMA).rows().drop("part")


def channel_outcome_updates(stream: DataFrame) -> DataFrame:
    """Streaming channel (first non-null in hit order) and outcome of each session."""
    hits = clean_hits(stream)
    chan = F.col("channel_group")
    first = F.min(F.when(chan.isNotNull(), F.struct(hit_order_key().alias("k"), chan.alias("v"))))
    return hits.groupBy("session_id").agg(first.getField("v").alias("channel"), (F.max("transactions") > 0).alias("converted"))


OUTCOME_SCHEMA = "session_id string, channel string, converted boolean"
TOTALS_SCHEMA = "channel string, non_converted long, converted_count long, batch_id long"


def _counted(outcomes: DataFrame, sign: int) -> DataFrame:
    """What each session adds to the totals of its channel, or takes away from them."""
    known = outcomes.where("channel IS NOT NULL")
    won = F.col("converted").cast("long")
    return known.select("channel", ((1 - won) * sign).alias("non_converted"), (won * sign).alias("converted_count"))


def keep_channel_totals(work_dir: str) -> Callable[[DataFrame, int], None]:
    """A writer that keeps the outcome of each session and the totals of each channel current.

    What a changed session contributed before is taken away from the totals, and
    its new contribution is added. Totals carry the number of the micro-batch they
    include and are written before the sessions. So a micro-batch that is replayed
    finds either the old sessions or totals that it need not touch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sessions = StoredTable(spark, os.path.join(work_dir, "sessions"), OUTCOME_SCHEMA)
        totals = StoredTable(spark, os.path.join(work_dir, "totals"), TOTALS_SCHEMA)
        updated = written_once(batch.withColumn("part", session_period()), "outcome-updates")
        parts = stored_parts(updated)
        before = totals.rows()
        if before.where(F.col("batch_id") >= batch_id).isEmpty():
            replaced = sessions.rows(parts).join(updated, "session_id", "left_semi")
            changes = _counted(updated, 1).unionByName(_counted(replaced, -1))
            sums = [F.sum(c).alias(c) for c in ("non_converted", "converted_count")]
            after = before.select(*changes.columns).unionByName(changes).groupBy("channel").agg(*sums)
            totals.replace([0], after.withColumns({"batch_id": F.lit(batch_id), "part": F.lit(0)}))
        _replace_sessions(sessions, updated, parts)

    return write


def channel_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Conversion by channel as of the last micro-batch."""
    totals = StoredTable(spark, os.path.join(work_dir, "totals"), TOTALS_SCHEMA).rows()
    n = F.col("non_converted") + F.col("converted_count")
    rates = totals.where(n > 0).withColumn("conversion_rate", F.col("converted_count") / n)
    return rates.select("channel", "non_converted", "converted_count", "conversion_rate").orderBy(F.desc("conversion_rate"), "channel")


def streaming_channel_conversion(spark: SparkSession, landing: str, work_dir: str, max_files_per_trigger: int = 30) -> DataFrame:
    """Channel conversion kept up to date by the hit stream; returns it after all landed files."""
    outcomes = channel_outcome_updates(read_hit_stream(spark, landing, max_files_per_trigger))
    _run(outcomes, work_dir, "channel_outcome", keep_channel_totals(work_dir))
    return channel_totals(spark, work_dir)


# --- event-time windows ----------------------------------------------------


def _with_event_time(stream: DataFrame) -> DataFrame:
    hits = clean_hits(stream)
    return hits.withColumn("event_time", event_time("visit_start_time", "hit_time_ms"))


def hourly_page_hit_updates(stream: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Hits per page in one-hour event-time windows, accepting hits up to `lateness` late."""
    hits = _with_event_time(stream).where(F.col("pagePath_clean").isNotNull()).withWatermark("event_time", lateness)
    agg = hits.groupBy(F.window("event_time", "1 hour").alias("w"), "pagePath_clean").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pagePath_clean", "hits"
    )


def streaming_hourly_page_hits(
    spark: SparkSession, landing: str, work_dir: str, lateness: str = "31 days", max_files_per_trigger: int = 30
) -> DataFrame:
    """Hourly page hits from the hit stream; with the default lateness no hit is dropped."""
    _run(hourly_page_hit_updates(read_hit_stream(spark, landing, max_files_per_trigger), lateness), work_dir, "hourly_pages")
    return latest_rows(spark, work_dir, ["window_start", "pagePath_clean"]).select(
        "window_start", "window_end", "pagePath_clean", "hits"
    )


def on_time(stream: DataFrame, hours: int = 2) -> DataFrame:
    """Hits that arrived at most `hours` after they happened."""
    happened = event_time(visit_start_time("visitStartTime"), "hit_time_ms")
    return stream.where(F.col("received_at") <= happened + F.expr(f"INTERVAL {hours} HOURS"))


def streaming_late_hit_drop(spark: SparkSession, landing: str, work_dir: str, max_files_per_trigger: int = 30) -> DataFrame:
    """Hourly page hits without hits that arrived more than two hours late.

    Each hit is judged by its own arrival, so the result doesn't depend on how
    files fall into micro-batches; the watermark only bounds the state.
    """
    hits = on_time(read_hit_stream(spark, landing, max_files_per_trigger))
    _run(hourly_page_hit_updates(hits, "2 hours"), work_dir, "hourly_pages")
    return latest_rows(spark, work_dir, ["window_start", "pagePath_clean"]).select(
        "window_start", "window_end", "pagePath_clean", "hits"
    )


def active_session_updates(stream: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Hits per session in 15-minute windows sliding every 5 minutes."""
    hits = _with_event_time(stream).withWatermark("event_time", lateness)
    agg = hits.groupBy(F.window("event_time", "15 minutes", "5 minutes").alias("w"), "session_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "session_id", "hits")


def streaming_active_sessions(spark: SparkSession, landing: str, work_dir: str, max_files_per_trigger: int = 30) -> DataFrame:
    """Exact distinct active sessions and hits per sliding window, from the hit stream."""
    _run(active_session_updates(read_hit_stream(spark, landing, max_files_per_trigger)), work_dir, "active_sessions")
    per_session = latest_rows(spark, work_dir, ["window_start", "session_id"])
    return per_session.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("active_sessions"), F.sum("hits").alias("hits")
    )
