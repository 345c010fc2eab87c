"""Keeping tables of sessions current as hits and exports arrive.

Both tables are partitioned by the week in which a visit began. What arrives
mostly concerns recent visits, so a delivery rewrites a few weeks and leaves
the files of all others alone.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.cleaning import utc_date
from trailmark.operators.hits import clean_hits
from trailmark.operators.session_state import STATE_COLUMNS, finalize, merge_states, partial_state
from trailmark.operators.totals import SESSION_KEY, VISIT_TOTALS_COLUMNS, latest_exports, merge_exports
from trailmark.plans.reports import SESSION_METRICS_BUILD_SQL
from trailmark.session import run_folder, written_once
from trailmark.sources.stored_table import StoredTable, read_if_written, stored_parts, visit_period
from trailmark.sources.tables import read_visit_totals, read_web_hits

ORDER_KEY = "struct<o1: boolean, o2: long, o3: boolean, o4: string>"
STATE_SCHEMA = (
    "session_id string, pages_viewed long, page_set array<string>, exit_count long, transactions double, "
    f"session_duration double, device_first struct<k: {ORDER_KEY}, v: string>, "
    f"channel_first struct<k: {ORDER_KEY}, v: string>, new_first struct<k: {ORDER_KEY}, v: boolean>"
)
SESSION_SCHEMA = (
    "session_id string, pages_viewed long, unique_pages long, exit_count long, transactions double, "
    "session_duration double, device string, channel string, new_user boolean, is_bounce boolean, "
    "converted boolean, has_loop boolean, depth_group string"
)


def session_period() -> Column:
    """The partition of a session, from the visit id that ends its key."""
    return visit_period(F.regexp_extract("session_id", r"_(-?\d+)$", 1).try_cast("long"))


class SessionRefresh:
    """A session metrics table maintained from daily batches of hits, kept in `work_dir`.

    A batch is a UTC day of `received_at`. It is reduced to the state of each
    session it touches (see `trailmark.operators.session_state`), and the states
    of all batches are kept. A session's row is made anew from its states when
    one of them changes, so a late hit changes the whole row, not only a sum.

    States are stored by batch, and a batch is recorded only after both tables
    are written. A rerun replaces what it wrote before, so a stop at any point
    neither loses nor double-counts a hit. Days may come in any order. A day
    whose number of hits or newest arrival is no longer the recorded one is taken
    again whole, and what it no longer holds leaves the table.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.processed = os.path.join(work_dir, "processed")
        self.states = StoredTable(spark, os.path.join(work_dir, "states"), f"batch_day date, {STATE_SCHEMA}")
        self.sessions = StoredTable(spark, os.path.join(work_dir, "sessions"), SESSION_SCHEMA)

    def processed_days(self) -> dict[dt.date, tuple]:
        """The latest record of each day: its number of hits and newest arrival."""
        marks = read_if_written(self.spark, self.processed)
        if marks is None:
            return {}
        latest = marks.groupBy("batch_day").agg(F.max_by(F.struct("hits", "newest"), "run").alias("m"))
        return {r.batch_day: tuple(r.m) for r in latest.collect()}

    def ingest(self, hits: DataFrame, max_batches: int | None = None, since: dt.datetime | None = None) -> list[dt.date]:
        """Merge new, changed and emptied days (oldest first) into the tables and record them.

        `max_batches` stops after that many days, as a stop would; the next call
        resumes with the following day. With `since` (midnight, UTC) only hits
        that arrived from then on are read, and earlier days count as unchanged.
        """
        day = utc_date("received_at")
        done = self.processed_days()
        if since:
            hits = hits.where(F.col("received_at") >= F.lit(since))
            done = {d: size for d, size in done.items() if d >= since.date()}
        sizes = hits.groupBy(day.alias("day")).agg(F.count("*").alias("hits"), F.max("received_at").alias("newest"))
        found = {r.day: (r.hits, r.newest) for r in sizes.where("day IS NOT NULL").collect()}
        found |= {d: (0, None) for d, size in done.items() if d not in found and size[0]}
        pending = sorted(d for d in found if done.get(d) != found[d])[:max_batches]
        if not pending:
            return []
        first = dt.datetime.combine(pending[0], dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(pending[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        batch = hits.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(end)))
        batch = batch.withColumn("batch_day", day).where(F.col("batch_day").isin(pending))
        new = partial_state(batch, by=("batch_day",)).withColumn("part", session_period())
        new = written_once(new.select("batch_day", *STATE_COLUMNS, "part"), "session-states")
        same_days = F.col("batch_day").isin(pending)
        parts = sorted({*stored_parts(new), *stored_parts(self.states.rows().where(same_days))})
        self.states.replace(parts, self.states.rows(parts).where(~same_days).unionByName(new))
        merged = finalize(merge_states(self.states.rows(parts)))
        self.sessions.replace(parts, merged.withColumn("part", session_period()))
        run = dt.datetime.now(dt.timezone.utc).timestamp()
        marks = [(run, d, *found[d]) for d in pending]
        marks = self.spark.createDataFrame(marks, "run double, batch_day date, hits long, newest timestamp")
        marks.coalesce(1).write.mode("append").parquet(self.processed)
        return pending

    def table(self) -> DataFrame:
        """The session metrics table over every recorded batch."""
        return self.sessions.rows().drop("part")

    def run(self, hits: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Merge pending days and return the current table."""
        self.ingest(hits, max_batches)
        return self.table()


def incremental_session_refresh(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Session metrics kept current over daily batches of the folder's hits."""
    work_dir = work_dir or run_folder(spark, "incremental_session_refresh", folder)
    hits = clean_hits(read_web_hits(spark, folder))
    return SessionRefresh(spark, work_dir).run(hits)


# After the last batch the table equals the session metrics over all hits.
INCREMENTAL_SESSION_REFRESH_SQL = SESSION_METRICS_BUILD_SQL


class CurrentTotals:
    """The latest export of every session, stored in `path` and merged as exports arrive."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.stored = StoredTable(spark, path, schema)

    def merge(self, exports: DataFrame) -> None:
        """Insert new sessions and replace those that are exported later than what is stored.

        Deliveries may come in any order and more than once; older exports and
        repeated ones change nothing and rewrite nothing.
        """
        latest = latest_exports(exports).withColumn("part", visit_period(F.col("visitId")))
        latest = written_once(latest, "latest-exports")
        known = self.stored.rows(stored_parts(latest)).select(*SESSION_KEY, F.col("exported_at").alias("known_at"))
        newer = latest.join(known, list(SESSION_KEY), "left").where("known_at IS NULL OR exported_at > known_at")
        parts = stored_parts(newer)
        touched = latest.where(F.col("part").isin(parts))
        merged = merge_exports(self.stored.rows(parts), touched).withColumn("part", visit_period(F.col("visitId")))
        self.stored.replace(parts, merged)

    def table(self) -> DataFrame:
        return self.stored.rows().select(*VISIT_TOTALS_COLUMNS)


def visit_totals_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the folder's exported session summaries into the stored table of latest exports."""
    exports = read_visit_totals(spark, folder)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in exports.schema)
    current = CurrentTotals(spark, table_dir or run_folder(spark, "visit_totals", folder), schema)
    current.merge(exports)
    return current.table()


VISIT_TOTALS_UPSERT_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId "
    "ORDER BY exported_at DESC) AS rn FROM (SELECT DISTINCT * FROM visit_totals)) WHERE rn = 1"
)
