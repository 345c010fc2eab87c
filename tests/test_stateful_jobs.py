"""Incremental, streaming and merge jobs give the batch answer, also across stops and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from trailmark.functions.cleaning import utc_date
from trailmark.operators import conversion, sessions as sess, totals
from trailmark.operators.hits import clean_hits
from trailmark.plans.incremental import CurrentTotals, SessionRefresh
from trailmark.plans.reports import load_hits
from trailmark.sources.stored_table import StoredTable
from trailmark.sources.tables import read_visit_totals, read_web_hits
from trailmark.streaming import hit_streams


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_incremental_refresh_with_stop_and_rerun(spark, folder, scratch_dir):
    hits = load_hits(spark, folder)
    work = os.path.join(scratch_dir, "refresh")
    first = SessionRefresh(spark, work)
    done = first.ingest(hits, max_batches=7)
    assert len(done) == 7
    # After a stop, the table holds exactly the sessions of the hits received so far.
    cutoff = dt.datetime.combine(done[-1] + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    so_far = sess.session_metrics(hits.where(F.col("received_at") < F.lit(cutoff)))
    assert same_rows(rows_of(first.table()), rows_of(so_far))
    # Resume in a new object, then rerun everything: nothing is counted twice.
    again = SessionRefresh(spark, work)
    table = again.run(hits)
    rerun = SessionRefresh(spark, work).run(hits)
    expected = rows_of(sess.session_metrics(hits))
    assert same_rows(rows_of(table), expected)
    assert same_rows(rows_of(rerun), expected)


def _land(spark, folder, landing, days):
    hits = read_web_hits(spark, folder).withColumn("arrival_day", utc_date("received_at"))
    hits.where(F.col("arrival_day").isin(days)).drop("arrival_day").coalesce(1).write.mode("append").parquet(
        os.path.join(landing, f"part_{days[0].isoformat()}")
    )


def _arrival_days(spark, folder):
    rows = read_web_hits(spark, folder).select(utc_date("received_at").alias("d")).distinct().collect()
    return sorted(r[0] for r in rows)


@pytest.mark.parametrize("job", ["sessions", "channels", "hourly", "active"])
def test_streams_restart_to_the_batch_answer(spark, folder, scratch_dir, job):
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    days = _arrival_days(spark, folder)
    half = len(days) // 2
    _land(spark, folder, landing, days[:half])
    runner = {
        "sessions": hit_streams.streaming_session_metrics,
        "channels": hit_streams.streaming_channel_conversion,
        "hourly": hit_streams.streaming_hourly_page_hits,
        "active": hit_streams.streaming_active_sessions,
    }[job]
    runner(spark, landing, work, max_files_per_trigger=1).count()
    _land(spark, folder, landing, days[half:])
    got = rows_of(runner(spark, landing, work, max_files_per_trigger=1))
    hits = load_hits(spark, folder)
    t = F.timestamp_micros(F.unix_micros("visit_start_time") + F.col("hit_time_ms") * 1000)
    if job == "sessions":
        want = sess.session_metrics(hits)
    elif job == "channels":
        want = conversion.conversion_by_channel(sess.session_metrics(hits))
    elif job == "hourly":
        w = hits.where(F.col("pagePath_clean").isNotNull()).groupBy(F.window(t, "1 hour").alias("w"), "pagePath_clean")
        want = w.count().select("w.start", "w.end", "pagePath_clean", "count")
    else:
        w = hits.groupBy(F.window(t, "15 minutes", "5 minutes").alias("w"))
        want = w.agg(F.count_distinct("session_id"), F.count(F.lit(1))).select("w.start", "w.end", "*").drop("w")
    assert same_rows(got, rows_of(want))


def test_visit_totals_merge_is_order_and_batch_independent(spark, data_root):
    raw = read_visit_totals(spark, os.path.join(data_root, "odd"))
    at_once = rows_of(totals.latest_exports(raw))
    late_first = raw.where(F.col("exported_at") >= "2017-03-01")
    early = raw.where(F.col("exported_at") < "2017-03-01")
    current = totals.latest_exports(late_first)
    current = totals.merge_exports(current, early)
    # Merging the same batch again changes nothing.
    current = totals.merge_exports(current, early)
    assert same_rows(rows_of(current), at_once)


def test_session_refresh_takes_days_out_of_order_and_in_parts(spark, data_root, scratch_dir):
    """Each delivery adds hits; the table always equals the metrics over all hits delivered so far."""
    hits = load_hits(spark, os.path.join(data_root, "sf0.001"))
    day = F.to_date("received_at")
    first, second, third = [r[0] for r in hits.select(day.alias("d")).distinct().orderBy("d").limit(3).collect()]
    early = F.hour("received_at") < 12
    deliveries = [
        (day == first) | (day == third),
        (day == first) | (day == third) | ((day == second) & early),
        day.isin(first, second, third),
    ]
    for delivered in deliveries:
        received = hits.where(delivered)
        table = SessionRefresh(spark, os.path.join(scratch_dir, "parts")).run(received)
        assert same_rows(rows_of(table), rows_of(sess.session_metrics(received)))


def test_late_hits_are_dropped_by_their_own_arrival(spark, folder, scratch_dir):
    """The stream keeps exactly the hits that a batch filter keeps, however files fall into batches."""
    landing = os.path.join(scratch_dir, "landing")
    days = _arrival_days(spark, folder)
    for day in days[:6]:
        _land(spark, folder, landing, [day])
    hits = hit_streams.on_time(spark.read.option("recursiveFileLookup", True).parquet(landing))
    expected = clean_hits(hits).where("pagePath_clean IS NOT NULL").count()
    got = hit_streams.streaming_late_hit_drop(spark, landing + "/*", os.path.join(scratch_dir, "late"), 2)
    assert got.agg(F.sum("hits")).first()[0] == expected


def _files(folder):
    """Modification times of all data files below a folder, by path."""
    return {
        os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns
        for top, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }


def test_small_deliveries_leave_other_files_alone(spark, folder, scratch_dir):
    """New exports of one session rewrite its week; exports that are known rewrite nothing."""
    exports = read_visit_totals(spark, folder)
    path = os.path.join(scratch_dir, "totals")
    current = CurrentTotals(spark, path, "fullVisitorId string, visitId long, visitNumber long, visitStartTime long, visit_date string, "
        "device_category string, channel_group string, traffic_source string, traffic_medium string, hits long, pageviews long, "
        "bounces long, transactions long, revenue_usd double, exported_at timestamp")
    current.merge(exports)
    before = _files(path)
    assert len(before) > 20 and same_rows(rows_of(current.table()), rows_of(totals.latest_exports(exports)))
    current.merge(exports.limit(50))
    assert _files(path) == before
    one = exports.orderBy("fullVisitorId", "visitId").limit(1)
    later = one.withColumns({"exported_at": F.lit("2019-01-01").cast("timestamp"), "transactions": F.lit(None).cast("long")})
    later = spark.createDataFrame(later.collect(), later.schema)
    current.merge(later)
    after = _files(path)
    assert len(set(before.items()) - set(after.items())) == 1
    everything = totals.latest_exports(exports.unionByName(later))
    assert same_rows(rows_of(current.table()), rows_of(everything))


def test_deleted_hits_leave_the_session_table(spark, folder, scratch_dir):
    hits = load_hits(spark, folder)
    days = [r[0] for r in hits.select(utc_date("received_at").alias("d")).distinct().orderBy("d").limit(3).collect()]
    hits = hits.where(utc_date("received_at").isin(days))
    work = os.path.join(scratch_dir, "deletions")
    refresh = SessionRefresh(spark, work)
    assert refresh.ingest(hits) == days
    visitor = hits.where("fullVisitorId IS NOT NULL").orderBy("received_at").first().fullVisitorId
    left = hits.where(F.coalesce(F.col("fullVisitorId") != visitor, F.lit(True)) & (utc_date("received_at") != days[2]))
    assert days[2] in refresh.ingest(left)
    assert same_rows(rows_of(refresh.table()), rows_of(sess.session_metrics(left)))
    # The changed days are recorded as they are now, so nothing is left to do.
    assert SessionRefresh(spark, work).ingest(left) == []


def test_an_interrupted_replacement_is_finished(spark, scratch_dir):
    table = StoredTable(spark, scratch_dir + "/t", "a string")
    old = spark.createDataFrame([("x", 1), ("y", 2)], "a string, part long")
    table.replace([1, 2], old)
    # A run that ended after writing the new rows beside the table.
    spark.createDataFrame([("z", 2, None), (None, 2, True)], "a string, part long, filler boolean").write.parquet(table.staged)
    assert {tuple(r) for r in StoredTable(spark, scratch_dir + "/t", "a string").rows().collect()} == {("x", 1), ("z", 2)}
    table.replace([1], old.limit(0))
    assert [tuple(r) for r in table.rows().collect()] == [("z", 2)]


def test_channel_totals_are_right_after_every_batch(spark, folder, scratch_dir):
    """Sessions change their channel and outcome between batches; a repeated batch changes nothing."""
    write = hit_streams.keep_channel_totals(scratch_dir)
    hits = load_hits(spark, folder)
    received = None
    for batch_id, batch in enumerate(hits.randomSplit([0.4, 0.3, 0.3], seed=3)):
        # Every session that the batch touches, with all its hits so far, as the state store delivers it.
        received = batch if received is None else received.unionByName(batch)
        changed = received.join(batch.select("session_id").distinct(), "session_id", "left_semi")
        update = sess.session_metrics(changed).select("session_id", "channel", "converted")
        for _ in range(2):
            write(update, batch_id)
            want = conversion.conversion_by_channel(sess.session_metrics(received))
            assert same_rows(rows_of(hit_streams.channel_totals(spark, scratch_dir)), rows_of(want))
