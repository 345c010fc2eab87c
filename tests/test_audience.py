"""Audience, conversion and revenue over time on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from trailmark.operators.conversion import conversion_change_drivers
from trailmark.operators.totals import VISIT_TOTALS_COLUMNS, revenue_as_known

HIT = (
    "session_id string, fullVisitorId string, visit_start_time timestamp, channel_group string, transactions double, hitNumber long, "
    "pagePath_clean string, isExit boolean, hit_time_seconds double, device_category string, is_new_visitor boolean"
)


def _hit(visitor, day, channel="A", won=0.0, page="/a"):
    start = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return f"{visitor}_{day}", visitor, start, channel, won, 1, page, False, 0.0, "mobile", True


def test_effects_add_up_to_the_change(spark):
    chance = random.Random(1)
    rows = [
        _hit(f"v{i}", chance.choice([1, 60]), chance.choice("AB"), float(chance.random() < 0.4), chance.choice(["/a", None])) for i in range(400)
    ]
    hits = spark.createDataFrame(rows, HIT)
    got = {r.segment: r for r in conversion_change_drivers(hits, "2017-02-01", min_share=0.0).collect()}

    def rate(day):
        won = [r[4] for r in rows if (r[0].split("_")[1] == str(day))]
        return sum(won) / len(won)

    for names in (("channel",), ("channel", "depth_group"), ("device", "channel", "new_user", "has_loop", "depth_group")):
        parts = [r for s, r in got.items() if tuple(p.split("=")[0] for p in s.split(" & ")) == names]
        assert len(parts) > 1 and sum(r.mix_effect + r.rate_effect for r in parts) == pytest.approx(rate(60) - rate(1))
    assert "channel=A & depth_group=(null)" in got
    assert conversion_change_drivers(hits, "2015-01-01").count() == 0


def test_revenue_as_of_an_age(spark):
    start = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)

    def export(visitor, day, transactions, revenue, channel="A"):
        row = dict.fromkeys(VISIT_TOTALS_COLUMNS) | {"fullVisitorId": visitor, "visitId": 1, "visitStartTime": int(start.timestamp())}
        return tuple((row | {"channel_group": channel, "transactions": transactions, "revenue_usd": revenue, "exported_at": start + dt.timedelta(days=day)}).values())

    text = ("fullVisitorId", "visit_date", "device_category", "channel_group", "traffic_source", "traffic_medium")
    kinds = dict.fromkeys(text, "string") | {"revenue_usd": "double", "exported_at": "timestamp"}
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in VISIT_TOTALS_COLUMNS)
    rows = [export("a", 2, 1, 10.0, "old"), export("a", 2, 1, 10.0, "old"), export("a", 8, 2, 30.0), export("b", 3, 1, 10.0), export("b", 40, None, None)]
    got = revenue_as_known(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("A", 2, 2, 1, 1, 10.0, 30.0, 10 / 30), ("A", 7, 2, 2, 2, 20.0, 30.0, 20 / 30), ("A", 30, 2, 2, 3, 40.0, 30.0, 40 / 30)
    ]
