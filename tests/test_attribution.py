"""Touch attribution and path exits against plain Python over small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests.helpers import rows_of, same_rows
from trailmark.operators import journeys, markov


def _touches_by_hand(rows):
    by_visitor = {}
    for v, sid, start, channel, converted in rows:
        if channel is not None:
            by_visitor.setdefault(v, []).append(((start, sid), channel, converted))
    first, last, channels = Counter(), Counter(), set()
    for sessions in by_visitor.values():
        sessions.sort()
        channels.update(c for _, c, _ in sessions)
        conv = [c for _, c, ok in sessions if ok]
        if conv:
            first[sessions[0][1]] += 1
            last[conv[0]] += 1
    total = sum(first.values())
    return [
        (c, first[c], last[c], first[c] / total if total else None, last[c] / total if total else None)
        for c in channels
    ]


def test_path_exit_attribution_small_case(spark):
    # Session a: /x /y /x /y (ends with x->y); b: /x /y /z; c: /x /y /y (ends with a self pair).
    rows = [
        ("a", 1, "/x"), ("a", 2, "/y"), ("a", 3, "/x"), ("a", 4, "/y"),
        ("b", 1, "/x"), ("b", 2, "/y"), ("b", 3, "/z"),
        ("c", 1, "/x"), ("c", 2, "/y"), ("c", 2, "/y"),
        ("d", 1, "/z"), ("d", 2, None),
    ]
    hits = spark.createDataFrame(rows, "session_id string, hitNumber long, pagePath_clean string")
    got = rows_of(journeys.path_exit_attribution(hits))
    want = [
        ("/x", "/y", 3, 1, round(1 / 3, 9)),
        ("/y", "/x", 1, 0, 0.0),
        ("/y", "/z", 1, 1, 1.0),
        ("/y", "/y", 1, 1, 1.0),
    ]
    assert same_rows(got, want)


def test_removal_effects_of_a_small_chain(spark):
    # Made-up journeys: all start with A; of ten, three convert there and four go on to B, where half convert.
    # P(conversion) is 0.3 + 0.4 * 0.5 = 0.5; without A it is 0, without B it is 0.3.
    edges = [
        (markov.START, "A", 10), ("A", "B", 4), ("A", markov.CONVERSION, 3), ("A", markov.NO_CONVERSION, 3),
        ("B", markov.CONVERSION, 2), ("B", markov.NO_CONVERSION, 2),
    ]
    chain = spark.createDataFrame(edges, "from_state string, to_state string, count long")
    got = {r.channel: (r.removal_effect, r.conversion_share) for r in markov.channel_removal_attribution(chain).collect()}
    assert got == {"A": pytest.approx((1.0, 1 / 1.4)), "B": pytest.approx((0.4, 0.4 / 1.4))}
