"""Campaign tags: reading parameters from addresses, and which session belongs to which campaign."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailmark.functions.urls import query_parameter
from trailmark.operators.totals import campaign_performance


def test_parameters_of_addresses(spark):
    cases = {
        "/a?x=1&utm_campaign=spring+sale&utm_campaign=other": "spring sale",
        "/a?utm_campaign=&utm_campaign=second": "second",
        "/a?utm_campaign=a%2Bb%26c%3d#utm_campaign=no": "a+b&c=",
        "/a?utm_campaign=caf%C3%A9%20%F0%9F%98%80": "café 😀",
        "/a?utm_campaign=100%&b": "100%",
        "/a?utm_campaign=%zz%2%41%E9%C3": "%zz%2A%E9%C3",
        "/a?utm_campaign=%C0%80%ED%A0%80%2541\x01": "%C0%80%ED%A0%80%41\x01",
        "/a?x=?utm_campaign=1&utm_campaign=a=b?c": "a=b?c",
        "/a?UTM_CAMPAIGN=x&my_utm_campaign=y&utm_campaign": None,
        "/a#b?utm_campaignx=1": None,
        "/a&utm_campaign=x": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.v for r in rows.select("url", query_parameter(F.col("url"), "utm_campaign").alias("v")).collect()}
    assert got == cases


def test_a_session_belongs_to_its_first_campaign(spark):
    hits = spark.createDataFrame(
        [
            ("1", 1, 2, "/?utm_campaign=late"), ("1", 1, 1, "/?utm_campaign=b"), ("1", 1, 1, "/?utm_campaign=a"),
            ("1", 1, 1, "/?utm_campaign=a"), ("2", 1, None, "/?utm_campaign=b"), ("2", 1, 9, "/?utm_campaign=a"),
            ("3", 1, None, "/?utm_campaign=b"), ("4", 1, 1, "/plain"), ("5", 1, 1, "/?utm_campaign=a"), (None, 1, 1, "/?utm_campaign=a"),
        ],
        "fullVisitorId string, visitId long, hitNumber long, pagePath string",
    )
    current = spark.createDataFrame(
        [("1", 1, 1, 10.0), ("2", 1, None, None), ("3", 1, 2, float("nan")), ("4", 1, 1, 5.0)],
        "fullVisitorId string, visitId long, transactions long, revenue_usd double",
    )
    assert {tuple(r) for r in campaign_performance(hits, current).collect()} == {("a", 2, 1, 10.0, 5.0), ("b", 1, 1, 0.0, 0.0)}
