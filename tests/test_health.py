"""Health, usage and retention jobs on small rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from mapwatch.operators import  traffic

START = datetime(2025, 1, 1)


def test_leading_referers_keep_refused_days_as_zero(spark):
    rows = [
        (datetime(2025, 1, 1, 9), "http://a.example/p?x=1", 403), (datetime(2025, 1, 2, 9), "http://a.example/p?x=2", 200),
        (datetime(2025, 1, 2, 9), "-", 200), (datetime(2025, 1, 2, 9), "-", 404), (datetime(2025, 1, 1, 9), "http://b.example/", 200),
    ]
    daily = traffic.unrefused_referer_hits(spark.createDataFrame(rows, "ts timestamp, referer string, status int"))
    assert {tuple(r) for r in traffic.leading_referer_history(daily).collect()} == {
        (date(2025, 1, 1), "http://a.example/p", 0), (date(2025, 1, 2), "http://a.example/p", 1), (date(2025, 1, 2), "-", 2),
    }
