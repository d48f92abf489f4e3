"""Rules at the edges: row numbers over many rows, fragments in parts, odd characters and banners.

All log lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from mapwatch.functions.text import regex_groups
from mapwatch.operators import joblogs, traffic
from mapwatch.operators.common import with_sequence
from mapwatch.sources import store

CATALOG = "folder string, service string, service_type string"


def _lines(spark, numbers, fragment="cdnlog-maps-20250302-1000-e001.gz"):
    raw = '198.51.100.7 - - [02/Mar/2025:10:00:{:02d} +0000] "GET /a HTTP/1.1" 200 5 "-" "x" "-"'
    return spark.createDataFrame(
        [(fragment, n, raw.format(n).encode()) for n in numbers], "fragment string, line_no int, line binary"
    )


def test_positions_have_no_gaps_over_a_million_rows(spark):
    n = 1_200_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    row = with_sequence(df, [F.col("k")]).agg(F.count("seq"), F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(row) == (n, n, 1, n)


def test_a_fragment_in_two_parts_counts_every_line_once(spark, scratch):
    target = os.path.join(scratch, "store")
    catalog = spark.createDataFrame([], CATALOG)
    for part in ([1, 2], [3, 4], [2, 3, 5]):
        store.ingest_fragments(spark, _lines(spark, part), catalog, target)
    total = store.read_rollups(spark, target).filter("rollup = 'client'").agg(F.sum("hits")).first()[0]
    assert total == 5


def test_groups_of_a_text_with_control_characters(spark):
    df = spark.createDataFrame([("a\u0001b=c",), ("ab=c",), ("\u0001",)], "t string")
    assert [r[0] for r in df.select(regex_groups(F.col("t"), "([^=]*)=(.*)", 2)).collect()] == [["a\u0001b", "c"], ["ab", "c"], None]


def test_a_run_ends_at_the_first_end_after_it_executed(spark):
    banner = "========== radar ingest {} 2025-03-02 {} =========="
    text = [banner.format("start", "10:00:00"), banner.format("end", "10:01:00"), "Executing at once", banner.format("end", "10:05:00")]
    rows = [("/data/logs/radar/cron-Sun1000.log", i + 1, line) for i, line in enumerate(text)]
    got = joblogs.job_intervals(spark.createDataFrame(rows, "path string, line_no int, line string")).collect()
    assert [(r.start, r.end) for r in got] == [(dt.datetime(2025, 3, 2, 10), dt.datetime(2025, 3, 2, 10, 5))]


def test_phrases_lose_all_surrounding_white_space(spark):
    refs = ["https://search.example.com/s?q=%09rain+radar%0A", "https://search.example.com/s?q=rain+radar", "https://other.example/?q=x"]
    got = traffic.search_terms(spark.createDataFrame([(r,) for r in refs], "referer string")).collect()
    assert [(r.phrase, r.hits) for r in got] == [("rain radar", 2)]


def test_lanes_carry_on_from_piece_to_piece(spark):
    draw, at = random.Random(2), dt.datetime(2025, 3, 2)
    runs = []
    for n in range(300):
        start = at + dt.timedelta(minutes=draw.randrange(2000) + 5000 * (n % 3))
        runs.append((f"job{n}", start, start + dt.timedelta(minutes=draw.choice([0, 5, 30, 300]))))
    runs += runs[:3]
    ended, expected = {}, []
    for start, end, job in sorted((s, e, j) for j, s, e in runs):
        lane = next((n for n in sorted(ended) if ended[n] < start), len(ended) + 1)
        ended[lane] = end
        expected.append((job, start, end, lane))
    df = spark.createDataFrame(runs, "job string, start timestamp, end timestamp")
    for rows in (45, 1000):
        got = joblogs.assign_lanes(df, rows).collect()
        assert sorted(tuple(r)[:4] for r in got) == sorted(expected) and {r.peak_lanes for r in got} == {len(ended)}
    assert joblogs.assign_lanes(df.limit(0)).count() == 0
