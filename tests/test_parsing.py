"""Line parsing, request tagging, status policies and referer modes on small hand-built rows.

Every log line below is made up for the test; addresses come from documentation ranges.
"""

from __future__ import annotations

import math
import urllib.parse

import pytest
from pyspark.sql import functions as F

from mapwatch.functions.status import status_flags
from mapwatch.functions.text import shortest_decimal
from mapwatch.functions.urls import normalize_referer, with_service_columns
from mapwatch.sources.access import ACCESS_LINE_SCHEMA, parse_access_log, parse_combined_log

GOOD = (
    b'192.0.2.1 - - [09/Jan/2025:22:21:49 +0000] "GET /arcgis/rest/services/Radar/Base/MapServer/export?'
    b'bbox=1,2,3,4&f=image HTTP/1.1" 200 3219 "https://www.example.com/map?x=1" "Wget/1.21.4" "-"'
)


def lines_df(spark, rows):
    return spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in rows], ACCESS_LINE_SCHEMA)


def test_strict_parse_accepts_and_types_a_good_line(spark):
    row = parse_access_log(lines_df(spark, [("cdnlog-a-20250109-2200-e000.gz", 1, GOOD)])).collect()[0]
    assert row.accepted and row.ip == "192.0.2.1" and row.method == "GET" and row.status == 200
    assert row.nbytes == 3219 and row.referer == "https://www.example.com/map?x=1" and row.user_agent == "Wget/1.21.4"
    assert row.ts.strftime("%Y-%m-%d %H:%M:%S") == "2025-01-09 22:21:49"
    assert row.errors is False and row.raw_text is None


@pytest.mark.parametrize("line", [
    GOOD.replace(b"HTTP/1.1", b"HTTP/1.0"),
    GOOD.replace(b'"GET ', b'"DELETEME '),
    GOOD.replace(b" 200 3219 ", b" 200 - "),
    GOOD.replace(b"- - [", b"- bob ["),
    GOOD.replace(b"09/Jan/2025", b"31/Feb/2025"),
    GOOD[:60],
    b"",
])
def test_strict_parse_rejects_lines_outside_the_grammar(spark, line):
    row = parse_access_log(lines_df(spark, [("f-1-20250101-0000-e000", 1, line)])).collect()[0]
    assert row.accepted is False and row.ts is None and row.raw_text == line.decode()


def test_invalid_utf8_is_replaced_and_the_line_kept(spark):
    bad = GOOD.replace(b"www.example.com", b"www.ex\xffample.com")
    row = parse_access_log(lines_df(spark, [("f", 1, bad)])).collect()[0]
    assert row.accepted and "�" in row.referer


def test_copies_of_a_line_count_once_and_rejects_are_reported(spark):
    rows = [("f", 1, GOOD), ("f", 1, GOOD), ("f", 2, b"junk"), ("g", 1, GOOD)]
    out = parse_access_log(lines_df(spark, rows))
    assert out.count() == 3
    assert out.filter("accepted").count() == 2 and out.filter("not accepted").count() == 1


def test_combined_parse_is_lenient(spark):
    http10 = GOOD.replace(b"HTTP/1.1", b"HTTP/1.0").replace(b" 200 3219 ", b" 000 - ").replace(b"- - [", b"- bob [")
    row = parse_combined_log(lines_df(spark, [("f", 1, http10)])).collect()[0]
    assert row.status_text == "000" and row.status == 0 and row.nbytes == 0 and row.method == "GET"
    # Only the leading quote of the agent's first word is removed; a one-word agent keeps its closing quote.
    assert row.referer == "https://www.example.com/map?x=1" and row.agent_word == 'Wget/1.21.4"'
    short = parse_combined_log(lines_df(spark, [("f", 2, b"192.0.2.1 - - [09/Jan/2025:22:21:49 +0000] x")]))
    assert short.count() == 0


@pytest.mark.parametrize("path,expected", [
    ("/arcgis/rest/services/Radar/Base/MapServer/export", ("Radar", "Base", "MapServer", False, False)),
    ("/host.example.net/arcgis/services/Radar/Base/MapServer/WMSServer?REQUEST=GetMap", ("Radar", "Base", "MapServer", False, True)),
    ("/ARCGIS/REST/SERVICES/Radar/Base/mapserver/exportImage?f=image", ("Radar", "Base", "mapserver", True, False)),
    ("/arcgis/rest/services/Radar/Base/MapServer/export?f=json", ("Radar", "Base", "MapServer", False, False)),
    ("/arcgis/rest/services//Radar/Base/MapServer", (None, None, None, None, None)),
    ("/arcgis/rest/services/Radar?f=json", (None, None, None, None, None)),
])
def test_service_tags_and_map_draws(spark, path, expected):
    df = with_service_columns(spark.createDataFrame([(path,)], "path string"), F.col("path"))
    r = df.first()
    got = (r.folder, r.service, r.service_type, r.export_draw, r.wms_draw)
    if expected[0] is None:
        assert got[:3] == (None, None, None)
    else:
        assert got == expected


@pytest.mark.parametrize("policy,status,ok,err", [
    ("standard", 199, False, True), ("standard", 200, True, False), ("standard", 399, True, False), ("standard", 400, False, True),
    ("below_300", 0, False, True), ("below_300", 299, True, False), ("below_300", 300, False, True),
    ("health", 400, True, True), ("health", 401, False, True),
    ("server", 499, True, False), ("server", 500, False, True),
    ("replay", 0, True, False), ("replay", 400, False, True),
    ("forbidden", 403, False, True), ("forbidden", 404, True, False),
])
def test_status_policy_boundaries(spark, policy, status, ok, err):
    s, e = status_flags(F.col("s"), policy)
    r = spark.createDataFrame([(status,)], "s int").select(s.alias("ok"), e.alias("err")).first()
    assert (r.ok, r.err) == (ok, err)


def _query_mode(ref: str) -> str:
    p = urllib.parse.urlparse(ref)
    return ref if p.query == "" else f"{ref[:len(p.scheme)]}://{p.netloc}{p.path}"


REFERERS = [
    "-", "", "https://www.example.com/map", "https://www.example.com/map?x=1", "https://www.example.com/a;p?q=1#f",
    "HTTP://Example.COM/Path?q", "www.example.com/a?b=1", "https://www.example.com/?", "https://x.example/a/b;c/d?e=1",
    "ftp://files.example/x;type=a?y", "https://www.example.com/#frag?notquery", "mailto:a@example.com?subject=x",
    "https://www.example.com/apps?bbox=-90.7858,29.5362,-78.1682,38.8680&layers=radar",
]


def test_query_mode_matches_the_standard_url_parser_and_keeps_case(spark):
    df = spark.createDataFrame([(r,) for r in REFERERS], "r string")
    got = [row.n for row in df.select(normalize_referer(F.col("r"), "query").alias("n")).collect()]
    assert got == [_query_mode(r) for r in REFERERS]


def test_cut_and_geo_modes(spark):
    df = spark.createDataFrame([(REFERERS[-1],), ('https://e.example/a;b?c"d',), ("-",)], "r string")
    cut = [r.n for r in df.select(normalize_referer(F.col("r"), "cut").alias("n")).collect()]
    geo = [r.n for r in df.select(normalize_referer(F.col("r"), "geo").alias("n")).collect()]
    assert cut == ["https://www.example.com/apps", "https://e.example/a;b", "-"]
    assert geo == ["https://www.example.com/apps", "https://e.example/a", "-"]
    boxes = spark.createDataFrame([('"https://e.example/v/-90.7858,29.5362,-78.1682,38.8680/x"',)], "r string")
    assert boxes.select(normalize_referer(F.col("r"), "geo").alias("n")).first().n == "https://e.example/v//x"


def test_shortest_decimal_matches_python_repr(spark):
    values = [0.0005, 1e7, -90.0, 12345678.9, 1e-5, 0.1 + 0.2, -1.5e-7, 1e16, 1.2345e20, 123.456, 3.0, 1e15,
              -33.12345678901, math.pi * 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.s for r in df.select(shortest_decimal(F.col("d")).alias("s")).collect()]
    assert got == [repr(v) for v in values]
