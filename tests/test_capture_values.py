"""Captured reports, result files and service descriptions against results worked out by hand. All captures are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from mapwatch.functions.urls import query_params
from mapwatch.operators import  wms
from mapwatch.sources.captures import read_cdn_reports

AT = dt.datetime(2025, 3, 1, 10, 40)


def captured(spark, kind: str, *pages: tuple):
    """Captures numbered from 1 of (url, body) or (url, body, status)."""
    rows = [(n, kind, url, AT, status[0] if status else 200, body if body is None else body.encode()) for n, (url, body, *status) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, "capture_id long, kind string, url string, fetched_at timestamp, http_status int, body binary")


def test_parameters_of_a_path(spark):
    paths = ["/a?B=1&b=%41+c&&c&d=x=y&e=%zz", "/a", "/a?", "/a?x=1?y=2"]
    got = spark.createDataFrame([(p,) for p in paths], "path string").select(query_params(F.col("path"))).collect()
    assert [r[0] for r in got] == [{"b": ["1", "a c"], "c": [""], "d": ["x=y"], "e": ["%zz"]}, {}, {}, {"x": ["1?y=2"]}]


def test_cdn_report_rows(spark):
    lines = ['# Traffic report', '"Time","Hostname","Hits","Volume"', "# COLUMN_DEFINITION_END", "# ROW_DATA_START",
             "2025-03-01 10:00:00,maps.example.org,12,512 MB", "2025-03-01 11:00:00,maps.example.org,3,2 TB", "2025-03-01 12:00:00,tiles.example.org,1,7 XB",
             "2025-03-01 13:00:00,tiles.example.org,1,many GB", "# ROW_DATA_END", "2025-03-01 14:00:00,none.example.org,1,1 GB"]
    timeless = ["Hostname,Volume,Hits", "# COLUMN_DEFINITION_END", "# ROW_DATA_START", "maps.example.org,1048576 KB,4", "# ROW_DATA_END"]
    got = read_cdn_reports(captured(spark, "cdn_report", ("x", "\n".join(lines)), ("x", "\r\n".join(timeless)), ("x", None))).collect()
    at = lambda hour: dt.datetime(2025, 3, 1, hour)
    assert {tuple(r) for r in got} == {
        (1, 1, at(10), "maps.example.org", 12, 0.5), (1, 2, at(11), "maps.example.org", 3, 2048.0), (1, 3, at(12), "tiles.example.org", 1, None),
        (1, 4, at(13), "tiles.example.org", 1, None), (2, 1, None, "maps.example.org", 4, 1.0),
    }


def test_layers_to_probe(spark):
    layer = lambda name, title, crs="EPSG:4326", more="": f'<Layer><Name>{name}</Name><Title>{title}</Title><BoundingBox CRS="{crs}" minx="1.50" miny="-2" maxx="3e1" maxy="4"/>{more}</Layer>'
    body = "<C xmlns='urn:x'>" + layer(9, "Group", more=layer(0, "Ice") + layer(1, "State Boundary") + layer("ice", "Ice") + layer(2, "boundary") + layer(3, "Ice", "EPSG:3857")) + "</C>"
    url = "https://maps.example.org/arcgis/services/Sea/Ice/{}/WMSServer?request=GetCapabilities"
    pages = [(url.format("MapServer"), body), (url.format("MapServer"), body[:-4]), (url.format("ImageServer"), body, 503), (url.format("FeatureServer"), body)]
    got = wms.wms_layers(captured(spark, "capabilities", *pages)).collect()
    assert {tuple(r) for r in got} == {
        (1, "Sea/Ice/MapServer", 0, "-2.0,1.5,4.0,30.0", True), (1, "Sea/Ice/MapServer", 2, "-2.0,1.5,4.0,30.0", True),
        (2, "Sea/Ice/MapServer", -1, None, False), (3, "Sea/Ice/ImageServer", -1, None, False),
    }


def test_a_query_string_is_split_once_for_all_its_names(spark, capsys):
    paths = ["/a?X=1&x=%32&y=3+4&&z", "/a?x=%zz&=5", "/a?", "/a", None]
    params = spark.createDataFrame([(p,) for p in paths], "path string").select(query_params(F.col("path")).alias("p"))
    assert [r.p for r in params.collect()] == [
        {"x": ["1", "2"], "y": ["3 4"], "z": [""]}, {"x": ["%zz"], "": ["5"]}, {}, {}, {}]
    params.explain()
    assert capsys.readouterr().out.count("split(") == 1
