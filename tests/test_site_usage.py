"""Rate control trials, layer demand and metadata changes against plain Python. All rows built here are made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from mapwatch.operators import traffic, wms
from mapwatch.operators.rate_control import rate_control_trial
from mapwatch.plans import access, inputs, operations
from mapwatch.session import read_table

START = dt.datetime(2025, 3, 1, 23, 50)
REQUEST = "fragment string, line_no int, ts timestamp, ip string, errors boolean, nbytes long"


def blocked(rows: list[tuple], burst: int, average: int, block: int) -> dict[str, tuple]:
    """Each client's requests, one after another, through the control."""
    found = {}
    by_ip = collections.defaultdict(list)
    for fragment, line, ts, ip, errors, nbytes in rows:
        by_ip[ip].append((int(ts.replace(tzinfo=dt.timezone.utc).timestamp()), fragment, line, errors, nbytes))
    for ip, own in by_ip.items():
        seen, start, blocks, first, refused = collections.Counter(), None, 0, None, []
        for t, _, _, errors, nbytes in sorted(own):
            seen.update([(5, t // 5), (120, t // 120)])
            inside = start is not None and t - start < block
            if not inside and (seen[5, t // 5] > burst or seen[120, t // 120] > average):
                start, blocks, inside = t, blocks + 1, True
                first = t if first is None else first
            if inside:
                refused.append((errors, nbytes))
        if blocks:
            found[ip] = (len(own), blocks, len(refused), sum(not e for e, _ in refused), sum(n for _, n in refused), first)
    return found


def trial(requests, *limits) -> dict[str, tuple]:
    rows = rate_control_trial(requests, *limits).collect()
    utc = lambda ts: int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    return {r.ip: (r.hits, r.blocks, r.refused, r.refused_valid, r.refused_nbytes, utc(r.first_block)) for r in rows}


@pytest.mark.parametrize("limits", [(5, 30, 600), (1, 4, 7), (0, 100, 1), (2, 9, 100_000)])
def test_rate_control_blocks_as_one_request_after_another_would(spark, limits):
    draw = random.Random(7)
    rows = []
    for n in range(6000):
        busy = draw.random() < 0.5
        second = int(draw.expovariate(1 / 900)) if busy else draw.randrange(300_000)
        rows.append((draw.choice("ab"), n, START + dt.timedelta(seconds=second), "10.0.0.1" if busy else f"10.0.0.{draw.randrange(2, 6)}", draw.random() < 0.2, n))
    expected = blocked(rows, *limits)
    assert trial(spark.createDataFrame(rows, REQUEST), *limits) == expected and expected


def test_rate_control_on_the_log(spark, sf001):
    requests = inputs.requests(spark, sf001, ["ts", "ip", "nbytes", "errors"])
    rows = [tuple(r) for r in requests.select("fragment", "line_no", "ts", "ip", "errors", "nbytes").collect()]
    assert trial(requests, 2, 6, 900) == blocked(rows, 2, 6, 900)


def test_rate_control_needs_a_block_length_and_takes_no_requests(spark):
    with pytest.raises(ValueError):
        rate_control_trial(spark.createDataFrame([], REQUEST), block_seconds=0)
    assert rate_control_trial(spark.createDataFrame([], REQUEST)).count() == 0


def test_pages_where_visits_begin_and_end(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [
        ("a", 1, at(0), "x", "/logo.png", 1024), ("a", 3, at(1), "x", "/home?q=1.gif", 1024), ("a", 2, at(1), "x", "/a.b/INDEX.HTML", 0),
        ("b", 1, at(12), "x", "/map.php", 512), ("b", 2, at(13), "x", "/style.css", 0),
        ("b", 3, at(44), "x", "/logo.png", 0),
        ("b", 4, at(5), "y", "/home", 0),
    ]
    got = traffic.monthly_pages(spark.createDataFrame(rows, "fragment string, line_no int, ts timestamp, ip string, path string, nbytes long"))
    month = dt.date(2025, 3, 1)
    assert {tuple(r) for r in got.collect()} == {
        (month, "/logo.png", 2, 1.0, 0, 0), (month, "/home", 2, 1.0, 1, 1), (month, "/a.b/INDEX.HTML", 1, 0.0, 1, 0),
        (month, "/map.php", 1, 0.5, 0, 1), (month, "/style.css", 1, 0.0, 0, 0),
    }


def test_page_report_parses_the_log_once(spark, sf0001, capsys):
    access.monthly_page_report(spark, sf0001).explain()
    assert "FileScan" not in capsys.readouterr().out


def capabilities(*layers: str) -> bytes:
    leaves = "".join(f"<Layer><Name>{name}</Name><Title>Label</Title></Layer>" for name in layers)
    return f'<w:WMS_Capabilities xmlns:w="urn:x" xmlns="urn:x"><Layer><Name>99</Name>{leaves}</Layer></w:WMS_Capabilities>'.encode()


def test_layers_offered_and_drawn(spark):
    url = "https://maps.example.org/arcgis/services/{}/WMSServer?request=GetCapabilities"
    ice, wind = url.format("Sea/Ice/MapServer"), url.format("Air/Wind/MapServer")
    at = lambda n: START + dt.timedelta(days=n)
    captures = [
        (1, "capabilities", ice, at(1), 200, capabilities("7")), (2, "capabilities", ice, at(2), 200, capabilities("0", "1", "x")),
        (3, "capabilities", ice, at(2), 200, capabilities("0", "1", "2")), (4, "capabilities", ice, at(3), 200, capabilities("5")[:-9]),
        (5, "capabilities", ice, at(4), 500, capabilities("6")), (6, "capabilities", wind, at(1), 200, None), (7, "probe", wind, at(1), 200, b"x"),
    ]
    draw = "/arcgis/services/{}/WMSServer?request=GetMap&LAYERS={}&layers=8"
    requests = [
        (at(0), "a", draw.format("Sea/Ice/MapServer", "1,1,2"), False), (at(2), "a", draw.format("SEA/ice/MapServer", "1%2C3"), True),
        (at(1), "b", draw.format("Sea/Ice/MapServer", "1,,01234567890"), False), (at(1), "b", draw.format("Air/Wind/MapServer", "0,x"), False),
        (at(1), "b", "/arcgis/services/Sea/Ice/MapServer/WMSServer?request=GetCapabilities&layers=4", False),
    ]
    got = wms.wms_layer_demand(
        spark.createDataFrame(requests, "ts timestamp, ip string, path string, errors boolean"),
        spark.createDataFrame(captures, "capture_id long, kind string, url string, fetched_at timestamp, http_status int, body binary"),
    ).collect()
    assert {tuple(r) for r in got} == {
        ("sea/ice/mapserver", 0, True, 0, 0, 0, None), ("sea/ice/mapserver", 1, True, 3, 1, 2, at(2)),
        ("sea/ice/mapserver", 2, True, 1, 0, 1, at(0)), ("sea/ice/mapserver", 3, False, 1, 1, 1, at(2)),
        ("air/wind/mapserver", 0, None, 1, 0, 1, at(1)),
    }


def test_changes_in_the_stored_records(spark, sf001):
    got = {r.path: r for r in operations.metadata_changes(spark, sf001).collect()}
    stored = {r.path for r in read_table(spark, sf001, "stored_records").select("path").distinct().collect()}
    assert stored <= set(got) and {r.status for r in got.values()} >= {"new", "orphan", "unreadable", "changed"}
    assert all((r.status == "changed") == bool(r.changes) for r in got.values())
