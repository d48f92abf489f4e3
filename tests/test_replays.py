"""Tile seeds, cache savings and ingest-job health against plain Python. Requests and logs built here are made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from mapwatch.functions.urls import query_params
from mapwatch.operators import caching, joblogs, tiles
from mapwatch.plans import inputs, operations
from mapwatch.session import read_table

WORLD = 20037508.342789244


def tiles_of(width: int, height: int, bbox: str) -> list[tuple]:
    """Every tile of the nearest zoom, tried one by one."""
    x1, y1, x2, y2 = map(float, bbox.split(","))
    if not (1 <= width <= 4096 and 1 <= height <= 4096 and x1 < x2 and y1 < y2):
        return []
    zoom = math.floor(math.log2(2 * WORLD / (256 * max((x2 - x1) / width, (y2 - y1) / height))) + 0.5)
    zoom = min(max(zoom, 0), 19)
    size = 2 * WORLD / 2**zoom
    x1, y1, x2, y2 = (min(max(v, -WORLD), WORLD) for v in (x1, y1, x2, y2))
    near = lambda a, b: range(max(0, int((a + WORLD) / size) - 2), min(2**zoom, int((b + WORLD) / size) + 3))
    wide = lambda low, high, a, b: min(high, b) - max(low, a) > size / 512
    xs = [x for x in near(x1, x2) if wide(-WORLD + x * size, -WORLD + (x + 1) * size, x1, x2)]
    ys = [y for y in near(-y2, -y1) if wide(WORLD - (y + 1) * size, WORLD - y * size, y1, y2)]
    return [(zoom, x, y) for x in xs for y in ys]


def test_tile_seeds_cover_each_box(spark):
    draw, rows = random.Random(4), []
    for n in range(400):
        size = 10 ** draw.uniform(1, 7.9)
        x, y = draw.uniform(-1.2, 1.1) * WORLD, draw.uniform(-1.2, 1.1) * WORLD
        rows.append((draw.choice(["Sea/Ice/mapserver", "Sea/Ice/MapServer", "Air/Wind/IMAGESERVER"]), draw.choice([0, 1, 256, 900, 4096, 5000]), 512,
                     f"{x:.4f},{y:.4f},{x + size:.4f},{y + size * draw.choice([-1, 0.3, 1]):.4f}", draw.choice(["3857", "102100", "4326", None])))
    edge = WORLD / 4
    rows += [("Sea/Ice/MapServer", 256, 256, f"{edge - 1:.4f},{edge:.4f},{2 * edge + d:.4f},{2 * edge:.4f}", "3857") for d in (0, 20000, 60000)]
    expected = collections.Counter()
    for service, width, height, bbox, system in rows:
        if system in ("3857", "102100"):
            name = "Air/Wind/ImageServer" if "Air" in service else "Sea/Ice/MapServer"
            expected.update((name, *t) for t in tiles_of(width, height, bbox))
    found = tiles.tile_seed_plan(spark.createDataFrame(rows, "service string, width int, height int, bbox string, bboxsr string")).collect()
    assert {tuple(r)[:4]: r.requests for r in found} == expected and len(expected) > 300


def expected_savings(rows, lifetime: int) -> dict:
    chains, totals = collections.defaultdict(list), {}
    for r in rows:
        chains[r.service, r.answer].append((r.ts, r.fragment, r.line_no, r.nbytes))
    for (service, _), requests in chains.items():
        total, fetched = totals.setdefault(service, [0, 0, 0, 0]), None
        for ts, _, _, nbytes in sorted(requests):
            hit = fetched is not None and (ts - fetched).total_seconds() < lifetime
            fetched = fetched if hit else ts
            for n, add in enumerate((1, hit, nbytes, hit * nbytes)):
                total[n] += add
    return {s: tuple(t) for s, t in totals.items()}


@pytest.mark.parametrize("lifetime", [0, 1, 600, 200_000])
def test_cache_savings_equal_a_replay(spark, sf001, lifetime):
    log = inputs.requests(spark, sf001, ["ts", "method", "path", "status", "nbytes"]).withColumn("path", F.regexp_replace("path", "bbox=[^&]*", ""))
    start, draw = dt.datetime(2025, 1, 30, 22), random.Random(1)
    busy = [("busy", n, start + dt.timedelta(seconds=int(draw.triangular(0, 200_000))), "GET", path, 200, n) for n in range(6000)
            for path in [draw.choice(["/arcgis/services/A/B/MapServer?x=1&y=2", "/host/ARCGIS/services/A/B/mapserver?Y=2&x=1", "/arcgis/services/A/B/MapServer?x=1&x=2"])]]
    log = log.unionByName(spark.createDataFrame(busy, "fragment string, line_no int, ts timestamp, method string, path string, status int, nbytes long"))
    place = "(?i)/arcgis(?:/rest)?/services/([A-Za-z0-9_]+/[A-Za-z0-9_]+/[A-Za-z0-9_]+)[^?]*"
    params = F.array_sort(F.map_entries(query_params(F.col("path"))))
    rows = log.filter("method = 'GET' and status = 200").select(
        "ts", "fragment", "line_no", "nbytes", F.lower(F.regexp_extract("path", place, 1)).alias("service"),
        F.concat_ws(" ", F.lower(F.regexp_extract("path", place, 0)), params.cast("string")).alias("answer"),
    ).filter("service != ''")
    found = {r.service: (r.requests, r.hits, r.nbytes, r.saved_nbytes) for r in caching.cache_savings(log, lifetime).collect()}
    assert found == expected_savings(rows.collect(), lifetime)


def test_job_health(spark, sf001):
    banner = lambda word, time: f"========== restart ingest {word} 2025-01-02 {time} =========="
    rows = [banner("end", "00:00:01"), banner("start", "01:00:00"), "Executing at x", banner("end", "01:10:00"), banner("end", "01:20:00"),
            banner("start", "02:00:00"), banner("end", "02:10:00"), banner("start", "03:00:00"), banner("start", "04:00:00"), "Executing at", banner("end", "04:30:00")]
    log = spark.createDataFrame([("/x/logs/restart/cron-Mon0100.log", n, r) for n, r in enumerate(rows, 1)], "path string, line_no int, line string")
    assert [tuple(r) for r in joblogs.job_health(log).collect()] == [
        ("restart", 4, 2, 1, 1, 1200.0, 1800, dt.datetime(2025, 1, 2, 4, 30), 12000)]
    runs, health = operations.job_intervals(spark, sf001).toPandas(), operations.ingest_job_health(spark, sf001).toPandas().set_index("job")
    for job, own in runs.groupby("job"):
        ends = own.end.sort_values()
        assert health.finished[job] == len(own) and health.runs[job] >= len(own) and health.last_finished[job] == ends.max()
        assert len(own) < 2 or health.longest_gap_seconds[job] == ends.diff().max().total_seconds()


def test_one_huge_log_uses_many_tasks(spark):
    """Runs of a single file come from pieces of it, whatever piece a run's banners fall into."""
    line = F.element_at(F.array(*map(F.lit, ["========== j ingest start 2025-01-02 01:00:00 ==========", "Executing at", "noise",
                                             "========== j ingest end 2025-01-02 02:00:00 =========="])), (F.col("id") % 4 + 1).cast("int"))
    log = spark.range(400_000).select(F.lit("/x/logs/j/cron-Mon0100.log").alias("path"), F.col("id").cast("int").alias("line_no"), line.alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = joblogs.job_runs(log).groupBy(F.spark_partition_id(), "state").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.state for r in runs} == {"finished"} and sum(r["count"] for r in runs) == 100_000
    assert len(runs) > 1 and max(r["count"] for r in runs) < 50_000


def test_tile_zooms_are_worked_out_once_for_each_request(spark, capsys):
    tiles.tile_seed_plan(spark.range(3).selectExpr("'a/b/MapServer' service", "int(id) width", "int(id) height", "'1,2,3,4' bbox", "'3857' bboxsr")).explain()
    assert capsys.readouterr().out.count("LOG2(") == 1
