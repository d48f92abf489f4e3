"""Reports against plain Python or results worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from mapwatch.operators import heatmap, reports, traffic

GIB, MIB = 2**30, 2**20
FIRST = dt.datetime(2025, 3, 1)
ROLLUP = "rollup string, period timestamp, key string, hits long, errors long, nbytes long, export_mapdraws long, wms_mapdraws long"


def near(rows) -> list[tuple]:
    """Rows in a fixed order, numbers to nine places."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def key_rows(rollup: str, keys: list[str], seed: int, hits: int = 9) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for hour in range(0, 48, 5):
        for key in keys:
            if draw.random() < 0.8:
                n = draw.randrange(1, hits)
                rows.append((rollup, FIRST + dt.timedelta(hours=hour), key, n, draw.randrange(n + 1), draw.randrange(10**8), 0, 0))
    return rows


def totals(rows: list[tuple], newest_day: bool = False) -> dict[str, list[int]]:
    """Hits, errors and bytes of each key, over all rows or those of the newest day."""
    day, found = max(r[1].date() for r in rows), collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if not newest_day or r[1].date() == day:
            found[r[2]] = [a + b for a, b in zip(found[r[2]], r[3:6])]
    return found


@pytest.fixture(scope="module")
def referers() -> list[tuple]:
    return key_rows("referer", [f"https://{n:02d}.example/" for n in range(20)], 3)


@pytest.fixture(scope="module")
def leading(referers) -> list[tuple[str, int]]:
    valid = {key: hits - errors for key, (hits, errors, _) in totals(referers, True).items()}
    return sorted(valid.items(), key=lambda kv: (-kv[1], kv[0]))[:7]


def test_leading_keys_and_their_history(spark, referers, leading):
    rollups = spark.createDataFrame(referers, ROLLUP)
    assert [tuple(r)[1:] for r in reports.top_keys(rollups, "referer").orderBy("rank").collect()] == [(k, v, i + 1) for i, (k, v) in enumerate(leading)]
    names = {k for k, _ in leading}
    series = {(r[1], r[2]): ((r[3] - r[4]) / 3600, r[5] / GIB) for r in referers if r[2] in names}
    assert near(reports.top_key_series(rollups, "referer").collect()) == near([("referer", *k, *v) for k, v in series.items()])
    wide = reports.pivot_by_peak(rollups, "referer")
    peak = lambda name: max(rate for (_, k), (rate, _) in series.items() if k == name)
    assert wide.columns == ["hour", *sorted(names, key=lambda name: (-peak(name), name))]
    assert {(r.hour, k): v for r in wide.collect() for k, v in r.asDict().items() if k != "hour" and v is not None} == {k: v[0] for k, v in series.items()}


def test_shares_of_the_newest_day(spark, referers):
    rollups, day = spark.createDataFrame(referers, ROLLUP), totals(referers, True)
    hits, errors, nbytes = (sum(v[i] for v in day.values()) for i in range(3))
    ranked = sorted(day, key=lambda k: (-day[k][0], k))
    expected = [
        ("referer", k, day[k][0], day[k][0] / hits * 100, day[k][2] / GIB, day[k][2] / nbytes * 100, day[k][1], day[k][1] / hits * 100, day[k][1] / errors * 100)
        for k in ranked[:15]
    ]
    assert near(reports.share_table(rollups, "referer").collect()) == near(expected)
    assert near(reports.top_with_others(rollups).collect()) == near([(k, day[k][0]) for k in ranked[:5]] + [("others", sum(day[k][0] for k in ranked[5:]))])
    history = totals(referers)
    most = sorted(history, key=lambda k: (-history[k][2], k))[:10]
    everything = sum(v[2] for v in history.values())
    assert near(reports.referer_byte_share(rollups).collect()) == near([(k, history[k][2], history[k][2] / GIB, history[k][2] / everything * 100) for k in most])


def test_services_by_name_and_folder(spark):
    keys = ["Sea/Ice/MapServer", "Ice/Ice/MapServer", "Sea/Wind/MapServer", "Sea/Wind/ImageServer", "Sea/Quiet/MapServer"]
    rows = key_rows("service", keys[:1], 1, 90_000) + key_rows("service", keys[1:4], 2)
    rows.append(("service", FIRST, keys[4], 1, 0, 5, 0, 0))
    rows.append(("service", FIRST, "Gone/Old/MapServer", 50, 0, 5, 0, 0))
    rollups = spark.createDataFrame(rows, ROLLUP)
    by_name = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        name = (r[1], r[2].split("/", 1)[1])
        by_name[name] = [a + b for a, b in zip(by_name[name], r[3:6])]
    assert near(reports.dimension_series(rollups, "service").collect()) == near([("service", *k, *v) for k, v in by_name.items()])
    label = lambda key: key.split("/", 1)[1] if "Wind" in key else key.split("/")[1]
    expected = [
        (key.split("/")[0], hour, label(key), (hits - errors) / (3600 if key.startswith("Sea") else 1), key.startswith("Sea"))
        for _, hour, key, hits, errors, *_ in rows if key in keys[:4]
    ]
    assert near(reports.folder_service_series(rollups).collect()) == near(expected)


def test_minutes_of_the_last_days(spark):
    draw = random.Random(5)
    minutes = [("minute", FIRST + dt.timedelta(minutes=n), None, draw.randrange(90), draw.randrange(9), 0, None, None) for n in range(4400)]
    got = reports.rolling_rates(spark.createDataFrame(minutes, ROLLUP)).orderBy("minute")
    taken, expected = minutes[-4320:], []
    for i, row in enumerate(taken):
        cells = []
        for column in (3, 4):
            last = [r[column] / 60 for r in taken[i - 14:i + 1]] if i >= 14 else []
            cells += [row[column] / 60, *((sum(last) / 15, min(last), max(last)) if last else (None,) * 3)]
        expected.append((row[1], *cells))
    assert near(got.collect()) == near(expected)
    recent = [r for r in expected[-1440:]]
    peak = max(r[4] for r in recent)
    assert tuple(reports.peak_burst(got).first()) == (peak, next(r[0] for r in recent if r[4] == peak))


def test_hourly_map_draws_spread_over_minutes(spark):
    at = lambda hours: FIRST + dt.timedelta(hours=hours)
    hours = [("summary", at(h), None, 1, 0, 0, draws, 1) for h, draws in ((0, 99), (10, 71), (12, 3599), (81, 7199))]
    got = {r.minute: r.value for r in reports.pad_to_minutes(spark.createDataFrame(hours, ROLLUP)).collect()}
    assert len(got) == 71 * 60 + 1 and min(got) == at(10) and max(got) == at(81)
    assert all(value == (2 if minute == at(81) else 1 if minute >= at(12) else 72 / 3600) for minute, value in got.items())


def test_referers_by_refusals_days_and_bytes(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        (FIRST, "https://a.example/x?q=1", 403, 10), (FIRST + hour, "https://a.example/x?q=2", 200, MIB), (FIRST, "https://a.example/x;1.5,2.5,-3.5,4.5", 299, 7),
        (FIRST + 24 * hour, "https://a.example/x", 300, 2 * MIB), (FIRST, "-", None, 3), (FIRST, "https://b.example/1.0,2.0,3.0,4.0/y", 200, 5),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, referer string, status int, nbytes long")
    x, day = "https://a.example/x", dt.timedelta(days=1)
    assert near(traffic.referer_activity(df).collect()) == near([
        (FIRST, x, 3, 1, MIB + 7), (FIRST + day, x, 1, 1, 0), (FIRST, "-", 1, 1, 0), (FIRST, "https://b.example//y", 1, 0, 5),
    ])
    assert near(traffic.referer_daily_bandwidth(df).collect()) == near([
        (FIRST.date(), x, MIB + 10, (MIB + 10) / MIB), ((FIRST + day).date(), x, 2 * MIB, 2.0), (FIRST.date(), rows[2][1], 7, 7 / MIB),
        (FIRST.date(), "-", 3, 3 / MIB), (FIRST.date(), rows[5][1], 5, 5 / MIB),
    ])
    assert near(reports.referer_403_share(df, 2).collect()) == near([(x, 3, 1, 100 / 6, 100.0), ("-", 1, 0, 0.0, 0.0)])


def test_share_of_one_client_by_minute_of_day(spark):
    at = lambda day, minute: FIRST + dt.timedelta(days=day, minutes=minute)
    rows = [(at(0, 61), "a", "Sea", "Ice"), (at(1, 61), "a", "Sea", "Ice"), (at(1, 61), "ab", "Sea", "Ice"), (at(0, 1439), "b", "Sea", "Ice"), (at(0, 5), "a", "Sea", "Unlisted")]
    catalog = spark.createDataFrame([("Sea", "Ice", "MapServer"), ("Sea", "Ice", "ImageServer"), ("Air", "Wind", "MapServer"), (None, "Top", "MapServer")], "folder string, service string, service_type string")
    got = heatmap.client_share_heatmap(spark.createDataFrame(rows, "ts timestamp, ip string, folder string, service string"), catalog, "a").collect()
    assert len(got) == len({(r.minute_of_day, r.service) for r in got}) == 2 * 1440
    assert near(r for r in got if r.hits) == near([(61, "Sea/Ice", 2, 3, 2 / 3, 170), (1439, "Sea/Ice", 0, 1, 0.0, 0)])
    assert {tuple(r)[2:] for r in got if not r.hits} == {(0, 0, 0.0, 0)}
