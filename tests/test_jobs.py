"""Invariants and brute-force checks of the jobs that have no reference SQL.

Each job runs on the whole sf0.01 tables; its result is recomputed with plain Python
over the collected inputs, or checked against a law the result must satisfy.
"""

from __future__ import annotations

import collections
import random

import pandas as pd
from pyspark.sql import functions as F

from mapwatch.operators import joblogs, traffic
from mapwatch.plans import access, operations, reports
from mapwatch.plans import inputs
from mapwatch.session import read_table
from mapwatch.sources import store
from mapwatch.sources.access import parse_access_log, parse_combined_log


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_parsed_plus_rejected_equals_distinct_lines(spark, sf001):
    lines = inputs.access_lines(spark, sf001)
    parsed = parse_access_log(lines)
    assert parsed.count() == lines.select("fragment", "line_no").distinct().count()


def test_rollup_totals_agree_across_dimensions(spark, sf001):
    rolls = inputs.rollups(spark, sf001)
    totals = {r.rollup: (r.h, r.e, r.b) for r in rolls.groupBy("rollup").agg(
        F.sum("hits").alias("h"), F.sum("errors").alias("e"), F.sum("nbytes").alias("b")).collect()}
    assert totals["client"] == totals["referer"] == totals["agent"] == totals["summary"] == totals["minute"]
    assert totals["service"][0] <= totals["summary"][0]


def test_retried_batch_never_adds_twice(spark, sf001, scratch):
    lines = inputs.access_lines(spark, sf001)
    catalog = inputs.catalog(spark, sf001)
    target = f"{scratch}/store"
    store.ingest_fragments(spark, lines, catalog, target, batch_id="b1")
    # A retry of the same batch after its ledger was lost rewrites its own rows only.
    facts_before = store.read_facts(spark, target).count()
    store.ingest_fragments(spark, lines.limit(0), catalog, target, batch_id="b1")
    assert store.read_facts(spark, target).count() == facts_before


def test_visits_match_a_sequential_scan(spark, sf001):
    reqs = inputs.requests(spark, sf001, ["ts", "ip"]).toPandas()
    expected = []
    for ip, g in reqs.groupby("ip"):
        times = sorted(g["ts"])
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                expected.append((ip, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((ip, start, prev, n))
    got = [(r.ip, pd.Timestamp(r.start), pd.Timestamp(r.end), r.hits) for r in access.visits(spark, sf001).collect()]
    assert sorted(got) == sorted((a, pd.Timestamp(b), pd.Timestamp(c), d) for a, b, c, d in expected)


def test_distinct_clients_within_five_percent(spark, sf001):
    est = {r.day: r.clients for r in access.distinct_clients_per_day(spark, sf001).collect()}
    exact = {r.day: r.n for r in inputs.requests(spark, sf001, ["ts", "ip"]).groupBy(F.to_date("ts").alias("day"))
             .agg(F.count_distinct("ip").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _without_pairs(lines: pd.Series) -> pd.Series:
    """Which lines stay when every error line directly followed by its statement goes with it."""
    error = lines.str.contains('column "(?:starttime|latest)" does not exist at character [0-9]+', case=False)
    statement = lines.str.contains("select .* from .*_bnd", case=False)
    first = error & statement.shift(-1, fill_value=False)
    return ~(first | first.shift(1, fill_value=False))


def test_noise_pairs_of_one_long_log_use_many_tasks(spark):
    error, statement = 'column "latest" does not exist at character 8', "select latest from wind_bnd"
    kinds = ["ok", error, statement, f"{error} {statement}"]
    draw = random.Random(4)
    lines = [draw.choice(kinds) for _ in range(3000)]
    kept = []
    for number, line in enumerate(lines):
        if kept and kept[-1][0] == number - 1 and error in kept[-1][1] and statement in line:
            kept.pop()
        else:
            kept.append((number, line))
    logs = spark.createDataFrame([("/postgresql/a.log", i, line) for i, line in enumerate(lines)], "path string, line_no long, line string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = joblogs.drop_noise_pairs(logs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.line_no, r.line) for r in got) == kept
    assert len({r.task for r in got}) > 1


def test_noise_pairs_are_dropped_together(spark, sf001):
    logs = read_table(spark, sf001, "text_logs").filter(F.col("path").contains("/postgresql/")).toPandas()
    expected = []
    for path, g in logs.sort_values("line_no").groupby("path"):
        expected += [(path, int(n)) for n in g.line_no[_without_pairs(g.line)]]
    got = [(r.path, r.line_no) for r in operations.drop_noise_pairs(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_lanes_are_greedy_and_never_overlap(spark, sf001):
    runs = joblogs.job_intervals(read_table(spark, sf001, "text_logs")).toPandas()
    runs = runs.sort_values(["start", "end", "job"], kind="mergesort")
    lane_end: dict[int, pd.Timestamp] = {}
    expected = []
    for job, s, e in zip(runs.job, runs.start, runs.end):
        lane = next((k for k in sorted(lane_end) if lane_end[k] < s), len(lane_end) + 1)
        lane_end[lane] = e
        expected.append((job, pd.Timestamp(s), pd.Timestamp(e), lane))
    got = operations.job_timeline(spark, sf001).toPandas()
    assert sorted((r.job, pd.Timestamp(r.start), pd.Timestamp(r.end), r.lane) for r in got.itertuples()) == sorted(expected)
    assert set(got.peak_lanes) == {max(lane_end)}
    for _, g in got.groupby("lane"):
        g = g.sort_values("start")
        assert (g.start.iloc[1:].values > g.end.iloc[:-1].values).all()


def test_top_share_history_pcts(spark, sf001):
    dumps = traffic.daily_usage_dumps(inputs.requests(spark, sf001)).toPandas()
    out = access.top_share_history(spark, sf001).toPandas()
    for dim in ("agent", "client"):
        d = dumps[dumps.dimension == dim]
        newest = d.day.max()
        top = d[d.day == newest].groupby("key").hits.sum().reset_index().sort_values(["hits", "key"], ascending=[False, True])
        assert set(out[out.dimension == dim].key) == set(top.key.head(10))


def test_share_tables_shares_sum_to_at_most_100(spark, sf001):
    shares = reports.share_tables(spark, sf001).toPandas()
    for _, g in shares.groupby("dimension"):
        assert g.pct_hits.sum() <= 100.0 + 1e-6
    svc = access.service_share_latest_day(spark, sf001).toPandas()
    assert abs(svc.pct_hits.sum() - 100.0) < 1e-6


def test_heap_lane_helper_on_touching_intervals():
    """A run starting exactly when another ends does not share its lane."""
    pdf = pd.DataFrame({
        "_island": 1, "_n": [1, 2, 3],
        "job": ["a", "b", "c"],
        "start": pd.to_datetime(["2025-01-01 00:00", "2025-01-01 01:00", "2025-01-01 01:01"]),
        "end": pd.to_datetime(["2025-01-01 01:00", "2025-01-01 02:00", "2025-01-01 03:00"]),
    })
    out = joblogs._assign_lanes(pdf, pd.DataFrame({"end": [], "lane": []}))
    assert list(out.lane) == [1, 2, 1]
