"""Stored tables: reading fragment files, versioned rewrites, writers and a restarted stream.

Log lines written to files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from mapwatch import session
from mapwatch.operators import  traffic, wms
from mapwatch.operators.rollups import compute_rollups
from mapwatch.plans import inputs
from mapwatch.session import read_table
from mapwatch.sources import store
from mapwatch.sources.access import ACCESS_LINE_SCHEMA, accepted_requests, distinct_lines, read_access_lines

ROLLUP_COLS = ["rollup", "period", "key", "hits", "errors", "nbytes", "export_mapdraws", "wms_mapdraws"]


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _line(minute: int, status: int = 200) -> bytes:
    return (
        f'198.51.100.7 - - [02/Mar/2025:10:{minute:02d}:00 +0000] "GET /arcgis/rest/services/Radar/Base/MapServer/'
        f'export?f=image&bbox=1,2,3,4 HTTP/1.1" {status} 100 "-" "curl/8.0" "-"'
    ).encode()


def test_reads_plain_and_gzipped_fragments(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "cdnlog-maps-20250302-1000-e000.gz"), "wb") as f:
        f.write(b"\n".join([_line(1), _line(2, 404), b"not a log line"]) + b"\n")
    with open(os.path.join(folder, "cdnlog-maps-20250302-1000-e001.log"), "wb") as f:
        f.write(_line(3) + b"\n" + b"bad \xff bytes\n")
    lines = read_access_lines(spark, folder)
    got = sorted((r.fragment, r.line_no) for r in lines.collect())
    assert got == [("cdnlog-maps-20250302-1000-e000.gz", i) for i in (1, 2, 3)] + [
        ("cdnlog-maps-20250302-1000-e001.log", i) for i in (1, 2)]
    reqs = accepted_requests(lines)
    assert reqs.count() == 3 and reqs.filter("errors").count() == 1


def test_lines_of_a_split_file_are_numbered_through(spark, scratch):
    texts = [b"%d " % n + bytes([65 + n % 26]) * (n * 7 % 90) + (b"\xff\r" if n % 5 == 0 else b"") for n in range(30_000)]
    for name in ("cdnlog-a.log", "cdnlog-b.log"):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        lines = read_access_lines(spark, scratch)
        assert lines.select(F.spark_partition_id()).distinct().count() > 10
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 60_000
    assert {(r.line_no, bytes(r.line)) for r in rows if r.fragment == "cdnlog-a.log"} == {(n, t.removesuffix(b"\r")) for n, t in enumerate(texts, 1)}


def _stored(spark, sf0001, scratch):
    target = os.path.join(scratch, "store")
    store.ingest_fragments(spark, inputs.access_lines(spark, sf0001), inputs.catalog(spark, sf0001), target)
    return target


def test_a_large_batch_is_read_by_many_tasks(spark, sf0001, scratch, capsys):
    target = _stored(spark, sf0001, scratch)
    for stored in (store.read_facts(spark, target), store.read_ledger(spark, target)):
        stored.explain()
        # No rows are gathered by batch, so no task gets all of one.
        assert "Exchange" not in capsys.readouterr().out


def test_a_larger_table_gets_more_shuffle_partitions(spark, scratch, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    rows = [("log", n, _line(n % 60)) for n in range(1, 2001)]
    path = os.path.join(scratch, "access_lines.parquet")
    spark.createDataFrame(rows, ACCESS_LINE_SCHEMA).write.parquet(path)
    before = spark.conf.get(setting, None)
    monkeypatch.setattr(session, "TASK_SHARE", 100)
    try:
        read_table(spark, scratch, "access_lines")
        stored = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.endswith(".parquet"))
        assert int(spark.conf.get(setting)) >= stored / 100 > 8
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def test_rows_stored_together_are_spread_over_all_cores(spark, scratch):
    path = os.path.join(scratch, "lines.parquet")
    spark.range(20_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("line")).write.parquet(path)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        lines, cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
        assert lines.rdd.getNumPartitions() >= cores
        spread = session.spread_small_input(lines)
        assert spread.select(F.spark_partition_id()).distinct().count() >= cores
        assert spread.exceptAll(lines).isEmpty() and spread.count() == 20_000
    finally:
        spark.conf.set(size, before)


def test_copies_are_looked_for_in_shuffle_partitions_only(spark, capsys):
    lines = spark.createDataFrame([("log", 1, _line(1)), ("log", 1, _line(1)), ("log", 2, _line(2))], ACCESS_LINE_SCHEMA)
    requests = accepted_requests(lines)
    assert requests.count() == 2
    capsys.readouterr()
    requests.explain()
    # A task that reads a split of a large file never holds all its rows to compare them.
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]


def test_line_ranges_join_across_words_and_keep_gaps(spark):
    numbers = [*range(1, 200), *range(201, 257), 300, 300, *range(320, 384)]
    lines = spark.createDataFrame([("log", n) for n in numbers] + [("other", 64)], "fragment string, line_no int")
    assert _rows(store.line_ranges(lines), ["fragment", "first_line", "last_line"]) == _rows(spark.createDataFrame(
        [("log", 1, 199), ("log", 201, 256), ("log", 300, 300), ("log", 320, 383), ("other", 64, 64)],
        "fragment string, first_line int, last_line int"), ["fragment", "first_line", "last_line"])


def test_neighbouring_lines_are_gathered_in_one_task(spark):
    rows = [(name, n, "x" if n % 3 else None) for name in ("a", "b") for n in range(1, 401)] + [("a", None, "x"), (None, 7, None)]
    lines = spark.createDataFrame(rows + rows[::2] + rows[-2:], "fragment string, line_no int, ip string").repartition(5)
    once = distinct_lines(lines, together=100)
    assert _rows(once, ["fragment", "line_no", "ip"]) == _rows(distinct_lines(lines), ["fragment", "line_no", "ip"])
    assert once.columns == lines.columns and once.count() == len(rows)
    tasks = once.select("fragment", F.floor(F.col("line_no") / 100).alias("run"), F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() == tasks.select("fragment", "run").distinct().count()


def test_retention_rewrites_a_new_version(spark, sf0001, scratch):
    target = _stored(spark, sf0001, scratch)
    before = store.read_facts(spark, target)
    last = before.select(F.max("period")).first()[0]
    monday = (last - dt.timedelta(days=last.weekday())).replace(hour=12)
    tuesday = monday + dt.timedelta(days=1)
    store.retain(spark, target, tuesday)
    kept = store.read_facts(spark, target)
    assert store.current_version(spark, target) == "v0001"
    assert kept.filter(F.col("rollup") == "client").count() == before.filter(F.col("rollup") == "client").count()
    assert kept.filter((F.col("rollup") == "service") & (F.col("period") < F.lit(tuesday - dt.timedelta(days=30)))).count() == 0
    store.retain(spark, target, monday)
    assert store.read_facts(spark, target).filter(F.col("rollup").isin("client", "referer", "agent")).count() == 0
    assert os.path.isdir(os.path.join(target, "v0000", "facts"))  # the old version is left as it was


def test_rollback_counts_and_removes(spark, sf0001, scratch):
    target = _stored(spark, sf0001, scratch)
    cutoff = dt.datetime(2025, 3, 1)
    counts = {r.rollup: (r.removed, r.kept) for r in store.rollback(spark, target, cutoff).collect()}
    after = store.read_facts(spark, target)
    assert after.filter(F.col("period") >= F.lit(cutoff)).count() == 0
    for name, (removed, kept) in counts.items():
        assert after.filter(F.col("rollup") == name).count() == kept and removed >= 0


def test_compaction_keeps_the_read_view(spark, sf0001, scratch):
    target = _stored(spark, sf0001, scratch)
    store.ingest_fragments(spark, inputs.access_lines(spark, sf0001).limit(0), inputs.catalog(spark, sf0001), target)
    before = _rows(store.read_rollups(spark, target), ROLLUP_COLS)
    store.compact_store(spark, target)
    assert _rows(store.read_rollups(spark, target), ROLLUP_COLS) == before
    assert [r.batch for r in store.read_facts(spark, target).select("batch").distinct().collect()] == ["compacted"]


def test_dimension_ids_never_change(spark, sf0001, scratch):
    target = _stored(spark, sf0001, scratch)
    reqs = inputs.requests(spark, sf0001, ["ip"])
    first = store.update_dimension(spark, target, reqs.select(F.lit("client").alias("dimension"), F.col("ip").alias("key")).limit(20))
    second = store.update_dimension(spark, target, reqs.select(F.lit("client").alias("dimension"), F.col("ip").alias("key")))
    old = {r.key: r.id for r in first.collect()}
    new = {r.key: r.id for r in second.collect()}
    assert all(new[k] == v for k, v in old.items())
    assert len(set(new.values())) == len(new)


def test_usage_dumps_round_trip_through_dated_files(spark, sf0001, scratch):
    dumps = traffic.daily_usage_dumps(inputs.requests(spark, sf0001))
    path = os.path.join(scratch, "dumps")
    traffic.write_usage_dumps(dumps, path)
    back = spark.read.parquet(path)
    assert _rows(back, ["day", "dimension", "key", "hits"]) == _rows(dumps, ["day", "dimension", "key", "hits"])


def test_probe_log_appends(spark, sf0001, scratch):
    scores = wms.score_probes(read_table(spark, sf0001, "captures"))
    path = os.path.join(scratch, "probes")
    wms.append_probe_log(scores, path)
    wms.append_probe_log(scores, path)
    assert spark.read.parquet(path).count() == 2 * scores.count()


def test_an_added_batch_counts_once_however_often_it_is_retried(spark, sf0001, scratch):
    rollups = inputs.rollups(spark, sf0001)
    for _ in range(2):
        store.add_rollups(spark, rollups, scratch, "b1")
    assert _rows(store.read_facts(spark, scratch), ROLLUP_COLS) == _rows(rollups, ROLLUP_COLS)


def _new_folder(root, label, before):
    return next(os.path.join(root, d) for d in os.listdir(root) if d.startswith(label + "-") and d not in before)


def test_reports_follow_a_log_that_grows(spark, sf0001, scratch):
    """Lines that arrive between two reports are added once, and latest-day reports read one day."""
    lines, folder = inputs.access_lines(spark, sf0001), os.path.join(scratch, "data")
    late = F.col("fragment") > "cdnlog-maps-20250301"
    read_table(spark, sf0001, "service_listings").write.parquet(os.path.join(folder, "service_listings.parquet"))
    for part in (lines.filter(~late), lines.filter(late), lines.limit(50)):
        part.write.mode("append").parquet(os.path.join(folder, "access_lines.parquet"))
        found = _rows(inputs.stored_rollups(spark, folder), ROLLUP_COLS)
        arrived = inputs.requests(spark, folder)
        assert found == _rows(compute_rollups(arrived, inputs.catalog(spark, folder)), ROLLUP_COLS)
    newest = inputs.stored_rollups(spark, folder, "client", newest_day=True)
    assert newest.select(F.to_date("period")).distinct().count() == 1 and "PartitionFilters: [" in newest._jdf.queryExecution().toString()
    assert "access_lines" not in newest._jdf.queryExecution().toString()


def test_share_history_counts_days_that_have_rows(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(weeks=n) for n in range(25)]
    dumps = spark.createDataFrame([(d, "client", k, h) for d in days for k, h in (("a", 3), ("b", 1))], "day date, dimension string, key string, hits long")
    shares = traffic.top_share_history(dumps, "client").collect()
    assert {r.day for r in shares} == set(days[-20:]) and {(r.key, r.pct) for r in shares} == {("a", 75.0), ("b", 25.0)}


def test_retention_leaves_site_totals_alone(spark, sf0001, scratch):
    target = _stored(spark, sf0001, scratch)
    totals = lambda: _rows(store.read_rollups(spark, target).filter(F.col("rollup").isin("summary", "minute")), ROLLUP_COLS)
    before = totals()
    store.retain(spark, target, dt.datetime(2025, 3, 31))
    assert totals() == before and sum(r[6] or 0 for r in before) > 0


def test_joined_partitions_have_a_largest_size(spark, sf0001):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(size, "64m")
    for reader in (fresh, own):
        read_table(reader, sf0001, "access_lines")
    assert (fresh.conf.get(size), own.conf.get(size)) == ("16777216b", "64m")
