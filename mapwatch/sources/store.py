"""Stored rollups: batch-keyed Parquet facts, a fragment ledger and versioned rewrites.

Layout under a store folder (a shared folder on a cluster)::

    v0000/facts/rollup=R/day=D/batch=K/   partial sums of one batch attempt K (a table per rollup)
    v0000/ledger/batch=K/           line ranges of the fragments that the attempt ingested
    v0000/rejects/batch=K/          lines the grammar rejected
    v0000/unknown_services/batch=K/ hourly hits of services the catalog lacks
    v0000/commits/K                 empty marker: attempt K is committed
    v0000/retained/YYYY-MM-DD       empty marker: retention was applied as of that day

Every attempt of a batch writes under its own key ``K`` (batch id and attempt), only
appending new files, and is committed by creating its marker, one atomic file, after all
its rows are written. Reads and the ledger see committed attempts only, so a failed
attempt is ignored and its retry never adds twice; nothing is ever deleted or
overwritten. Rewrites (retention, rollback, compaction) write a new version folder and
then its ``_COMMITTED`` marker; the live version is the highest committed one (``v0000``
needs no marker). Earlier versions are left in place, untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapwatch.operators.common import spread_by
from mapwatch.operators.rollups import (
    MEASURES,
    ROLLUP_COLUMNS,
    ROLLUPS,
    batch_aggregates,
    counted_requests,
    finish_rollups,
    stored_rows,
    unknown_service_rows,
)
from mapwatch.sources.access import distinct_lines, parsed_lines

FACT_SCHEMA = T.StructType([
    T.StructField("rollup", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("key", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in MEASURES],
    T.StructField("day", T.DateType()),
    T.StructField("batch", T.StringType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("fragment", T.StringType()),
    T.StructField("first_line", T.IntegerType()),
    T.StructField("last_line", T.IntegerType()),
    T.StructField("batch", T.StringType()),
])

# Lines of a fragment that an ingest keeps in one task: enough that keys of a period come several
# times, and few enough that all tasks hold about equally many lines.
LINES_TOGETHER = 512


def line_ranges(lines: DataFrame) -> DataFrame:
    """``fragment, first_line, last_line`` of each unbroken run of line numbers in ``lines``.

    Every 64 line numbers become the bits of one number, whose runs of ones are then put
    together, so that lines are never sorted one by one.
    """
    bit = F.col("line_no").bitwiseAND(F.lit(63))
    words = lines.groupBy("fragment", F.shiftright("line_no", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")
    )
    has = lambda i: F.call_function("shiftright", F.col("_bits"), i).bitwiseAND(F.lit(1)) == 1
    places = F.sequence(F.lit(0), F.lit(63))
    first = F.filter(places, lambda i: has(i) & ((i == 0) | ~has(F.greatest(i - 1, F.lit(0)))))
    last = F.filter(places, lambda i: has(i) & ((i == 63) | ~has(F.least(i + 1, F.lit(63)))))
    runs = words.select("fragment", "_word", F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))))
    runs = runs.select("fragment", *[(F.col("_word") * 64 + F.col(c)).alias(f"{c}_line") for c in ("first", "last")])
    in_order = Window.partitionBy("fragment").orderBy("first_line")
    starts = F.coalesce(F.col("first_line") != F.lag("last_line").over(in_order) + 1, F.lit(True))
    return runs.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_order)).groupBy(
        "fragment", "_run"
    ).agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("_run")


def undelivered(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``lines`` that lie in none of ``ranges`` (see :func:`line_ranges`)."""
    done = ranges.select(F.col("fragment").alias("_fragment"), "first_line", "last_line")
    inside = (F.col("fragment") == F.col("_fragment")) & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    return lines.join(done, inside, "left_anti")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def current_version(spark: SparkSession, store: str) -> str:
    """The live version folder: the highest-numbered one with a commit marker, else ``v0000``."""
    root, fs = _fs_path(spark, store)
    best = 0
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and len(name) == 5 and name[0] == "v" and name[1:].isdigit():
                marker, _ = _fs_path(spark, os.path.join(store, name, "_COMMITTED"))
                if fs.exists(marker):
                    best = max(best, int(name[1:]))
    return f"v{best:04d}"


def _commit(spark: SparkSession, store: str, version: str) -> None:
    """Write the commit marker that makes ``version`` the live one."""
    p, fs = _fs_path(spark, os.path.join(store, version, "_COMMITTED"))
    fs.create(p, True).close()


def _fresh_version(spark: SparkSession, store: str, version: str) -> str:
    """The first version number after ``version`` whose folder does not exist yet.

    A rewrite that failed before its commit leaves a folder behind; it is skipped, never
    reused or removed.
    """
    n = int(version[1:]) + 1
    while _exists(spark, os.path.join(store, f"v{n:04d}")):
        n += 1
    return f"v{n:04d}"


def _part(spark: SparkSession, store: str, name: str, version: str | None = None) -> str:
    return os.path.join(store, version or current_version(spark, store), name)


def committed_batches(spark: SparkSession, store: str, version: str | None = None) -> list[str]:
    """Keys of the committed batch attempts of a version (from their marker files)."""
    path, fs = _fs_path(spark, _part(spark, store, "commits", version))
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isFile())


def _committed(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of the batch attempts ``keys``; other attempts' folders are not even read.

    A filter, not a join: joining by batch would gather all rows of a large batch in one task.
    """
    return df.filter(F.col("batch").isin(keys))


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the planner knows to be empty, so nothing is shuffled to join it."""
    return spark.createDataFrame([], schema).limit(0)


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Fragments of the committed batch attempts."""
    path = _part(spark, store, "ledger")
    if not _exists(spark, path):
        return _no_rows(spark, LEDGER_SCHEMA)
    return _committed(spark.read.schema(LEDGER_SCHEMA).parquet(path), committed_batches(spark, store))


def read_facts(spark: SparkSession, store: str) -> DataFrame:
    """Stored partial sums of the committed batch attempts."""
    path = _part(spark, store, "facts")
    if not _exists(spark, path):
        return _no_rows(spark, FACT_SCHEMA)
    return _committed(spark.read.schema(FACT_SCHEMA).parquet(path), committed_batches(spark, store))


def read_rollups(spark: SparkSession, store: str) -> DataFrame:
    """The read view: committed batches summed, summary and minute gaps zero-filled."""
    return finish_rollups(read_facts(spark, store).select(*ROLLUP_COLUMNS))


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Append new files only; partition values include the attempt key, so nothing is replaced."""
    df.write.mode("append").partitionBy(*partitions).parquet(path)


def _mark(spark: SparkSession, store: str, version: str, key: str) -> None:
    p, fs = _fs_path(spark, os.path.join(store, version, "commits", key))
    fs.create(p, True).close()


def retained_to(spark: SparkSession, store: str, version: str | None = None) -> str:
    """The newest day (``YYYY-MM-DD``) as of which retention was applied; empty before the first time."""
    path, fs = _fs_path(spark, _part(spark, store, "retained", version))
    return max((st.getPath().getName() for st in fs.listStatus(path)), default="") if fs.exists(path) else ""


def ingest_fragments(
    spark: SparkSession, lines: DataFrame, catalog: DataFrame, store: str, batch_id: str | None = None
) -> str:
    """Add the lines not yet in the ledger to the store, as one batch.

    The ledger knows the line ranges of each fragment that were ingested, so a fragment may
    arrive in parts and repeating input changes nothing;
    within the batch each (fragment, line_no) counts once. Returns the attempt key. A
    failed attempt stays uncommitted and is ignored; running the batch again ingests
    exactly the lines that are not yet committed.
    """
    batch = f"{batch_id or uuid.uuid4().hex}.{uuid.uuid4().hex[:12]}"
    version = current_version(spark, store)
    new_lines = undelivered(lines, read_ledger(spark, store))
    kept = ("fragment", "line_no", "accepted", "raw_text")
    parsed = distinct_lines(counted_requests(parsed_lines(new_lines), also=kept), together=LINES_TOGETHER).persist()
    services = batch_aggregates(parsed.filter("accepted"), ["service"]).persist()
    try:
        others = batch_aggregates(parsed.filter("accepted"), [name for name in ROLLUPS if name != "service"])
        rows = stored_rows(others, catalog, services).withColumns(
            {"day": F.to_date("period"), "batch": F.lit(batch)}
        )
        _write(spread_by(rows, "rollup", "day"), _part(spark, store, "facts", version), ["rollup", "day", "batch"])
        rejects = parsed.filter(~F.col("accepted")).select("fragment", "line_no", "raw_text", F.lit(batch).alias("batch"))
        _write(rejects, _part(spark, store, "rejects", version), ["batch"])
        unknown = unknown_service_rows(services, catalog).withColumn("batch", F.lit(batch))
        _write(unknown, _part(spark, store, "unknown_services", version), ["batch"])
        ledger = line_ranges(parsed).withColumn("batch", F.lit(batch))
        _write(ledger, _part(spark, store, "ledger", version), ["batch"])
        _mark(spark, store, version, batch)
    finally:
        services.unpersist()
        parsed.unpersist()
    return batch


def add_rollups(spark: SparkSession, rollups: DataFrame, store: str, batch_id: str) -> None:
    """Add computed rollup rows to the store as batch ``batch_id``; a batch that is committed already is left alone."""
    version = current_version(spark, store)
    if any(key.rpartition(".")[0] == batch_id for key in committed_batches(spark, store, version)):
        return
    batch = f"{batch_id}.{uuid.uuid4().hex[:12]}"
    rows = rollups.select(*ROLLUP_COLUMNS).withColumns({"day": F.to_date("period"), "batch": F.lit(batch)})
    _write(spread_by(rows, "rollup", "day"), _part(spark, store, "facts", version), ["rollup", "day", "batch"])
    _mark(spark, store, version, batch)


def rewrite(
    spark: SparkSession, store: str, facts: DataFrame, ledger: DataFrame | None = None,
    dimension: DataFrame | None = None, batches: list[str] | None = None, retained: str = "",
) -> str:
    """Write ``facts`` (ledger and dimension carried over unless given) as a new version, then commit it.

    ``batches`` names the batch keys of the new rows where they differ from the live ones, and
    ``retained`` the day as of which the new rows had retention applied. Everything is
    materialized in the new folder before the commit marker is written, so a failed rewrite
    leaves the live version as it was. Returns the new version.
    """
    old = current_version(spark, store)
    new = _fresh_version(spark, store, old)
    ledger = ledger if ledger is not None else read_ledger(spark, store)
    if dimension is not None:
        dimension.write.mode("append").partitionBy("dimension").parquet(_part(spark, store, "dimension", new))
    facts = facts.withColumn("day", F.to_date("period")) if "day" not in facts.columns else facts
    _write(spread_by(facts.select(*FACT_SCHEMA.names), "rollup", "day"),
           _part(spark, store, "facts", new), ["rollup", "day", "batch"])
    _write(ledger.select(*LEDGER_SCHEMA.names), _part(spark, store, "ledger", new), ["batch"])
    for key in batches or committed_batches(spark, store, old):
        _mark(spark, store, new, key)
    if day := max(retained, retained_to(spark, store, old)):
        p, fs = _fs_path(spark, os.path.join(store, new, "retained", day))
        fs.create(p, True).close()
    _commit(spark, store, new)
    return new


DIMENSION_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("id", T.LongType()),
])


def read_dimension(spark: SparkSession, store: str) -> DataFrame:
    """The stored (dimension, key, id) table of the live version; empty when none is stored."""
    path = _part(spark, store, "dimension")
    if not _exists(spark, path):
        return _no_rows(spark, DIMENSION_SCHEMA)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(path)


def update_dimension(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Give new (dimension, key) pairs ids after the stored ones and store the result in place of the old table.

    Existing ids never change. The new table is written as a new version (facts and ledger
    carried over), so readers of the old version are never disturbed.
    """
    from mapwatch.operators.maintenance import encode_dimension

    dim = encode_dimension(keys, read_dimension(spark, store))
    version = rewrite(spark, store, read_facts(spark, store), dimension=dim)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(_part(spark, store, "dimension", version))


def retain(spark: SparkSession, store: str, as_of, days: int = 30) -> str:
    """Apply retention to the live version: service days older than ``as_of - days`` go, and on a
    Monday the client, referer and agent rollups and their dimensions are emptied.

    Written as a new version: emptied day partitions simply do not exist in it.
    """
    from mapwatch.operators.maintenance import apply_retention

    kept = apply_retention(read_facts(spark, store), as_of, days)
    monday = spark.range(1).select((F.dayofweek(F.lit(as_of)) == 2).alias("m")).first().m
    dim = read_dimension(spark, store)
    if monday:
        dim = dim.filter(~F.col("dimension").isin("client", "referer", "agent"))
    return rewrite(spark, store, kept, dimension=dim, retained=f"{as_of:%Y-%m-%d}")


def rollback(spark: SparkSession, store: str, cutoff) -> DataFrame:
    """Remove every row at or after ``cutoff``; returns rows removed and kept per rollup.

    Counts and stored rows are those of the read view, so the kept rows are stored as one batch.
    """
    from mapwatch.operators.maintenance import rollback_counts, rollback_to

    rows = read_rollups(spark, store)
    counts = rollback_counts(rows, cutoff).collect()
    _rewrite_as_one_batch(spark, store, rollback_to(rows, cutoff))
    return spark.createDataFrame(counts, "rollup string, removed bigint, kept bigint")


def _rewrite_as_one_batch(spark: SparkSession, store: str, rows: DataFrame) -> str:
    ledger = read_ledger(spark, store).drop("batch").distinct().withColumn("batch", F.lit("compacted"))
    return rewrite(spark, store, rows.withColumn("batch", F.lit("compacted")), ledger=ledger,
                   dimension=read_dimension(spark, store), batches=["compacted"])


def compact_store(spark: SparkSession, store: str) -> str:
    """Collapse all committed batches into one batch by summing duplicate keys, as a new version."""
    from mapwatch.operators.maintenance import compact

    return _rewrite_as_one_batch(spark, store, compact(read_facts(spark, store).select(*ROLLUP_COLUMNS)))
