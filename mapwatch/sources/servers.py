"""Server telemetry sources: paged log messages and polled instance statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Epoch milliseconds Spark can hold as a timestamp (years 1 to 9999), checked before converting.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def millis_to_timestamp(ms: F.Column) -> F.Column:
    """Epoch milliseconds as a UTC timestamp; null when out of range instead of failing the task."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def server_log_messages(pages: DataFrame) -> DataFrame:
    """One row per message of every distinct page, with its 1-based position on the page.

    A page fetched twice holds the same rows under the same (server, query, page) key, so
    copies are dropped by that key; identical messages on different pages all stay.
    """
    distinct_pages = pages.dropDuplicates(["server_id", "query_start_ms", "page_no"])
    exploded = distinct_pages.select(
        "server_id", "query_start_ms", "page_no", F.posexplode("log_messages").alias("_pos", "m")
    )
    return exploded.select(
        "server_id", "query_start_ms", "page_no",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        millis_to_timestamp(F.col("m.time")).alias("time"),
        F.col("m.type").alias("level"),
        F.col("m.machine").alias("machine"),
        F.col("m.code").cast("int").alias("code"),
        F.col("m.source").alias("source"),
        F.col("m.elapsed").alias("elapsed"),
        F.col("m.message").alias("message"),
    )


def instance_samples(payloads: DataFrame) -> DataFrame:
    """Usable statistics of each poll, from the first machine of the payload only.

    Error payloads, payloads without a first machine and payloads whose statistics are
    unavailable give no row; a null status is not an error.
    """
    first = F.get(F.col("per_machine"), 0)
    rows = payloads.select(
        "sample_id", "service_id", "sampled_at", F.col("status"), first.alias("m")
    ).filter(
        (F.col("status").isNull() | (F.col("status") != "error"))
        & F.col("m").isNotNull()
        & F.coalesce(F.col("m.isStatisticsAvailable"), F.lit(False))
    )
    return rows.select(
        "sample_id", "service_id", "sampled_at",
        F.col("m.machine").alias("machine"),
        F.col("m.busy").alias("busy"),
        F.col("m.free").alias("free"),
        F.col("m.initializing").alias("initializing"),
        F.col("m.max").alias("max"),
        F.col("m.notCreated").alias("not_created"),
        F.col("m.totalBusyTime").alias("total_busy_time"),
        F.col("m.transactions").alias("transactions"),
    )
