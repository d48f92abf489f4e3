"""Hourly and minute rollups of requests by client, referer, agent, service and site.

All six rollups come from one scan through grouping sets, so the parsed requests are
read once and partially aggregated on the map side before a single shuffle. Heavy
clients therefore never put their raw rows into one task.

Long form: ``rollup, period, key, hits, errors, nbytes, export_mapdraws, wms_mapdraws``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.urls import with_referer_query_mode, with_service_columns
from mapwatch.operators.common import time_spine

ROLLUPS = ("client", "referer", "agent", "service", "summary", "minute")
MEASURES = ("hits", "errors", "nbytes", "export_mapdraws", "wms_mapdraws")
KEY_COLUMNS = ("rollup", "period", "key")
ROLLUP_COLUMNS = KEY_COLUMNS + MEASURES


def tag_requests(requests: DataFrame) -> DataFrame:
    """Add folder, service, type and the map-draw flags to accepted requests."""
    return with_service_columns(requests, F.col("path"))


# The grouping columns of each rollup's grouping set.
ROLLUP_SETS = {
    "client": ["hour", "ip"],
    "agent": ["hour", "user_agent"],
    "referer": ["hour", "ref"],
    "service": ["hour", "folder", "service", "service_type"],
    "summary": ["hour"],
    "minute": ["minute"],
}


COUNTED_COLUMNS = (
    "minute", "ip", "user_agent", "ref", "folder", "service", "service_type", "errors", "nbytes", "export_draw", "wms_draw",
)


def counted_requests(requests: DataFrame, names=ROLLUPS, also: tuple[str, ...] = ()) -> DataFrame:
    """What the named rollups (default all) count of each request, besides the columns ``also``.

    Only the expressions the named rollups need are computed (the service regex, the
    referer split). Paths, the longest part of most requests, are left behind.
    """
    rows = tag_requests(requests) if "service" in names else requests.withColumns(
        {c: F.lit(None).cast("string") for c in ("folder", "service", "service_type")}
        | {"export_draw": F.lit(False), "wms_draw": F.lit(False)}
    )
    rows = with_referer_query_mode(rows, "referer", "ref") if "referer" in names else rows.withColumn(
        "ref", F.lit(None).cast("string")
    )
    return rows.withColumn("minute", F.date_trunc("minute", "ts")).select(*also, *COUNTED_COLUMNS)


def batch_aggregates(counted: DataFrame, names=ROLLUPS) -> DataFrame:
    """One pass of partial sums of :func:`counted_requests` for the named rollups, before the catalog is applied.

    Service rows still carry the raw ``folder, service, service_type`` of the path so
    that unknown services can be reported from the same aggregate.
    """
    names = [n for n in ROLLUPS if n in names]
    tagged = counted.withColumn("hour", F.date_trunc("hour", "minute"))
    cols = ["hour", "minute", "ip", "user_agent", "ref", "folder", "service", "service_type"]
    sets = [ROLLUP_SETS[n] for n in names]
    agg = tagged.groupingSets(sets, *cols).agg(
        F.grouping_id(*cols).alias("gid"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if("errors").alias("errors"),
        F.sum("nbytes").alias("nbytes"),
        F.count_if("export_draw").alias("export_mapdraws"),
        F.count_if("wms_draw").alias("wms_mapdraws"),
    )

    # grouping_id sets a bit for every column left out of the set (first column = highest bit).
    def gid(present: list[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in present)

    rollup = F.lit(None).cast("string")
    for name in reversed(names):
        rollup = F.when(F.col("gid") == gid(ROLLUP_SETS[name]), F.lit(name)).otherwise(rollup)
    return agg.withColumn("rollup", rollup).drop("gid")


def service_hourly(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly measures and map draws of known services, keyed by folder, service and type.

    Requests are aggregated to one row per hour and service triple first, so the catalog
    join sees aggregates, never raw requests.
    """
    tagged = tag_requests(requests).filter(F.col("folder").isNotNull())
    agg = tagged.groupBy(F.date_trunc("hour", "ts").alias("hour"), "folder", "service", "service_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if("errors").alias("errors"),
        F.sum("nbytes").alias("nbytes"),
        F.count_if("export_draw").alias("export_mapdraws"),
        F.count_if("wms_draw").alias("wms_mapdraws"),
    )
    known = catalog.filter(F.col("folder").isNotNull()).select("folder", "service", "service_type").distinct()
    return agg.join(known, ["folder", "service", "service_type"], "inner")


def known_service_rows(aggregates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Service rows of known services, keyed ``folder/service/type`` (case-sensitive match)."""
    svc = aggregates.filter((F.col("rollup") == "service") & F.col("folder").isNotNull())
    known = catalog.filter(F.col("folder").isNotNull()).select("folder", "service", "service_type")
    return svc.join(known, ["folder", "service", "service_type"], "inner")


def unknown_service_rows(aggregates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hits per hour and service triple that the catalog lacks; the catalog never grows."""
    svc = aggregates.filter((F.col("rollup") == "service") & F.col("folder").isNotNull())
    known = catalog.filter(F.col("folder").isNotNull()).select("folder", "service", "service_type")
    return svc.join(known, ["folder", "service", "service_type"], "left_anti").select(
        F.col("hour"), "folder", "service", "service_type", "hits"
    )


def stored_rows(aggregates: DataFrame, catalog: DataFrame, services: DataFrame | None = None) -> DataFrame:
    """Long-form rows of one batch as they are stored, without zero fill.

    The service rows of the batch may be given apart from its other ``aggregates``.

    Each hour's map draws of known services are stored as a summary row of their own, which
    adds to that hour, so site totals do not depend on how long service rows are kept.
    """
    null_long = F.lit(None).cast("bigint")
    base = aggregates.filter(F.col("rollup") != "service")
    key = (
        F.when(F.col("rollup") == "client", F.col("ip"))
        .when(F.col("rollup") == "agent", F.col("user_agent"))
        .when(F.col("rollup") == "referer", F.col("ref"))
    )
    period = F.when(F.col("rollup") == "minute", F.col("minute")).otherwise(F.col("hour"))
    others = base.select(
        "rollup", period.alias("period"), key.alias("key"), "hits", "errors", "nbytes",
        null_long.alias("export_mapdraws"), null_long.alias("wms_mapdraws"),
    )
    services = known_service_rows(aggregates if services is None else services, catalog).select(
        "rollup", F.col("hour").alias("period"),
        F.concat_ws("/", "folder", "service", "service_type").alias("key"),
        "hits", "errors", "nbytes", "export_mapdraws", "wms_mapdraws",
    )
    zero = F.lit(0).cast("bigint")
    draws = services.groupBy("period").agg(
        F.sum("export_mapdraws").alias("export_mapdraws"), F.sum("wms_mapdraws").alias("wms_mapdraws")
    ).select(
        F.lit("summary").alias("rollup"), "period", F.lit(None).cast("string").alias("key"),
        zero.alias("hits"), zero.alias("errors"), zero.alias("nbytes"), "export_mapdraws", "wms_mapdraws",
    )
    return others.unionByName(services).unionByName(draws)


def sum_rollups(rows: DataFrame) -> DataFrame:
    """Sum stored rows by ``(rollup, period, key)``; a measure null everywhere stays null.

    A batch holds most keys once, so rows are gathered by key before anything is added up.
    """
    return rows.repartition(*KEY_COLUMNS).groupBy(*KEY_COLUMNS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def finish_rollups(rows: DataFrame) -> DataFrame:
    """Stored rows to the read view.

    Sums over batches and zero-fills summary hours and minutes over the whole range.
    """
    summed = sum_rollups(rows)
    keyed = summed.filter(F.col("rollup").isin("client", "referer", "agent", "service"))
    summary = summed.filter(F.col("rollup") == "summary").select("period", *MEASURES)
    hours = time_spine(summary, "period", "hour", "period")
    summary_rows = (
        hours.join(summary, "period", "left").select(
            F.lit("summary").alias("rollup"), "period", F.lit(None).cast("string").alias("key"),
            *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        )
    )
    minute = summed.filter(F.col("rollup") == "minute").select("period", "hits", "errors", "nbytes")
    minutes = time_spine(minute, "period", "minute", "period")
    minute_rows = minutes.join(minute, "period", "left").select(
        F.lit("minute").alias("rollup"), "period", F.lit(None).cast("string").alias("key"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("hits", "errors", "nbytes")],
        F.lit(None).cast("bigint").alias("export_mapdraws"),
        F.lit(None).cast("bigint").alias("wms_mapdraws"),
    )
    return keyed.select(*ROLLUP_COLUMNS).unionByName(summary_rows).unionByName(minute_rows)


def compute_rollups(requests: DataFrame, catalog: DataFrame, names=ROLLUPS) -> DataFrame:
    """The named rollups (default all six) of a set of accepted requests, in one pass.

    Summary rows carry map draws from the service rows, so asking for the summary also
    aggregates services; only the named rollups are returned.
    """
    needed = set(names) | ({"service"} if "summary" in names else set())
    rows = finish_rollups(stored_rows(batch_aggregates(counted_requests(requests, needed), needed), catalog))
    return rows if set(names) >= set(ROLLUPS) else rows.filter(F.col("rollup").isin(*names))


def rollup_rows(rollups: DataFrame, name: str) -> DataFrame:
    if name not in ROLLUPS:
        raise ValueError(f"unknown rollup {name!r}")
    return rollups.filter(F.col("rollup") == name)


def single_rollup(requests: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """One rollup's read view, computed with a plain aggregate instead of all grouping sets.

    Gives exactly the rows of ``rollup_rows(compute_rollups(...), name)``; reports that read
    only one dimension use it so that the other five are never computed.
    """
    null_long = F.lit(None).cast("bigint")
    measures = [
        F.count(F.lit(1)).alias("hits"),
        F.count_if("errors").alias("errors"),
        F.sum("nbytes").alias("nbytes"),
    ]
    hour = F.date_trunc("hour", "ts")
    keys = {"client": F.col("ip"), "agent": F.col("user_agent"), "referer": F.col("_ref")}
    if name in keys:
        rows = with_referer_query_mode(requests, "referer", "_ref") if name == "referer" else requests
        agg = rows.groupBy(hour.alias("period"), keys[name].alias("key")).agg(*measures)
        return agg.select(
            F.lit(name).alias("rollup"), "period", "key", "hits", "errors", "nbytes",
            null_long.alias("export_mapdraws"), null_long.alias("wms_mapdraws"),
        )
    if name == "service":
        svc = service_hourly(requests, catalog)
        return svc.select(
            F.lit("service").alias("rollup"), F.col("hour").alias("period"),
            F.concat_ws("/", "folder", "service", "service_type").alias("key"),
            "hits", "errors", "nbytes", "export_mapdraws", "wms_mapdraws",
        )
    if name == "summary":
        totals = requests.groupBy(hour.alias("period")).agg(*measures)
        draws = service_hourly(requests, catalog).groupBy(F.col("hour").alias("period")).agg(
            F.sum("export_mapdraws").alias("export_mapdraws"), F.sum("wms_mapdraws").alias("wms_mapdraws")
        )
        hours = time_spine(totals, "period", "hour", "period")
        return hours.join(totals, "period", "left").join(draws, "period", "left").select(
            F.lit("summary").alias("rollup"), "period", F.lit(None).cast("string").alias("key"),
            *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        )
    if name == "minute":
        totals = requests.groupBy(F.date_trunc("minute", "ts").alias("period")).agg(*measures)
        minutes = time_spine(totals, "period", "minute", "period")
        return minutes.join(totals, "period", "left").select(
            F.lit("minute").alias("rollup"), "period", F.lit(None).cast("string").alias("key"),
            *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("hits", "errors", "nbytes")],
            null_long.alias("export_mapdraws"), null_long.alias("wms_mapdraws"),
        )
    raise ValueError(f"unknown rollup {name!r}")


def unknown_service_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hits per hour and service triple that the catalog lacks (case-sensitive); the catalog never grows."""
    tagged = tag_requests(requests).filter(F.col("folder").isNotNull())
    agg = tagged.groupBy(F.date_trunc("hour", "ts").alias("hour"), "folder", "service", "service_type").agg(
        F.count(F.lit(1)).alias("hits")
    )
    known = catalog.filter(F.col("folder").isNotNull()).select("folder", "service", "service_type").distinct()
    return agg.join(known, ["folder", "service", "service_type"], "left_anti").select(
        "hour", "folder", "service", "service_type", "hits"
    )
