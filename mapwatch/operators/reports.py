"""The daily report's tables, computed from stored hourly and minute rollups.

Inputs are rollup rows in long form (``rollup, period, key`` and the measures). The
"latest day" is always a scalar subquery over the rows, so it is found by one small
aggregate and never by collecting data to the driver. Top-k cuts are bounded lists
(at most a few dozen keys), which is what makes their broadcast joins safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.functions.urls import with_referer_query_mode
from mapwatch.operators.common import GIB, MIB, TIB, pct, time_spine

DIMENSIONS = ("client", "referer", "agent", "service")


def rows_of(rollups: DataFrame, rollup: str) -> DataFrame:
    return rollups.filter(F.col("rollup") == rollup)


def latest_day(rows: DataFrame, ts: str = "period") -> Column:
    """The newest UTC date among ``rows``, as a scalar subquery column."""
    return rows.select(F.max(F.to_date(ts))).scalar()


def latest_day_rows(rows: DataFrame, ts: str = "period") -> DataFrame:
    """Rows of the newest UTC date in the data (a date comparison, not a day of month)."""
    return rows.filter(F.to_date(ts) == latest_day(rows, ts))


def _day_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(
        F.sum("hits").alias("hits"), F.sum("errors").alias("errors"), F.sum("nbytes").alias("nbytes")
    )


def _with_shares(per_key: DataFrame, totals: Column) -> DataFrame:
    """Add the share columns against a one-row struct of day totals."""
    return per_key.select(
        "*",
        pct(F.col("hits"), totals["hits"]).alias("pct_hits"),
        (F.col("nbytes") / GIB).alias("gib"),
        pct(F.col("nbytes"), totals["nbytes"]).alias("pct_bytes"),
        pct(F.col("errors"), totals["hits"]).alias("error_pct_of_hits"),
        pct(F.col("errors"), totals["errors"]).alias("pct_errors"),
    )


def _totals_scalar(rows: DataFrame) -> Column:
    return rows.select(
        F.struct(
            F.sum("hits").alias("hits"), F.sum("errors").alias("errors"), F.sum("nbytes").alias("nbytes")
        )
    ).scalar()


def top_clients(rollups: DataFrame, n: int = 5) -> DataFrame:
    """Union of the latest day's ``n`` clients with most hits and ``n`` with most bytes."""
    day = latest_day_rows(rows_of(rollups, "client"))
    per_ip = day.groupBy(F.col("key").alias("ip")).agg(F.sum("hits").alias("hits"), F.sum("nbytes").alias("nbytes"))
    by_hits = per_ip.orderBy(F.desc("hits"), F.asc("ip")).limit(n).select("ip", F.lit(True).alias("by_hits"))
    by_bytes = per_ip.orderBy(F.desc("nbytes"), F.asc("ip")).limit(n).select("ip", F.lit(True).alias("by_bytes"))
    flags = by_hits.join(by_bytes, "ip", "full")
    return per_ip.join(F.broadcast(flags), "ip").select(
        "ip", "hits", "nbytes",
        F.coalesce("by_hits", F.lit(False)).alias("by_hits"),
        F.coalesce("by_bytes", F.lit(False)).alias("by_bytes"),
    )


def share_table(rollups: DataFrame, dimension: str, limit: int = 15) -> DataFrame:
    """Latest-day hits, bytes and errors per key with shares of the day's totals.

    Totals are over all keys of the day, taken before the cut: the top ``limit`` keys by
    hits for referers and agents, the :func:`top_clients` set for clients.
    """
    if dimension not in ("client", "referer", "agent"):
        raise ValueError(f"dimension must be client, referer or agent, not {dimension!r}")
    day = latest_day_rows(rows_of(rollups, dimension))
    per_key = _day_totals(day)
    if dimension == "client":
        keys = top_clients(rollups).select(F.col("ip").alias("key"))
        kept = per_key.join(F.broadcast(keys), "key", "left_semi")
    else:
        kept = per_key.orderBy(F.desc("hits"), F.asc("key")).limit(limit)
    out = _with_shares(kept, _totals_scalar(day))
    return out.select(
        F.lit(dimension).alias("dimension"), "key", "hits", "pct_hits", "gib", "pct_bytes", "errors",
        "error_pct_of_hits", "pct_errors",
    )


def top_keys(rollups: DataFrame, dimension: str, n: int = 7) -> DataFrame:
    """The ``n`` keys with most valid hits (hits - errors) on the latest day, ranked from 1."""
    if dimension not in ("referer", "agent"):
        raise ValueError(f"dimension must be referer or agent, not {dimension!r}")
    day = latest_day_rows(rows_of(rollups, dimension))
    valid = day.groupBy("key").agg(F.sum(F.col("hits") - F.col("errors")).alias("valid_hits"))
    order = [F.desc("valid_hits"), F.asc("key")]
    top = valid.orderBy(*order).limit(n)
    return top.select(
        F.lit(dimension).alias("dimension"), "key", "valid_hits",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def top_key_series(rollups: DataFrame, dimension: str) -> DataFrame:
    """Whole hourly history of the latest day's top keys, as a rate and a volume."""
    if dimension == "client":
        keys = top_clients(rollups).select(F.col("ip").alias("key"))
        rate = F.col("hits") / 3600.0
        volume = F.col("nbytes") / MIB
    else:
        keys = top_keys(rollups, dimension).select("key")
        rate = (F.col("hits") - F.col("errors")) / 3600.0
        volume = F.col("nbytes") / GIB
    rows = rows_of(rollups, dimension).join(F.broadcast(keys), "key", "left_semi")
    per_hour = rows.groupBy(F.col("period").alias("hour"), "key").agg(
        F.sum("hits").alias("hits"), F.sum("errors").alias("errors"), F.sum("nbytes").alias("nbytes")
    )
    return per_hour.select(
        F.lit(dimension).alias("dimension"), "hour", "key", rate.alias("rate"), volume.alias("volume")
    )


def top_with_others(rollups: DataFrame, n: int = 5, dimension: str = "referer") -> DataFrame:
    """The latest day's top ``n`` keys by hits plus one ``others`` row for the rest."""
    day = latest_day_rows(rows_of(rollups, dimension))
    per_key = day.groupBy("key").agg(F.sum("hits").alias("hits"))
    top = per_key.orderBy(F.desc("hits"), F.asc("key")).limit(n)
    rest = per_key.join(F.broadcast(top.select("key")), "key", "left_anti")
    others = rest.agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("_n")).filter("_n > 0").select(
        F.lit("others").alias("key"), "hits"
    )
    return top.unionByName(others)


def referer_403_share(requests: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` referers by hits with their 403s as shares of all hits and of all 403s."""
    rows = with_referer_query_mode(requests, "referer", "_ref").select(F.col("_ref").alias("referer"), "status")
    per_ref = rows.groupBy("referer").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status") == 403).alias("forbidden")
    )
    totals = per_ref.select(F.struct(F.sum("hits").alias("hits"), F.sum("forbidden").alias("f"))).scalar()
    top = per_ref.orderBy(F.desc("hits"), F.asc("referer")).limit(n)
    return top.select(
        "referer", "hits", "forbidden",
        pct(F.col("forbidden"), totals["hits"]).alias("pct_of_hits"),
        pct(F.col("forbidden"), totals["f"]).alias("pct_of_403"),
    )


def referer_byte_share(rollups: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` referers by bytes over the whole history, with GiB and share of bytes."""
    per_ref = rows_of(rollups, "referer").groupBy(F.col("key").alias("referer")).agg(
        F.sum("nbytes").alias("nbytes")
    )
    total = per_ref.select(F.sum("nbytes")).scalar()
    top = per_ref.orderBy(F.desc("nbytes"), F.asc("referer")).limit(n)
    return top.select("referer", "nbytes", (F.col("nbytes") / GIB).alias("gib"), pct(F.col("nbytes"), total).alias("pct_bytes"))


def pivot_by_peak(rollups: DataFrame, dimension: str = "referer") -> DataFrame:
    """Hour-by-key table of the top keys' rates, columns ordered by each key's peak, largest first.

    The key list is the bounded top-k set, collected to name the pivot's columns; cells a
    key lacks stay null.
    """
    series = top_key_series(rollups, dimension)
    peaks = series.groupBy("key").agg(F.max("rate").alias("peak")).orderBy(F.desc("peak"), F.asc("key"))
    keys = [r["key"] for r in peaks.collect()]
    if not keys:
        return series.select("hour").limit(0)
    return series.groupBy("hour").pivot("key", keys).agg(F.first("rate")).orderBy("hour")


def split_service_key(rows: DataFrame) -> DataFrame:
    """Service rollup rows with ``folder, service, service_type`` split out of ``key``."""
    parts = F.split(F.col("key"), "/")
    return rows.withColumns({"folder": parts[0], "service": parts[1], "service_type": parts[2]})


def folder_service_series(rollups: DataFrame) -> DataFrame:
    """Valid hits per service and hour for folders active on the latest day, as the report labels them."""
    svc = split_service_key(rows_of(rollups, "service"))
    active = latest_day_rows(svc).select("folder").distinct()
    rows = svc.join(F.broadcast(active), "folder", "left_semi")
    types = F.size(F.collect_set("service_type").over(Window.partitionBy("folder", "service")))
    rows = rows.withColumn(
        "label", F.when(types > 1, F.concat_ws("/", "service", "service_type")).otherwise(F.col("service"))
    )
    series = rows.groupBy("folder", F.col("period").alias("hour"), "label").agg(
        F.sum(F.col("hits") - F.col("errors")).alias("valid")
    )
    series = series.withColumn("_peak", F.max("valid").over(Window.partitionBy("folder", "label")))
    series = series.filter(F.col("_peak") > 1)
    per_second = F.max("valid").over(Window.partitionBy("folder")) > 3600
    series = series.withColumn("per_second", per_second)
    return series.select(
        "folder", "hour", "label",
        F.when(F.col("per_second"), F.col("valid") / 3600.0).otherwise(F.col("valid").cast("double")).alias("value"),
        "per_second",
    )


def summary_with_map_draws(rollups: DataFrame) -> DataFrame:
    """Each summary hour with its map draws of known services (0 when none)."""
    return rows_of(rollups, "summary").select(
        F.col("period").alias("hour"), "hits", "errors", "nbytes",
        (F.coalesce("export_mapdraws", F.lit(0)) + F.coalesce("wms_mapdraws", F.lit(0))).cast("bigint").alias("mapdraws"),
    )


def daily_throughput(rollups: DataFrame) -> DataFrame:
    """Daily hits, errors and map draws, each also per second, with empty days as zero."""
    hourly = summary_with_map_draws(rollups)
    per_day = hourly.groupBy(F.to_date("hour").alias("day")).agg(
        F.sum("hits").alias("hits"), F.sum("errors").alias("errors"), F.sum("mapdraws").alias("mapdraws")
    )
    days = time_spine(
        per_day.select(F.col("day").cast("timestamp").alias("t")), "t", "day", "t"
    ).select(F.to_date("t").alias("day"))
    full = days.join(per_day, "day", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("hits", "errors", "mapdraws")]
    full = full.select("day", *cols)
    return full.select(
        "*", *[(F.col(c) / 86400.0).alias(f"{c}_per_second") for c in ("hits", "errors", "mapdraws")]
    )


def daily_bandwidth(rollups: DataFrame) -> DataFrame:
    """TiB per day, and on every row the GiB of the 24 latest summary hours."""
    summary = rows_of(rollups, "summary")
    last_24 = summary.orderBy(F.desc("period")).limit(24).select(F.sum("nbytes")).scalar()
    per_day = summary.groupBy(F.to_date("period").alias("day")).agg(F.sum("nbytes").alias("nbytes"))
    return per_day.select("day", "nbytes", (F.col("nbytes") / TIB).alias("tib"), (last_24 / GIB).alias("last_24h_gib"))


def rolling_rates(rollups: DataFrame, n: int = 15, minutes: int = 4320) -> DataFrame:
    """Trailing ``n``-minute mean, min and max of hits and errors per second.

    Only the last ``minutes`` zero-filled minute rows enter the window, so its single
    ordered partition is bounded by that count, not by the data.
    """
    minute = rows_of(rollups, "minute")
    last = minute.select(F.max("period")).scalar()
    recent = minute.filter(F.col("period") > last - F.make_dt_interval(mins=F.lit(minutes)))
    w = Window.orderBy("period").rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(w) == n
    out = recent.select(
        F.col("period").alias("minute"),
        (F.col("hits") / 60.0).alias("hits_ps"),
        (F.col("errors") / 60.0).alias("errors_ps"),
    )
    w = Window.orderBy("minute").rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(w) == n
    cols = []
    for m in ("hits", "errors"):
        v = F.col(f"{m}_ps")
        cols += [
            F.when(full, F.avg(v).over(w)).alias(f"{m}_mean"),
            F.when(full, F.min(v).over(w)).alias(f"{m}_min"),
            F.when(full, F.max(v).over(w)).alias(f"{m}_max"),
        ]
    out = out.select("minute", "hits_ps", "errors_ps", *cols)
    return out.select(
        "minute", "hits_ps", "hits_mean", "hits_min", "hits_max", "errors_ps", "errors_mean", "errors_min", "errors_max"
    )


def peak_burst(rolling: DataFrame, rows: int = 1440) -> DataFrame:
    """Largest trailing maximum hit rate over the last ``rows`` minutes, and its first minute."""
    last = rolling.select(F.max("minute")).scalar()
    recent = rolling.filter(F.col("minute") > last - F.make_dt_interval(mins=F.lit(rows)))
    # Largest hits_max first, then the earliest minute: max over (value, -epoch).
    key = F.struct(F.col("hits_max").alias("v"), (-F.unix_seconds("minute")).alias("neg_t"))
    agg = recent.agg(F.max(F.when(F.col("hits_max").isNotNull(), key)).alias("b"))
    return agg.select(
        F.col("b")["v"].alias("peak"),
        F.timestamp_seconds(-F.col("b")["neg_t"]).alias("minute"),
    )


def pad_to_minutes(rollups: DataFrame, hours: int = 72) -> DataFrame:
    """Map draws of the last ``hours`` hourly points spread over minutes, each / 3600.

    Each hourly point fills the minutes up to the next point; the last point fills only
    its own minute. The series has at most ``hours`` rows, so its ordered window is small.
    """
    hourly = summary_with_map_draws(rollups)
    last = hourly.select(F.max("hour")).scalar()
    recent = hourly.filter(F.col("hour") > last - F.make_dt_interval(hours=F.lit(hours)))
    nxt = F.lead("hour").over(Window.orderBy("hour"))
    spans = recent.select("hour", "mapdraws", nxt.alias("_next"))
    stop = F.coalesce(F.col("_next") - F.expr("interval 1 minute"), F.col("hour"))
    minutes = spans.select(
        F.explode(F.sequence("hour", stop, F.expr("interval 1 minute"))).alias("minute"),
        (F.col("mapdraws") / 3600.0).alias("value"),
    )
    return minutes


def agent_family_rate(rollups: DataFrame, prefix: str = "GeoEvent") -> DataFrame:
    """Hourly hits and hits per second of agents whose name starts with ``prefix`` (ASCII case ignored)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = upper.lower()
    key = F.translate(F.col("key"), upper, lower)
    rows = rows_of(rollups, "agent").filter(key.startswith(prefix.translate(str.maketrans(upper, lower))))
    agg = rows.groupBy(F.col("period").alias("hour")).agg(F.sum("hits").alias("hits"))
    return agg.withColumn("hits_per_second", F.col("hits") / 3600.0)


def dimension_series(rollups: DataFrame, dimension: str) -> DataFrame:
    """Hourly sums by name of one dimension; service names drop the folder (same names merge)."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    rows = rows_of(rollups, dimension)
    if dimension == "service":
        parts = F.split(F.col("key"), "/")
        name = F.concat_ws("/", parts[1], parts[2])
    else:
        name = F.col("key")
    agg = rows.groupBy(F.col("period").alias("hour"), name.alias("name")).agg(
        F.sum("hits").alias("hits"), F.sum("errors").alias("errors"), F.sum("nbytes").alias("nbytes")
    )
    return agg.select(F.lit(dimension).alias("dimension"), "hour", "name", "hits", "errors", "nbytes")


def service_share_table(service_hourly: DataFrame) -> DataFrame:
    """Per (service, type) on the latest day: shares of hits, bytes and errors, and map-draw share.

    Input rows are hourly known-service aggregates (``hour, folder, service, service_type``
    and the measures). Same-named services in different folders are merged. The rows are
    first reduced to one per (day, service, type), a table bounded by days times catalog
    services; the latest day and the day totals are windows over that small table, so the
    hourly aggregate is computed once.
    """
    daily = service_hourly.groupBy(F.to_date("hour").alias("day"), "service", "service_type").agg(
        F.sum("hits").alias("hits"),
        F.sum("errors").alias("errors"),
        F.sum("nbytes").alias("nbytes"),
        F.sum(F.col("export_mapdraws") + F.col("wms_mapdraws")).alias("draws"),
    )
    everything = Window.partitionBy(F.lit(1))
    day = daily.withColumn("_latest", F.max("day").over(everything)).filter(F.col("day") == F.col("_latest"))
    per_day = Window.partitionBy("day")
    day = day.withColumns({f"_t_{m}": F.sum(m).over(per_day) for m in ("hits", "errors", "nbytes")})
    return day.select(
        "service", "service_type", "hits",
        pct(F.col("hits"), F.col("_t_hits")).alias("pct_hits"),
        (F.col("nbytes") / GIB).alias("gib"),
        pct(F.col("nbytes"), F.col("_t_nbytes")).alias("pct_bytes"),
        "errors",
        pct(F.col("errors"), F.col("_t_hits")).alias("error_pct_of_hits"),
        pct(F.col("errors"), F.col("_t_errors")).alias("pct_errors"),
        pct(F.col("draws"), F.col("hits")).alias("mapdraw_pct"),
    )
