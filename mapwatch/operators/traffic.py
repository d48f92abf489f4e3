"""Site traffic and client activity: per-period counts, rates, top clients and visits.

Every operator aggregates before it ranks or windows, so a client holding a large share
of all lines is first reduced to one row per period by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.functions.status import below_300_error
from mapwatch.functions.urls import normalize_referer, with_referer_query_mode
from mapwatch.operators.common import GIB, MIB, first_per_group, grain_seconds, spread_by, truncate, with_sequence


def _check_grain(grain: str, allowed: Sequence[str]) -> None:
    if grain not in allowed:
        raise ValueError(f"grain must be one of {list(allowed)}, not {grain!r}")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the clock-aligned ``seconds``-wide window holding ``ts`` (aligned to the Unix epoch)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def top_client_by_hits(requests: DataFrame, grain: str = "hour") -> DataFrame:
    """The client with the most requests in each period; ties go to the smaller address."""
    _check_grain(grain, ("hour", "minute", "second"))
    counts = requests.groupBy(truncate(F.col("ts"), grain).alias("period"), "ip").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return first_per_group(counts, ["period"], [F.desc("hits"), F.asc("ip")])


def top_client_by_bytes(combined: DataFrame, grain: str = "hour") -> DataFrame:
    """The client with the most bytes in each period, in MiB; periods with no bytes have no winner."""
    _check_grain(grain, ("hour", "minute"))
    sums = combined.groupBy(truncate(F.col("ts"), grain).alias("period"), "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("nbytes").alias("nbytes")
    )
    best = first_per_group(sums, ["period"], [F.desc("nbytes"), F.asc("ip")])
    return best.filter(F.col("nbytes") > 0).select(
        "period", "ip", "hits", "nbytes", (F.col("nbytes") / MIB).alias("mib")
    )


def clients_over_threshold(combined: DataFrame, threshold: int = 3) -> DataFrame:
    """Client-minutes with strictly more than ``threshold`` lines."""
    counts = combined.groupBy(F.date_trunc("minute", "ts").alias("minute"), "ip").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return counts.filter(F.col("hits") > threshold)


def client_rates(requests: DataFrame, seconds: int = 5) -> DataFrame:
    """Requests per second per client in epoch-aligned tumbling windows of ``seconds``."""
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    counts = requests.groupBy(epoch_bucket(F.col("ts"), seconds).alias("window_start"), "ip").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return counts.withColumn("rate", F.col("hits") / F.lit(float(seconds)))


def rate_limit_report(requests: DataFrame, threshold: int = 3) -> DataFrame:
    """Client-minutes over ``threshold`` with their peak 5-second and 120-second rates.

    One aggregate at 5-second grain feeds the coarser grains: 5-second windows nest in
    minutes and minutes nest in 120-second windows, so no raw row is read twice.
    """
    fine = requests.groupBy("ip", epoch_bucket(F.col("ts"), 5).alias("w5")).agg(F.count(F.lit(1)).alias("n"))
    minutes = fine.groupBy("ip", epoch_bucket(F.col("w5"), 60).alias("minute")).agg(
        F.sum("n").alias("hits"), F.max("n").alias("peak5")
    )
    w120 = Window.partitionBy("ip", epoch_bucket(F.col("minute"), 120))
    return (
        minutes.withColumn("n120", F.sum("hits").over(w120))
        .filter(F.col("hits") > threshold)
        .select(
            "minute", "ip", "hits",
            (F.col("peak5") / F.lit(5.0)).alias("peak_burst_rate"),
            (F.col("n120") / F.lit(120.0)).alias("avg_rate_120s"),
        )
    )


def traffic_by_period(combined: DataFrame, grain: str = "day") -> DataFrame:
    """Hits, bytes, scaled bytes (GiB per day or hour, MiB per minute) and hits per second."""
    _check_grain(grain, ("day", "hour", "minute"))
    scale = MIB if grain == "minute" else GIB
    agg = combined.groupBy(truncate(F.col("ts"), grain).alias("period")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum("nbytes").alias("nbytes")
    )
    return agg.select(
        F.lit(grain).alias("grain"),
        "period",
        F.unix_seconds("period").alias("epoch"),
        "hits",
        "nbytes",
        (F.col("nbytes") / scale).alias("scaled"),
        (F.col("hits") / F.lit(float(grain_seconds(grain)))).alias("hits_per_second"),
    )


def daily_hits(combined: DataFrame) -> DataFrame:
    """Lines per UTC day and their mean rate per second."""
    agg = combined.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("hits"))
    return agg.withColumn("hits_per_second", F.col("hits") / F.lit(86400.0))


def minute_health(requests: DataFrame) -> DataFrame:
    """Six health counts per minute, all from one aggregate."""
    route = F.lower(F.substring_index(F.col("path"), "?", 1))
    layerinfo = route.contains("layerinfo")
    return requests.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status") <= 400).alias("ok"),
        F.count_if(F.col("status") >= 400).alias("errors_4xx"),
        F.count_if(F.col("status") >= 500).alias("errors_5xx"),
        F.count_if(layerinfo).alias("layerinfo"),
        F.count_if(route.contains("pointforecast") & ~layerinfo).alias("pointforecast"),
    )


def bandwidth_by_client(combined: DataFrame) -> DataFrame:
    agg = combined.groupBy("ip").agg(F.sum("nbytes").alias("nbytes"))
    return agg.withColumn("gib", F.col("nbytes") / GIB)


def _activity(rows: DataFrame, key: Column, key_name: str, grain: str) -> DataFrame:
    err = below_300_error(F.col("status"))
    return rows.groupBy(truncate(F.col("ts"), grain).alias("period"), key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(err).alias("errors"),
        F.sum(F.when(err, F.lit(0)).otherwise(F.col("nbytes"))).cast("bigint").alias("nbytes"),
    )


def client_activity(combined: DataFrame, grain: str = "day") -> DataFrame:
    """Hits, errors and successful bytes per client and period (below-300 policy)."""
    _check_grain(grain, ("day", "hour", "minute", "second"))
    return _activity(combined, F.col("ip"), "ip", grain)


def referer_activity(combined: DataFrame, grain: str = "day") -> DataFrame:
    """As :func:`client_activity`, keyed by the geo-normalized referer."""
    _check_grain(grain, ("day", "hour", "minute", "second"))
    return _activity(combined, normalize_referer(F.col("referer"), "geo"), "referer", grain)


def referer_daily_bandwidth(combined: DataFrame) -> DataFrame:
    """MiB per UTC day and referer cut at its query, all statuses."""
    agg = combined.groupBy(
        F.to_date("ts").alias("day"), normalize_referer(F.col("referer"), "cut").alias("referer")
    ).agg(F.sum("nbytes").alias("nbytes"))
    return agg.withColumn("mib", F.col("nbytes") / MIB)


def agent_counts(requests: DataFrame) -> DataFrame:
    """Hits per full agent string, ranked without a single-task global window."""
    counts = requests.groupBy("user_agent").agg(F.count(F.lit(1)).alias("hits"))
    ranked = with_sequence(counts, [F.desc("hits"), F.asc("user_agent")], "rank")
    return ranked.select("user_agent", "hits", F.col("rank").cast("int").alias("rank"))


def distinct_clients_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per UTC day (relative error ``rsd``)."""
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("clients")
    )


def daily_usage_dumps(requests: DataFrame, ignored_clients: Sequence[str] = ()) -> DataFrame:
    """Daily hits per client, referer and agent from one scan through grouping sets."""
    rows = requests
    if ignored_clients:
        rows = rows.filter(~F.col("ip").isin(list(ignored_clients)))
    rows = rows.select(F.to_date("ts").alias("day"), "ip", "referer", "user_agent")
    agg = rows.groupingSets(
        [["day", "ip"], ["day", "referer"], ["day", "user_agent"]], "day", "ip", "referer", "user_agent"
    ).agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("hits"))
    # grouping_id bits over (day, ip, referer, user_agent): ip = 4, referer = 2,
    # user_agent = 1, each set when the column is left out of the set; day is always in.
    dimension = F.when(F.col("_gid") == 3, "client").when(F.col("_gid") == 5, "referer").otherwise("agent")
    key = F.when(F.col("_gid") == 3, F.col("ip")).when(F.col("_gid") == 5, F.col("referer")).otherwise(
        F.col("user_agent")
    )
    return agg.select("day", dimension.alias("dimension"), key.alias("key"), "hits")


def top_share_history(dumps: DataFrame, dimension: str, days: int | None = None, n: int = 10) -> DataFrame:
    """For the newest day's top ``n`` keys, their percentage of each recent day's hits.

    ``days`` defaults to 60 for agents and 20 for clients and counts days that have dumps,
    from the newest one back. A key absent on such a day gets null.
    """
    if days is None:
        days = {"agent": 60, "client": 20}.get(dimension, 20)
    rows = dumps.filter(F.col("dimension") == dimension)
    newest = rows.select(F.max("day")).scalar()
    counted = rows.select("day").distinct().orderBy(F.desc("day")).limit(days)
    recent = rows.join(F.broadcast(counted), "day", "left_semi")
    top = (
        recent.filter(F.col("day") == newest)
        .groupBy("key").agg(F.sum("hits").alias("h"))
        .orderBy(F.desc("h"), F.asc("key")).limit(n)
        .select("key")
    )
    totals = recent.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    # The grid is the recent days times at most n keys, generated per day from the
    # bounded key list (a scalar subquery), not by joining two tables without a key.
    keys = top.agg(F.collect_list("key")).scalar()
    grid = totals.select("day", "day_hits", F.explode(keys).alias("key"))
    key_hits = recent.join(F.broadcast(top), "key", "left_semi").groupBy("day", "key").agg(F.sum("hits").alias("h"))
    return grid.join(key_hits, ["day", "key"], "left").select(
        F.lit(dimension).alias("dimension"),
        "day",
        "key",
        (F.try_divide(F.col("h").cast("double"), F.col("day_hits").cast("double")) * 100.0).alias("pct"),
    )


def _gap_starts(df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Mark rows that start a new session per ``key`` over distinct second ``t`` rows.

    Work is split by (key, day) so one very busy key is spread over many tasks. The first
    row of each day bucket looks back to the last row of the key's previous non-empty
    bucket, found from a small per-bucket summary.
    """
    w_local = Window.partitionBy(key, "_day").orderBy("t")
    local = df.withColumn("_prev", F.lag("t").over(w_local))
    buckets = df.groupBy(key, "_day").agg(F.max("t").alias("_last"))
    prev_bucket = buckets.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_day"))
    ).select(key, "_day", "_prev_last")
    joined = local.join(prev_bucket, [key, "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return joined.withColumn("_start", prev.isNull() | (F.col("t") - prev > gap_seconds))


def _with_visits(per_second: DataFrame, gap_seconds: int) -> DataFrame:
    """Number each client's visits from 1 over distinct (``ip``, second ``t``) rows."""
    marked = _gap_starts(per_second.withColumn("_day", F.floor(F.col("t") / 86400)), "ip", gap_seconds)
    # Visit number = starts so far for the client: within the day bucket, plus all earlier buckets.
    local_id = F.sum(F.col("_start").cast("int")).over(
        Window.partitionBy("ip", "_day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    )
    marked = marked.withColumn("_local", local_id)
    bucket_starts = marked.groupBy("ip", "_day").agg(F.sum(F.col("_start").cast("int")).alias("_s"))
    offsets = bucket_starts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_s").over(Window.partitionBy("ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("ip", "_day", "_off")
    return marked.join(offsets, ["ip", "_day"]).withColumn("visit", F.col("_off") + F.col("_local"))


def visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Client visits: a new one starts when more than ``gap_seconds`` pass between requests.

    Requests first collapse to one row per (client, second), which bounds the work of any
    client by the seconds it was active rather than by its request count.
    """
    per_second = requests.groupBy("ip", F.unix_seconds("ts").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    return _with_visits(per_second, gap_seconds).groupBy("ip", "visit").agg(
        F.timestamp_seconds(F.min("t")).alias("start"),
        F.timestamp_seconds(F.max("t")).alias("end"),
        F.sum("n").alias("hits"),
    ).drop("visit")


def search_terms(requests: DataFrame, engines: Sequence[tuple[str, str]] = (("search.example.com", "q"),)) -> DataFrame:
    """Search phrases in referers from known engines: (host text, query parameter) pairs.

    Each referer is matched against the short engine list in place, without a join.
    """
    known = F.array(*[F.struct(F.lit(h).alias("engine_host"), F.lit(p).alias("engine_param")) for h, p in engines])
    ref = F.col("referer")
    host = F.regexp_extract(ref, "^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)", 1)
    refs = requests.select(ref.alias("referer"), host.alias("host")).filter(F.col("host") != "")
    matched = refs.select("*", F.inline(F.filter(known, lambda e: F.col("host").contains(e["engine_host"]))))
    query = F.regexp_extract(F.col("referer"), "\\?([^#]*)", 1)
    pieces = F.split(query, "&")
    hits = F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.col("engine_param"))
    raw = F.substring(F.get(hits, 0), F.length(F.col("engine_param")) + 2, 1 << 30)
    decoded = F.coalesce(F.try_url_decode(raw), F.regexp_replace(raw, "\\+", " "))
    phrase = F.regexp_replace(decoded, "(?U)^\\s+|\\s+$", "")
    return (
        matched.select(phrase.alias("phrase"))
        .filter(F.col("phrase").isNotNull() & (F.col("phrase") != ""))
        .groupBy("phrase").agg(F.count(F.lit(1)).alias("hits"))
    )


def write_usage_dumps(dumps: DataFrame, path: str) -> None:
    """Store the daily dumps as one file set per dimension and day (``dimension=.../day=...``).

    ``path`` must be a new folder: existing files are never replaced.
    """
    (
        spread_by(dumps, "dimension", "day")
        .write.mode("errorifexists")
        .partitionBy("dimension", "day")
        .parquet(path)
    )


def unrefused_referer_hits(requests: DataFrame) -> DataFrame:
    """Hits other than 403 per day and referer; 0 where all of a day's requests were refused."""
    rows = with_referer_query_mode(requests, "referer", "_ref")
    return rows.groupBy(F.to_date("ts").alias("day"), F.col("_ref").alias("referer")).agg(
        F.count_if(F.col("status") != 403).alias("hits")
    )


def leading_referer_history(daily: DataFrame, n: int = 7) -> DataFrame:
    """All days of the ``n`` referers with the most hits on the newest day; ties go to the smaller referer."""
    newest = daily.filter(F.col("day") == daily.select(F.max("day")).scalar())
    leading = newest.orderBy(F.desc("hits"), F.asc("referer")).limit(n).select("referer")
    return daily.join(leading, "referer", "left_semi").select("day", "referer", "hits")


def monthly_usage(requests: DataFrame) -> DataFrame:
    """Site usage per month: volume, visits, distinct clients, URLs, referers and agents, busiest day and hour.

    A visit counts in the month it starts in. ``requests`` is read several times.
    """
    month = F.trunc("ts", "month").alias("month")
    hours = requests.groupBy(F.date_trunc("hour", "ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 200).alias("files"), F.sum("nbytes").alias("nbytes")
    )
    days = hours.groupBy(month, F.to_date("ts").alias("day")).agg(
        F.sum("n").alias("n"), F.sum("files").alias("files"), F.sum("nbytes").alias("nbytes"), F.max("n").alias("hour")
    )
    totals = days.groupBy("month").agg(
        F.sum("n").alias("hits"), F.sum("files").alias("files"), (F.sum("nbytes") / 1024).alias("kbytes"),
        F.avg("n").alias("avg_hits_per_day"), F.max("n").alias("max_hits_per_day"), F.max("hour").alias("max_hits_per_hour"),
    )
    names = requests.groupBy(month).agg(
        F.count_distinct("ip").alias("sites"), F.count_distinct(F.substring_index("path", "?", 1)).alias("urls"),
        F.count_distinct("referer").alias("referers"), F.count_distinct("user_agent").alias("agents"),
    )
    started = visits(requests).groupBy(F.trunc("start", "month").alias("month")).agg(F.count(F.lit(1)).alias("visits"))
    return totals.join(names, "month").join(started, "month", "left").select(
        "month", "hits", "files", "kbytes", F.coalesce("visits", F.lit(0)).alias("visits"), "sites", "urls", "referers",
        "agents", "avg_hits_per_day", "max_hits_per_day", "max_hits_per_hour",
    )


def is_page(url: Column) -> Column:
    """Whether a URL without its query is a page to look at, not an image, script or other file."""
    name = F.lower(F.substring_index(url, "/", -1))
    ending = F.substring_index(name, ".", -1)
    return ~name.contains(".") | ending.startswith("htm") | ending.isin("cgi", "php", "shtml")


def monthly_pages(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``month, url, hits, kbytes, entries, exits``: how often each URL was asked for, and where visits begin and end.

    A visit's first request for a page is an entry and its last one an exit, each counted in
    the month of that request; visits without pages have neither. URLs lose their query.
    """
    url = F.substring_index("path", "?", 1)
    hits = requests.groupBy(F.trunc("ts", "month").alias("month"), url.alias("url")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum("nbytes").alias("nbytes")
    )
    page = F.when(is_page(url), F.struct("fragment", "line_no", url.alias("url")))
    per_second = requests.groupBy("ip", F.unix_seconds("ts").alias("t")).agg(F.min(page).alias("first"), F.max(page).alias("last"))
    at = lambda name: F.when(F.col(name).isNotNull(), F.struct("t", F.col(f"{name}.url").alias("url")))
    ends = _with_visits(per_second, gap_seconds).groupBy("ip", "visit").agg(
        F.min(at("first")).alias("first"), F.max(at("last")).alias("last")
    ).filter(F.col("first").isNotNull())
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    seen = lambda name, entries, exits: F.struct(
        F.trunc(F.timestamp_seconds(f"{name}.t"), "month").alias("month"), F.col(f"{name}.url").alias("url"),
        zero.alias("hits"), zero.alias("nbytes"), entries.alias("entries"), exits.alias("exits"),
    )
    counted = ends.select(F.inline(F.array(seen("first", one, zero), seen("last", zero, one))))
    both = hits.select("*", zero.alias("entries"), zero.alias("exits")).unionByName(counted)
    return both.groupBy("month", "url").agg(
        F.sum("hits").alias("hits"), (F.sum("nbytes") / 1024).alias("kbytes"),
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"),
    )


def status_classes_by_hour(requests: DataFrame) -> DataFrame:
    """Hits per UTC hour and status class (1xx to 5xx, and 000 for dropped connections).

    A compact health view of the whole site: one aggregate, at most six rows per hour.
    """
    status = F.col("status")
    cls = F.when(status == 0, F.lit("000")).when(status.between(100, 599), F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))).otherwise(F.lit("other"))
    return requests.groupBy(F.date_trunc("hour", "ts").alias("hour"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum("nbytes").alias("nbytes")
    )
