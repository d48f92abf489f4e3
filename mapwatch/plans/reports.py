"""The daily report's jobs, each reading the rollups it needs.

All read the stored rollups, which the first of them fills from the log, and only the
rollups and days that they show.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.operators import reports
from mapwatch.plans import inputs
from mapwatch.session import cut_lineage

KEYED = ("client", "referer", "agent")


def share_table(spark: SparkSession, root: str, dimension: str = "referer") -> DataFrame:
    return reports.share_table(inputs.stored_rollups(spark, root, dimension, newest_day=True), dimension)


def share_tables(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day share tables of referers, agents and clients, stacked."""
    rolls = inputs.stored_rollups(spark, root, *KEYED, newest_day=True)
    parts = [reports.share_table(rolls, d) for d in ("referer", "agent", "client")]
    return reduce(DataFrame.unionByName, parts)


def top_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top seven referers and agents by valid hits on the latest day."""
    rolls = inputs.stored_rollups(spark, root, "referer", "agent", newest_day=True)
    return reports.top_keys(rolls, "referer").unionByName(reports.top_keys(rolls, "agent"))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_clients(inputs.stored_rollups(spark, root, "client", newest_day=True))


def top_key_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly history of the top referers, agents and clients."""
    rolls = inputs.stored_rollups(spark, root, *KEYED)
    parts = [reports.top_key_series(rolls, d) for d in ("referer", "agent", "client")]
    return reduce(DataFrame.unionByName, parts)


def top_with_others(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_with_others(inputs.stored_rollups(spark, root, "referer", newest_day=True))


def referer_byte_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.referer_byte_share(inputs.stored_rollups(spark, root, "referer"))


def pivot_by_peak(spark: SparkSession, root: str) -> DataFrame:
    return reports.pivot_by_peak(inputs.stored_rollups(spark, root, "referer"), "referer")


def folder_service_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.folder_service_series(inputs.stored_rollups(spark, root, "service"))


def summary_with_map_draws(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_with_map_draws(inputs.stored_rollups(spark, root, "summary"))


def daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_throughput(inputs.stored_rollups(spark, root, "summary"))


def daily_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_bandwidth(inputs.stored_rollups(spark, root, "summary"))


def rolling_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_rates(inputs.stored_rollups(spark, root, "minute"))


def peak_burst(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_burst(reports.rolling_rates(inputs.stored_rollups(spark, root, "minute")))


def pad_to_minutes(spark: SparkSession, root: str) -> DataFrame:
    return reports.pad_to_minutes(inputs.stored_rollups(spark, root, "summary"))


def agent_family_rate(spark: SparkSession, root: str, prefix: str = "GeoEvent") -> DataFrame:
    return reports.agent_family_rate(inputs.stored_rollups(spark, root, "agent"), prefix)


def dimension_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series of every dimension by name, stacked."""
    rolls = inputs.stored_rollups(spark, root, *reports.DIMENSIONS)
    parts = [reports.dimension_series(rolls, d) for d in reports.DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def daily_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily page of the whole access log; the rollups are computed and materialized once."""
    return daily_page(cut_lineage(inputs.stored_rollups(spark, root)))


def daily_page(rolls: DataFrame) -> DataFrame:
    """Every table behind the daily page, from rollups, as one long table of (table, key, time, metric, value)."""
    out = []

    def add(name: str, df: DataFrame, key: F.Column | None, time: F.Column | None, metrics: list[str]) -> None:
        base = df.select(
            F.lit(name).alias("table"),
            (key if key is not None else F.lit(None).cast("string")).cast("string").alias("key"),
            (time if time is not None else F.lit(None).cast("timestamp")).cast("timestamp").alias("time"),
            *[F.col(m).cast("double").alias(m) for m in metrics],
        )
        out.append(base.unpivot(["table", "key", "time"], metrics, "metric", "value"))

    share_cols = ["hits", "pct_hits", "gib", "pct_bytes", "errors", "error_pct_of_hits", "pct_errors"]
    for dim in ("referer", "agent", "client"):
        add(f"share_{dim}", reports.share_table(rolls, dim), F.col("key"), None, share_cols)
        add(f"series_{dim}", reports.top_key_series(rolls, dim), F.col("key"), F.col("hour"), ["rate", "volume"])
    for dim in ("referer", "agent"):
        add(f"top_{dim}", reports.top_keys(rolls, dim), F.col("key"), None, ["valid_hits", "rank"])
    add("top_clients", reports.top_clients(rolls), F.col("ip"), None, ["hits", "nbytes"])
    add("folder_series", reports.folder_service_series(rolls), F.concat_ws("/", "folder", "label"), F.col("hour"), ["value"])
    rolling = reports.rolling_rates(rolls)
    add("rolling", rolling, None, F.col("minute"),
        ["hits_ps", "hits_mean", "hits_min", "hits_max", "errors_ps", "errors_mean", "errors_min", "errors_max"])
    add("peak_burst", reports.peak_burst(rolling), None, F.col("minute"), ["peak"])
    add("throughput", reports.daily_throughput(rolls), None, F.col("day"),
        ["hits_per_second", "errors_per_second", "mapdraws_per_second"])
    add("bandwidth", reports.daily_bandwidth(rolls), None, F.col("day"), ["tib", "last_24h_gib"])
    add("mapdraws_per_minute", reports.pad_to_minutes(rolls), None, F.col("minute"), ["value"])
    add("geoevent_rate", reports.agent_family_rate(rolls), None, F.col("hour"), ["hits_per_second"])
    return reduce(DataFrame.unionByName, out)


# Reference SQL (DuckDB, tables registered as views under their names).
_HOURLY_SUMMARY_SQL = f"""
{inputs.REQUESTS_SQL}, {inputs.CATALOG_SQL},
_tagged AS (
    SELECT date_trunc('hour', ts) AS hour,
           regexp_extract(path, '{inputs.SERVICE_PATTERN_SQL}', ['folder', 'service', 'service_type', 'exp', 'wms']) AS t
    FROM requests
),
_draws AS (
    SELECT hour, count(*) FILTER (WHERE t.exp <> '' OR t.wms <> '') AS mapdraws
    FROM _tagged JOIN catalog c ON c.folder = t.folder AND c.service = t.service AND c.service_type = t.service_type
    WHERE t.folder <> '' GROUP BY ALL
),
_hours AS (
    SELECT unnest(range(min(date_trunc('hour', ts)), max(date_trunc('hour', ts)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
    FROM requests
),
_totals AS (
    SELECT date_trunc('hour', ts) AS hour, count(*) AS hits, count(*) FILTER (WHERE errors) AS errors, sum(nbytes) AS nbytes
    FROM requests GROUP BY ALL
),
hourly AS (
    SELECT h.hour, coalesce(t.hits, 0)::BIGINT AS hits, coalesce(t.errors, 0)::BIGINT AS errors,
           coalesce(t.nbytes, 0)::BIGINT AS nbytes, coalesce(d.mapdraws, 0)::BIGINT AS mapdraws
    FROM _hours h LEFT JOIN _totals t USING (hour) LEFT JOIN _draws d USING (hour)
)"""

SUMMARY_WITH_MAP_DRAWS_SQL = f"""
WITH {_HOURLY_SUMMARY_SQL}
SELECT hour, hits, errors, nbytes, mapdraws FROM hourly
"""

DAILY_THROUGHPUT_SQL = f"""
WITH {_HOURLY_SUMMARY_SQL},
days AS (
    SELECT CAST(hour AS DATE) AS day, sum(hits)::BIGINT AS hits, sum(errors)::BIGINT AS errors,
           sum(mapdraws)::BIGINT AS mapdraws
    FROM hourly GROUP BY ALL
)
SELECT day, hits, errors, mapdraws, hits / 86400.0 AS hits_per_second, errors / 86400.0 AS errors_per_second,
       mapdraws / 86400.0 AS mapdraws_per_second
FROM days
"""

DAILY_BANDWIDTH_SQL = f"""
WITH {_HOURLY_SUMMARY_SQL},
last24 AS (SELECT sum(nbytes) AS b FROM (SELECT nbytes FROM hourly ORDER BY hour DESC LIMIT 24))
SELECT CAST(hour AS DATE) AS day, sum(nbytes)::BIGINT AS nbytes, sum(nbytes) / 1099511627776.0 AS tib,
       any_value(last24.b) / 1073741824.0 AS last_24h_gib
FROM hourly, last24 GROUP BY ALL
"""

AGENT_FAMILY_RATE_SQL = f"""
WITH {inputs.REQUESTS_SQL}
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS hits, count(*) / 3600.0 AS hits_per_second
FROM requests
WHERE lower(substr(user_agent, 1, 8)) = 'geoevent'
GROUP BY ALL
"""

TOP_CLIENTS_SQL = f"""
WITH {inputs.REQUESTS_SQL},
day AS (SELECT ip, count(*)::BIGINT AS hits, sum(nbytes)::BIGINT AS nbytes FROM requests
        WHERE CAST(ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM requests) GROUP BY ip),
h AS (SELECT ip FROM day ORDER BY hits DESC, ip LIMIT 5),
b AS (SELECT ip FROM day ORDER BY nbytes DESC, ip LIMIT 5)
SELECT ip, hits, nbytes, ip IN (SELECT ip FROM h) AS by_hits, ip IN (SELECT ip FROM b) AS by_bytes
FROM day WHERE ip IN (SELECT ip FROM h) OR ip IN (SELECT ip FROM b)
"""
