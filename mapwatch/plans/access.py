"""Jobs over the raw access log: parsing, request tagging and traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.functions.status import status_flags
from mapwatch.functions.urls import normalize_referer, query_params, with_service_columns
from mapwatch.operators import traffic
from mapwatch.operators.rate_control import rate_control_trial as _rate_control_trial
from mapwatch.operators.reports import referer_403_share as _referer_403_share
from mapwatch.operators.reports import service_share_table
from mapwatch.operators.rollups import unknown_service_requests as _unknown_service_requests
from mapwatch.plans import inputs
from mapwatch.session import cut_lineage, new_run_dir
from mapwatch.sources.access import distinct_lines, parsed_lines
from mapwatch.sources.access import parse_access_log as _parse_access_log
from mapwatch.sources.access import parse_combined_log as _parse_combined_log


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests under the strict grammar, plus one reject row per line that does not parse."""
    return _parse_access_log(inputs.access_lines(spark, root))


def parse_combined_log(spark: SparkSession, root: str) -> DataFrame:
    """Lenient whitespace-field parse of every line with a readable time."""
    return _parse_combined_log(inputs.access_lines(spark, root))


def service_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The site's catalog of (folder, service, service_type) from crawled listings."""
    return inputs.catalog(spark, root)


def classify_status(spark: SparkSession, root: str, policy: str = "standard") -> DataFrame:
    """Success and error flags of every request under one status policy."""
    req = inputs.requests(spark, root)
    ok, err = status_flags(F.col("status"), policy)
    return req.select("fragment", "line_no", "status", ok.alias("success"), err.alias("error"))


def tag_services(spark: SparkSession, root: str) -> DataFrame:
    """Folder, service and type named in each request's path (nulls when none)."""
    req = with_service_columns(inputs.requests(spark, root, ["path"]), F.col("path"))
    return req.select("fragment", "line_no", "folder", "service", "service_type")


def flag_map_draws(spark: SparkSession, root: str) -> DataFrame:
    """Export and WMS map-draw flags of every request that names a service."""
    req = with_service_columns(inputs.requests(spark, root, ["path"]), F.col("path"))
    return req.filter(F.col("folder").isNotNull()).select("fragment", "line_no", "export_draw", "wms_draw")


def normalize_referers(spark: SparkSession, root: str) -> DataFrame:
    """Each request's referer under the query, cut and geo modes (one row per mode)."""
    req = inputs.requests(spark, root)
    modes = F.array(*[
        F.struct(F.lit(m).alias("mode"), normalize_referer(F.col("referer"), m).alias("normalized"))
        for m in ("query", "cut", "geo")
    ])
    return req.select("fragment", "line_no", "referer", F.inline(modes)).select(
        "fragment", "line_no", "mode", "referer", "normalized"
    )


def request_params(spark: SparkSession, root: str) -> DataFrame:
    """Every request's query string as lower-cased names mapped to their values in order."""
    return inputs.requests(spark, root).select("fragment", "line_no", query_params(F.col("path")).alias("params"))


def unknown_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hits of service triples the catalog lacks, which the service rollup drops."""
    return _unknown_service_requests(inputs.requests(spark, root), inputs.catalog(spark, root))


def service_share_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Per service on the latest day: shares of hits, bytes and errors, and map-draw share."""
    rows, parts = inputs.stored_rollups(spark, root, "service", newest_day=True), F.split("key", "/")
    return service_share_table(rows.withColumns({
        "hour": F.col("period"), "folder": parts[0], "service": parts[1], "service_type": parts[2],
    }))


def top_client_by_hits(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    return traffic.top_client_by_hits(inputs.requests(spark, root, ["ts", "ip"]), grain)


def top_client_by_bytes(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    return traffic.top_client_by_bytes(inputs.combined(spark, root, ["ts", "ip", "nbytes"]), grain)


def clients_over_threshold(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    return traffic.clients_over_threshold(inputs.combined(spark, root, ["ts", "ip"]), threshold)


def client_rates(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    return traffic.client_rates(inputs.requests(spark, root, ["ts", "ip"]), seconds)


def rate_control_trial(
    spark: SparkSession, root: str, burst: int = 5, average: int = 30, block_seconds: int = 600
) -> DataFrame:
    """Whom a rate control would block, to try its limits on real traffic before switching it on."""
    rows = inputs.requests(spark, root, ["ts", "ip", "nbytes", "errors"])
    return _rate_control_trial(rows, burst, average, block_seconds)


def rate_limit_report(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """The daily rate-limit job: client-minutes over the threshold with burst and average rates."""
    return traffic.rate_limit_report(inputs.requests(spark, root, ["ts", "ip"]), threshold)


def traffic_by_period(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return traffic.traffic_by_period(inputs.combined(spark, root, ["ts", "nbytes"]), grain)


def daily_hits(spark: SparkSession, root: str) -> DataFrame:
    return traffic.daily_hits(inputs.combined(spark, root, ["ts"]))


def minute_health(spark: SparkSession, root: str) -> DataFrame:
    return traffic.minute_health(inputs.requests(spark, root, ["ts", "status", "path"]))


def bandwidth_by_client(spark: SparkSession, root: str) -> DataFrame:
    return traffic.bandwidth_by_client(inputs.combined(spark, root, ["ip", "nbytes"]))


def client_activity(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return traffic.client_activity(inputs.combined(spark, root, ["ts", "ip", "status", "nbytes"]), grain)


def referer_activity(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return traffic.referer_activity(inputs.combined(spark, root, ["ts", "referer", "status", "nbytes"]), grain)


def referer_daily_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    return traffic.referer_daily_bandwidth(inputs.combined(spark, root, ["ts", "referer", "nbytes"]))


def agent_counts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.agent_counts(inputs.requests(spark, root, ["user_agent"]))


def distinct_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.distinct_clients_per_day(inputs.requests(spark, root, ["ts", "ip"]))


def daily_usage_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits per client, referer and agent, stored as one dump per dimension and day and read back."""
    dumps = traffic.daily_usage_dumps(inputs.requests(spark, root, ["ts", "ip", "referer", "user_agent"]))
    path = new_run_dir(spark, "usage-dumps")
    traffic.write_usage_dumps(dumps, path)
    return spark.read.schema(dumps.schema).parquet(path).select(*dumps.columns)


def top_share_history(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten share histories of both dimensions: agents over 60 days, clients over 20."""
    dumps = traffic.daily_usage_dumps(inputs.requests(spark, root))
    return traffic.top_share_history(dumps, "agent").unionByName(traffic.top_share_history(dumps, "client"))


def visits(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    return traffic.visits(inputs.requests(spark, root, ["ts", "ip"]), gap_seconds)


def non403_referer_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits that were not refused, for the seven leading referers of the newest day."""
    daily = traffic.unrefused_referer_hits(inputs.requests(spark, root, ["ts", "referer", "status"]))
    return traffic.leading_referer_history(cut_lineage(daily))


def monthly_usage_report(spark: SparkSession, root: str, ignored_clients: tuple[str, ...] = ()) -> DataFrame:
    """The monthly site-usage figures, without the requests of ``ignored_clients``."""
    rows = inputs.requests(spark, root, ["ts", "ip", "status", "nbytes", "path", "referer", "user_agent"])
    return traffic.monthly_usage(cut_lineage(rows.filter(~F.col("ip").isin(*ignored_clients)) if ignored_clients else rows))


def monthly_page_report(spark: SparkSession, root: str, ignored_clients: tuple[str, ...] = ()) -> DataFrame:
    """The monthly page tables: how often each URL was asked for, and where visits begin and end.

    Paths lose their query before copies of lines are removed, and the requests are materialized once.
    """
    lines = parsed_lines(inputs.access_lines(spark, root)).filter("accepted")
    rows = distinct_lines(lines.withColumn("path", F.substring_index("path", "?", 1)), ["ts", "ip", "nbytes", "path"])
    return traffic.monthly_pages(cut_lineage(rows.filter(~F.col("ip").isin(*ignored_clients)) if ignored_clients else rows))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return traffic.search_terms(inputs.requests(spark, root, ["referer"]))


def status_classes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hits and bytes per hour and status class, for the site's health chart."""
    return traffic.status_classes_by_hour(inputs.requests(spark, root, ["ts", "status", "nbytes"]))


def referer_403_share(spark: SparkSession, root: str) -> DataFrame:
    return _referer_403_share(inputs.requests(spark, root, ["referer", "status"]))


# Reference SQL (DuckDB, tables registered as views under their names), one per query,
# restating each query's definition independently of the DataFrame code above.
SERVICE_SHARE_LATEST_DAY_SQL = f"""
WITH {inputs.REQUESTS_SQL}, {inputs.CATALOG_SQL},
tagged AS (
    SELECT ts, nbytes, errors,
           regexp_extract(path, '{inputs.SERVICE_PATTERN_SQL}', ['folder', 'service', 'service_type', 'exp', 'wms']) AS t
    FROM requests
),
known AS (
    SELECT CAST(ts AS DATE) AS day, t.service AS service, t.service_type AS service_type, errors, nbytes,
           (t.exp <> '' OR t.wms <> '') AS draw
    FROM tagged JOIN catalog c
      ON c.folder = t.folder AND c.service = t.service AND c.service_type = t.service_type
    WHERE t.folder <> ''
),
day_rows AS (SELECT * FROM known WHERE day = (SELECT max(day) FROM known)),
totals AS (
    SELECT count(*) AS h, sum(nbytes) AS b, count(*) FILTER (WHERE errors) AS e FROM day_rows
)
SELECT service, service_type,
       count(*)::BIGINT AS hits,
       count(*) * 100.0 / nullif(any_value(totals.h), 0) AS pct_hits,
       sum(nbytes) / 1073741824.0 AS gib,
       sum(nbytes) * 100.0 / nullif(any_value(totals.b), 0) AS pct_bytes,
       (count(*) FILTER (WHERE errors))::BIGINT AS errors,
       count(*) FILTER (WHERE errors) * 100.0 / nullif(any_value(totals.h), 0) AS error_pct_of_hits,
       count(*) FILTER (WHERE errors) * 100.0 / nullif(any_value(totals.e), 0) AS pct_errors,
       count(*) FILTER (WHERE draw) * 100.0 / count(*) AS mapdraw_pct
FROM day_rows, totals
GROUP BY service, service_type
"""

TOP_CLIENT_BY_HITS_SQL = f"""
WITH {inputs.REQUESTS_SQL},
counts AS (SELECT date_trunc('hour', ts) AS period, ip, count(*)::BIGINT AS hits FROM requests GROUP BY ALL)
SELECT period, ip, hits FROM counts
QUALIFY row_number() OVER (PARTITION BY period ORDER BY hits DESC, ip) = 1
"""

TOP_CLIENT_BY_BYTES_SQL = f"""
WITH {inputs.COMBINED_SQL},
sums AS (
    SELECT date_trunc('hour', ts) AS period, ip, count(*)::BIGINT AS hits, sum(nbytes)::BIGINT AS nbytes
    FROM combined GROUP BY ALL
),
ranked AS (
    SELECT *, sum(nbytes) OVER (PARTITION BY period) AS total,
           row_number() OVER (PARTITION BY period ORDER BY nbytes DESC, ip) AS rn
    FROM sums
)
SELECT period, ip, hits, nbytes, nbytes / 1048576.0 AS mib FROM ranked WHERE rn = 1 AND total > 0
"""

CLIENTS_OVER_THRESHOLD_SQL = f"""
WITH {inputs.COMBINED_SQL}
SELECT date_trunc('minute', ts) AS minute, ip, count(*)::BIGINT AS hits
FROM combined GROUP BY ALL HAVING count(*) > 3
"""

CLIENT_RATES_SQL = f"""
WITH {inputs.REQUESTS_SQL}
SELECT to_timestamp(epoch(ts)::BIGINT - (epoch(ts)::BIGINT % 5))::TIMESTAMP AS window_start, ip,
       count(*)::BIGINT AS hits, count(*) / 5.0 AS rate
FROM requests GROUP BY ALL
"""

RATE_LIMIT_REPORT_SQL = f"""
WITH {inputs.REQUESTS_SQL},
w5 AS (
    SELECT ip, epoch(ts)::BIGINT - (epoch(ts)::BIGINT % 5) AS s5, count(*) AS n FROM requests GROUP BY ALL
),
minutes AS (
    SELECT ip, s5 - (s5 % 60) AS m, sum(n) AS hits, max(n) AS peak5 FROM w5 GROUP BY ALL
),
w120 AS (SELECT ip, m - (m % 120) AS b, sum(hits) AS n120 FROM minutes GROUP BY ALL)
SELECT to_timestamp(minutes.m)::TIMESTAMP AS minute, minutes.ip, minutes.hits::BIGINT AS hits,
       minutes.peak5 / 5.0 AS peak_burst_rate, w120.n120 / 120.0 AS avg_rate_120s
FROM minutes JOIN w120 ON w120.ip = minutes.ip AND w120.b = minutes.m - (minutes.m % 120)
WHERE minutes.hits > 3
"""

TRAFFIC_BY_PERIOD_SQL = f"""
WITH {inputs.COMBINED_SQL}
SELECT 'day' AS grain, date_trunc('day', ts) AS period, epoch(date_trunc('day', ts))::BIGINT AS epoch,
       count(*)::BIGINT AS hits, sum(nbytes)::BIGINT AS nbytes, sum(nbytes) / 1073741824.0 AS scaled,
       count(*) / 86400.0 AS hits_per_second
FROM combined GROUP BY ALL
"""

DAILY_HITS_SQL = f"""
WITH {inputs.COMBINED_SQL}
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS hits, count(*) / 86400.0 AS hits_per_second
FROM combined GROUP BY ALL
"""

MINUTE_HEALTH_SQL = f"""
WITH {inputs.REQUESTS_SQL},
r AS (SELECT ts, status, lower(split_part(path, '?', 1)) AS route FROM requests)
SELECT date_trunc('minute', ts) AS minute, count(*)::BIGINT AS hits,
       (count(*) FILTER (WHERE status <= 400))::BIGINT AS ok,
       (count(*) FILTER (WHERE status >= 400))::BIGINT AS errors_4xx,
       (count(*) FILTER (WHERE status >= 500))::BIGINT AS errors_5xx,
       (count(*) FILTER (WHERE contains(route, 'layerinfo')))::BIGINT AS layerinfo,
       (count(*) FILTER (WHERE contains(route, 'pointforecast') AND NOT contains(route, 'layerinfo')))::BIGINT AS pointforecast
FROM r GROUP BY ALL
"""

BANDWIDTH_BY_CLIENT_SQL = f"""
WITH {inputs.COMBINED_SQL}
SELECT ip, sum(nbytes)::BIGINT AS nbytes, sum(nbytes) / 1073741824.0 AS gib FROM combined GROUP BY ALL
"""

CLIENT_ACTIVITY_SQL = f"""
WITH {inputs.COMBINED_SQL},
r AS (SELECT *, coalesce(NOT (status BETWEEN 1 AND 299), true) AS err FROM combined)
SELECT date_trunc('day', ts) AS period, ip, count(*)::BIGINT AS hits,
       (count(*) FILTER (WHERE err))::BIGINT AS errors,
       sum(CASE WHEN err THEN 0 ELSE nbytes END)::BIGINT AS nbytes
FROM r GROUP BY ALL
"""

AGENT_COUNTS_SQL = f"""
WITH {inputs.REQUESTS_SQL},
c AS (SELECT user_agent, count(*)::BIGINT AS hits FROM requests GROUP BY ALL)
SELECT user_agent, hits, (row_number() OVER (ORDER BY hits DESC, user_agent))::INTEGER AS rank FROM c
"""

SERVICE_CATALOG_SQL = f"""
WITH {inputs.CATALOG_SQL}
SELECT folder, service, service_type FROM catalog
"""

UNKNOWN_SERVICE_REQUESTS_SQL = f"""
WITH {inputs.REQUESTS_SQL}, {inputs.CATALOG_SQL},
tagged AS (
    SELECT date_trunc('hour', ts) AS hour,
           regexp_extract(path, '{inputs.SERVICE_PATTERN_SQL}', ['folder', 'service', 'service_type']) AS t
    FROM requests
)
SELECT hour, t.folder AS folder, t.service AS service, t.service_type AS service_type, count(*)::BIGINT AS hits
FROM tagged
WHERE t.folder <> '' AND NOT EXISTS (
    SELECT 1 FROM catalog c WHERE c.folder = t.folder AND c.service = t.service AND c.service_type = t.service_type
)
GROUP BY ALL
"""

STATUS_CLASSES_BY_HOUR_SQL = f"""
WITH {inputs.REQUESTS_SQL}
SELECT date_trunc('hour', ts) AS hour,
       CASE WHEN status = 0 THEN '000'
            WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       count(*)::BIGINT AS hits, sum(nbytes)::BIGINT AS nbytes
FROM requests GROUP BY ALL
"""

CLASSIFY_STATUS_SQL = f"""
WITH {inputs.REQUESTS_SQL}
SELECT fragment, line_no, status, status BETWEEN 200 AND 399 AS success, NOT (status BETWEEN 200 AND 399) AS error
FROM requests
"""

TAG_SERVICES_SQL = f"""
WITH {inputs.REQUESTS_SQL},
t AS (
    SELECT fragment, line_no, regexp_matches(path, '{inputs.SERVICE_PATTERN_SQL}') AS m,
           regexp_extract(path, '{inputs.SERVICE_PATTERN_SQL}', ['folder', 'service', 'service_type']) AS g
    FROM requests
)
SELECT fragment, line_no,
       CASE WHEN m THEN g.folder END AS folder,
       CASE WHEN m THEN g.service END AS service,
       CASE WHEN m THEN g.service_type END AS service_type
FROM t
"""

FLAG_MAP_DRAWS_SQL = f"""
WITH {inputs.REQUESTS_SQL},
t AS (
    SELECT fragment, line_no, regexp_matches(path, '{inputs.SERVICE_PATTERN_SQL}') AS m,
           regexp_extract(path, '{inputs.SERVICE_PATTERN_SQL}', ['folder', 'service', 'service_type', 'exp', 'wms']) AS g
    FROM requests
)
SELECT fragment, line_no, g.exp <> '' AS export_draw, g.wms <> '' AS wms_draw FROM t WHERE m
"""

MONTHLY_USAGE_REPORT_SQL = f"""
WITH {inputs.REQUESTS_SQL},
marked AS (
    SELECT ts, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800, true) AS starts FROM requests
),
started AS (SELECT date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS visits FROM marked WHERE starts GROUP BY 1),
hourly AS (SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS n FROM requests GROUP BY 1),
daily AS (SELECT hour::DATE AS day, sum(n)::BIGINT AS n, max(n) AS busiest FROM hourly GROUP BY 1),
peaks AS (
    SELECT date_trunc('month', day)::DATE AS month, avg(n) AS avg_hits_per_day, max(n) AS max_hits_per_day,
           max(busiest) AS max_hits_per_hour
    FROM daily GROUP BY 1
),
totals AS (
    SELECT date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS hits,
           (count(*) FILTER (status = 200))::BIGINT AS files, sum(nbytes) / 1024 AS kbytes,
           count(DISTINCT ip)::BIGINT AS sites, count(DISTINCT split_part(path, '?', 1))::BIGINT AS urls,
           count(DISTINCT referer)::BIGINT AS referers, count(DISTINCT user_agent)::BIGINT AS agents
    FROM requests GROUP BY 1
)
SELECT month, hits, files, kbytes, visits, sites, urls, referers, agents, avg_hits_per_day, max_hits_per_day, max_hits_per_hour
FROM totals JOIN peaks USING (month) JOIN started USING (month)
"""

MONTHLY_PAGE_REPORT_SQL = f"""
WITH {inputs.REQUESTS_SQL},
named AS (SELECT *, split_part(path, '?', 1) AS url, lower(regexp_extract(split_part(path, '?', 1), '[^/]*$')) AS name FROM requests),
marked AS (
    SELECT *, NOT contains(name, '.') OR regexp_matches(name, '\\.(htm[^.]*|cgi|php|shtml)$') AS page,
           coalesce(epoch(ts) - epoch(lag(ts) OVER w) > 1800, true)::INT AS starts
    FROM named WINDOW w AS (PARTITION BY ip ORDER BY ts, fragment, line_no)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ts, fragment, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
placed AS (
    SELECT *, page AND row_number() OVER (PARTITION BY ip, visit, page ORDER BY ts, fragment, line_no) = 1 AS entry,
           page AND row_number() OVER (PARTITION BY ip, visit, page ORDER BY ts DESC, fragment DESC, line_no DESC) = 1 AS leaves
    FROM numbered
)
SELECT date_trunc('month', ts)::DATE AS month, url, count(*)::BIGINT AS hits, sum(nbytes) / 1024 AS kbytes,
       (count(*) FILTER (entry))::BIGINT AS entries, (count(*) FILTER (leaves))::BIGINT AS exits
FROM placed GROUP BY 1, 2
"""

VISITS_SQL = f"""
WITH {inputs.REQUESTS_SQL},
marked AS (
    SELECT ip, ts,
           CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                  OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800 THEN 1 ELSE 0 END AS s
    FROM requests
),
numbered AS (SELECT ip, ts, sum(s) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS v FROM marked)
SELECT ip, min(ts) AS start, max(ts) AS "end", count(*)::BIGINT AS hits FROM numbered GROUP BY ip, v
"""
