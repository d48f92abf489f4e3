"""Jobs over server telemetry, job logs, load tests, WMS probes and service metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.operators import caching, joblogs, loadtest, metadata, record_refresh, servers, tiles, wms
from mapwatch.plans import inputs
from mapwatch.session import cut_lineage, new_run_dir, read_table
from mapwatch.sources import loadtest as loadtest_source
from mapwatch.sources import servers as server_source
from mapwatch.sources.captures import read_cdn_reports as _read_cdn_reports


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return server_source.server_log_messages(read_table(spark, root, "log_pages"))


def server_log_messages(spark: SparkSession, root: str) -> DataFrame:
    return _messages(spark, root)


def filter_server_logs(spark: SparkSession, root: str) -> DataFrame:
    """Warnings and worse of the last 24 hours of messages, all machines and sources."""
    return servers.filter_server_logs(_messages(spark, root))


def errors_by_machine_code(spark: SparkSession, root: str) -> DataFrame:
    return servers.errors_by_machine_code(_messages(spark, root))


def errors_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return servers.errors_by_hour(_messages(spark, root))


def top_error_sources(spark: SparkSession, root: str) -> DataFrame:
    return servers.top_error_sources(_messages(spark, root))


def instance_samples(spark: SparkSession, root: str) -> DataFrame:
    return server_source.instance_samples(read_table(spark, root, "stat_payloads"))


def _instance_series(spark: SparkSession, root: str, hours: int) -> DataFrame:
    samples = server_source.instance_samples(read_table(spark, root, "stat_payloads"))
    as_of = samples.select(F.max("sampled_at")).scalar()
    return servers.instance_series(
        samples, read_table(spark, root, "fleet_services"), read_table(spark, root, "fleet_hosts"), as_of, hours
    )


def instance_series(spark: SparkSession, root: str, hours: int = 24 * 7) -> DataFrame:
    """Samples of the week before the newest poll, with host and service names."""
    return _instance_series(spark, root, hours)


def transaction_deltas(spark: SparkSession, root: str, hours: int = 24 * 7) -> DataFrame:
    return servers.transaction_deltas(_instance_series(spark, root, hours))


def fleet_services_for_span(spark: SparkSession, root: str, host_pattern: str = "^gisapp", hours: int = 24) -> DataFrame:
    """Services to chart for a one-day report of the public application hosts."""
    return servers.fleet_services_for_span(
        read_table(spark, root, "fleet_hosts"), read_table(spark, root, "fleet_services"), host_pattern, hours
    )


def host_hourly_requests(spark: SparkSession, root: str) -> DataFrame:
    return servers.host_hourly_requests(read_table(spark, root, "captures"))


def availability_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return servers.availability_exceptions(read_table(spark, root, "captures"))


def read_cdn_reports(spark: SparkSession, root: str) -> DataFrame:
    return _read_cdn_reports(read_table(spark, root, "captures"))


def drop_noise_pairs(spark: SparkSession, root: str) -> DataFrame:
    return joblogs.drop_noise_pairs(read_table(spark, root, "text_logs"))


def job_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every run of every job that really executed (no time bounds, no excluded jobs)."""
    return joblogs.job_intervals(read_table(spark, root, "text_logs"))


def job_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Job runs placed on the lowest free lane, with the peak number of lanes."""
    return joblogs.assign_lanes(joblogs.job_intervals(read_table(spark, root, "text_logs")).select("job", "start", "end"))


def loadtest_results(spark: SparkSession, root: str) -> DataFrame:
    return loadtest_source.loadtest_results(read_table(spark, root, "loadtest_samples"))


def loadtest_report(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "loadtest_samples")
    return loadtest.loadtest_report(
        loadtest_source.loadtest_results(samples), samples, read_table(spark, root, "loadtest_plans")
    )


def loadtest_overall(spark: SparkSession, root: str) -> DataFrame:
    return loadtest.loadtest_overall(loadtest_report(spark, root))


def response_headers(spark: SparkSession, root: str) -> DataFrame:
    return loadtest_source.response_headers(read_table(spark, root, "captures"))


def cache_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    return loadtest.cache_hit_rates(loadtest_source.response_headers(read_table(spark, root, "captures")))


def wms_replay_requests(spark: SparkSession, root: str) -> DataFrame:
    return loadtest.wms_replay_requests(inputs.requests(spark, root, ["path", "status"]))


def wms_replay_wgs84(spark: SparkSession, root: str) -> DataFrame:
    return loadtest.wms_replay_wgs84(inputs.requests(spark, root, ["path", "status"]))


def export_replay_requests(spark: SparkSession, root: str) -> DataFrame:
    """The export-map replay set, also written as pipe-delimited files, one folder per service."""
    replay = cut_lineage(loadtest.export_replay_requests(inputs.requests(spark, root, ["path", "status"])))
    loadtest.write_replay_files(replay, new_run_dir(spark, "export-replay"))
    return replay


def tile_seed_plan(spark: SparkSession, root: str) -> DataFrame:
    """Tiles to render ahead by service and demand, also written as one seed list for each service."""
    plan = cut_lineage(tiles.tile_seed_plan(loadtest.export_replay_requests(inputs.requests(spark, root, ["path", "status"]))))
    tiles.write_seed_lists(plan, new_run_dir(spark, "tile-seeds"))
    return plan


def cache_savings(spark: SparkSession, root: str, lifetime: int = 600) -> DataFrame:
    """What a cache keeping each answer for ``lifetime`` seconds would have saved, per service."""
    return caching.cache_savings(inputs.requests(spark, root, ["ts", "method", "path", "status", "nbytes"]), lifetime)


def ingest_job_health(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest job: how its runs went, how long they took, and the longest time without fresh data."""
    return joblogs.job_health(read_table(spark, root, "text_logs"))


def wms_layers(spark: SparkSession, root: str) -> DataFrame:
    return wms.wms_layers(read_table(spark, root, "captures"))


def score_probes(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the captured probes, appended to a probe log and read back from it."""
    scores, path = wms.score_probes(read_table(spark, root, "captures")), new_run_dir(spark, "probe-log")
    wms.append_probe_log(scores, path)
    return spark.read.schema(scores.schema).parquet(path)


def wms_check(spark: SparkSession, root: str) -> DataFrame:
    return wms.wms_check(read_table(spark, root, "captures"))


def wms_layer_demand(spark: SparkSession, root: str) -> DataFrame:
    """Which WMS layers are drawn, which nobody asks for, and which are asked for though not offered."""
    requests = inputs.requests(spark, root, ["ts", "ip", "path", "errors"])
    return wms.wms_layer_demand(requests, read_table(spark, root, "captures"))


def _docs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "service_docs"), read_table(spark, root, "metadata_config")


def match_service_config(spark: SparkSession, root: str) -> DataFrame:
    return metadata.match_service_config(*_docs(spark, root))


def catalog_records(spark: SparkSession, root: str) -> DataFrame:
    return metadata.catalog_records(*_docs(spark, root))


def resolve_srs(spark: SparkSession, root: str) -> DataFrame:
    return metadata.resolve_srs(read_table(spark, root, "service_docs"))


def geographic_extents(spark: SparkSession, root: str) -> DataFrame:
    return metadata.geographic_extents(read_table(spark, root, "service_docs"))


def extract_abstracts(spark: SparkSession, root: str) -> DataFrame:
    return metadata.extract_abstracts(*_docs(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return metadata.extract_links(read_table(spark, root, "service_docs"))


def iso_documents(spark: SparkSession, root: str) -> DataFrame:
    return metadata.iso_documents(metadata.metadata_records(*_docs(spark, root)))


def metadata_build(spark: SparkSession, root: str) -> DataFrame:
    """The metadata job: one ISO record per map or image service with its audit findings."""
    docs, config = _docs(spark, root)
    built = metadata.iso_documents(metadata.metadata_records(docs, config))
    findings = metadata.audit_records(docs, config).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("rule")).alias("rules")
    )
    return built.join(findings, "doc_id", "left").select(
        "doc_id", "path", "xml", F.coalesce("rules", F.array().cast("array<string>")).alias("rules")
    )


def refresh_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored metadata records with their derived fields brought up to date."""
    fresh = metadata.iso_documents(metadata.metadata_records(*_docs(spark, root)))
    return record_refresh.refresh_records(read_table(spark, root, "stored_records"), fresh)


def metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a refresh would change in the stored metadata records, to review it before it runs."""
    fresh = metadata.iso_documents(metadata.metadata_records(*_docs(spark, root)))
    return record_refresh.record_changes(read_table(spark, root, "stored_records"), fresh)


def audit_records(spark: SparkSession, root: str) -> DataFrame:
    return metadata.audit_records(*_docs(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names), one per query.
MESSAGES_SQL = """
_pages AS (
    SELECT * FROM log_pages
    QUALIFY row_number() OVER (PARTITION BY server_id, query_start_ms, page_no ORDER BY fetched_at) = 1
),
messages AS (
    SELECT server_id, query_start_ms, page_no, CAST(i AS INTEGER) AS pos,
           make_timestamp(log_messages[i].time * 1000) AS time, log_messages[i].type AS level,
           log_messages[i].machine AS machine, CAST(log_messages[i].code AS INTEGER) AS code,
           log_messages[i].source AS source, log_messages[i].elapsed AS elapsed, log_messages[i].message AS message
    FROM _pages, range(1, len(log_messages) + 1) AS r(i)
)"""

SERVER_LOG_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT * FROM messages
"""

ERRORS_BY_MACHINE_CODE_SQL = f"""
WITH {MESSAGES_SQL}
SELECT machine, code, grouping(code) = 0 AS code_level, count(*)::BIGINT AS messages
FROM messages WHERE elapsed IS NOT NULL
GROUP BY GROUPING SETS ((machine, code), (machine))
"""

ERRORS_BY_HOUR_SQL = f"""
WITH {MESSAGES_SQL}
SELECT date_trunc('hour', time) AS hour, count(*)::BIGINT AS messages
FROM messages WHERE code IS NOT NULL GROUP BY ALL
"""

TOP_ERROR_SOURCES_SQL = f"""
WITH {MESSAGES_SQL},
c AS (SELECT source, count(*)::BIGINT AS errors FROM messages WHERE code IS NOT NULL GROUP BY ALL)
SELECT source, errors, (row_number() OVER (ORDER BY errors DESC, source NULLS LAST))::INTEGER AS rank
FROM c QUALIFY rank <= 10
"""

INSTANCE_SAMPLES_SQL = """
SELECT sample_id, service_id, sampled_at, per_machine[1].machine AS machine, per_machine[1].busy AS busy,
       per_machine[1].free AS free, per_machine[1].initializing AS initializing, per_machine[1].max AS max,
       per_machine[1].notCreated AS not_created, per_machine[1].totalBusyTime AS total_busy_time,
       per_machine[1].transactions AS transactions
FROM stat_payloads
WHERE coalesce(status, '') <> 'error' AND len(per_machine) >= 1 AND per_machine[1] IS NOT NULL
  AND coalesce(per_machine[1].isStatisticsAvailable, false)
"""

FLEET_SERVICES_FOR_SPAN_SQL = """
SELECT DISTINCT s.folder, s.service
FROM fleet_services s JOIN fleet_hosts h USING (server_id)
WHERE regexp_matches(h.hostname, '^gisapp') AND s.priority <= 1
"""

LOADTEST_RESULTS_SQL = """
WITH rows AS (
    SELECT run_id, result_path, line_no, string_split(line, ',') AS f FROM loadtest_samples WHERE line_no > 1
)
SELECT run_id, result_path, line_no,
       TRY_CAST(regexp_extract(result_path, 'level_([0-9]+)', 1) AS INTEGER) AS run_level,
       nullif(regexp_extract(result_path, 'level_[0-9]+/([^/]+)', 1), '') AS service,
       CASE WHEN TRY_CAST(f[1] AS BIGINT) >= 0 AND TRY_CAST(f[1] AS BIGINT) < 4102444800000
            THEN make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) END AS time,
       coalesce(TRY_CAST(f[2] AS BIGINT), -1) AS elapsed,
       f[3] AS label,
       coalesce(TRY_CAST(f[4] AS INTEGER), -1) AS response_code,
       f[6] AS thread_name,
       f[7] = 'bin' AS is_image,
       lower(f[8]) = 'true' AS success,
       coalesce(TRY_CAST(f[9] AS BIGINT), -1) AS bytes,
       coalesce(TRY_CAST(f[10] AS INTEGER), -1) AS grp_threads,
       coalesce(TRY_CAST(f[11] AS INTEGER), -1) AS all_threads,
       coalesce(TRY_CAST(f[12] AS BIGINT), -1) AS latency
FROM rows WHERE len(f) = 12
"""

RESOLVE_SRS_SQL = """
WITH sr AS (
    SELECT doc_id,
           TRY_CAST(json_extract_string(rest_json, '$.spatialReference.latestWkid') AS BIGINT) AS latest,
           TRY_CAST(json_extract_string(rest_json, '$.spatialReference.wkid') AS BIGINT) AS wkid,
           json_extract_string(rest_json, '$.spatialReference.wkt') AS wkt
    FROM service_docs
),
named AS (
    SELECT *, coalesce(nullif(regexp_extract(wkt, '^\\s*[A-Z]+\\["([^"]*)"', 1), ''), trim(wkt)) AS wkt_name FROM sr
),
coded AS (
    SELECT doc_id, CAST(coalesce(latest, wkid, CASE wkt_name
        WHEN 'NAD_1983_StatePlane_Michigan_South_FIPS_2113_IntlFeet' THEN 2253
        WHEN 'WGS_1984_Web_Mercator_Auxiliary_Sphere' THEN 3857
        WHEN 'Spherical_Mercator' THEN 3857
        WHEN 'World_Eckert_IV' THEN 54012
        WHEN 'GCS_WGS_1984' THEN 4326 END) AS BIGINT) AS c
    FROM named
)
SELECT doc_id, CAST(CASE WHEN c = 102100 THEN 3857 ELSE c END AS INTEGER) AS code,
       CASE WHEN c IS NULL THEN 'unknown'
            WHEN (CASE WHEN c = 102100 THEN 3857 ELSE c END) IN (3857, 4326, 4269, 4152, 4759, 2253, 26918, 54012, 102003)
            THEN 'ok' ELSE 'unsupported' END AS status
FROM coded
"""

MATCH_SERVICE_CONFIG_SQL = """
SELECT d.doc_id, d.folder, d.service,
       arg_min(c.entry_id, (CASE WHEN c.name = d.service THEN 0 ELSE 1 END, c.entry_id)) AS entry_id
FROM service_docs d JOIN metadata_config c ON c.folder = d.folder AND contains(d.service, c.name)
WHERE d.service_type IN ('MapServer', 'ImageServer')
GROUP BY d.doc_id, d.folder, d.service
"""

FILTER_SERVER_LOGS_SQL = f"""
WITH {MESSAGES_SQL},
bounds AS (SELECT max(time) AS e FROM messages)
SELECT server_id, query_start_ms, page_no, pos, time, level, machine, code, source, message
FROM messages, bounds
WHERE time BETWEEN bounds.e - INTERVAL 24 HOUR AND bounds.e AND level IN ('SEVERE', 'WARNING')
"""

_INSTANCE_SERIES_SQL = f"""
samples AS ({INSTANCE_SAMPLES_SQL}),
series AS (
    SELECT s.sample_id, s.sampled_at AS time, h.hostname, f.folder, f.service, f.service_type,
           s.busy, s.free, s.max, s.transactions
    FROM samples s JOIN fleet_services f USING (service_id) JOIN fleet_hosts h ON h.server_id = f.server_id
    WHERE s.sampled_at > (SELECT max(sampled_at) FROM samples) - INTERVAL 168 HOUR
      AND s.busy >= 0 AND s.free >= 0 AND s.not_created >= 0
)"""

INSTANCE_SERIES_SQL = f"""
WITH {_INSTANCE_SERIES_SQL}
SELECT * FROM series
"""

TRANSACTION_DELTAS_SQL = f"""
WITH {_INSTANCE_SERIES_SQL},
d AS (
    SELECT sample_id, time, hostname, folder, service, service_type,
           transactions - lag(transactions) OVER (
               PARTITION BY hostname, folder, service, service_type ORDER BY time, sample_id) AS raw
    FROM series
)
SELECT sample_id, time, hostname, service, CASE WHEN raw >= 0 THEN raw END AS delta,
       max(CASE WHEN raw >= 0 THEN raw END) OVER (PARTITION BY folder, service, service_type) AS service_max_delta
FROM d
"""

_LOADTEST_REPORT_SQL = f"""
results AS ({LOADTEST_RESULTS_SQL}),
agg AS (
    SELECT run_id, run_level, service, count(*)::BIGINT AS transactions,
           (count(*) FILTER (WHERE success))::BIGINT AS successes,
           (count(*) FILTER (WHERE is_image))::BIGINT AS images,
           (count(*) FILTER (WHERE elapsed = -1 OR latency = -1 OR bytes = -1 OR response_code = -1
                                OR grp_threads = -1 OR all_threads = -1))::BIGINT AS bad_values,
           avg(elapsed) AS mean_elapsed, avg(latency) AS mean_latency, avg(bytes) AS mean_bytes
    FROM results GROUP BY ALL
),
runs AS (SELECT DISTINCT run_id, plan_id FROM loadtest_samples),
levels AS (
    SELECT r.run_id, CAST(i - 1 AS INTEGER) AS run_level, p.intervals[i] AS minutes, p.testunits
    FROM runs r JOIN loadtest_plans p USING (plan_id), range(1, len(p.intervals) + 1) AS t(i)
),
units AS (
    SELECT run_id, run_level, minutes, unnest(testunits) AS u FROM levels
),
planned AS (
    SELECT run_id, run_level, minutes, replace(u.service, '/', '_') AS service,
           sum(u.num_threads[run_level + 1]) OVER (PARTITION BY run_id, run_level)::BIGINT AS threads
    FROM units
),
report AS (
    SELECT p.run_id, p.run_level, p.service, p.threads,
           coalesce(a.transactions, 0)::BIGINT AS transactions, coalesce(a.successes, 0)::BIGINT AS successes,
           coalesce(a.images, 0)::BIGINT AS images, coalesce(a.bad_values, 0)::BIGINT AS bad_values,
           a.mean_elapsed, a.mean_latency, a.mean_bytes,
           coalesce(coalesce(a.images, 0) / nullif(p.minutes * 60.0, 0), 0.0) AS throughput,
           CASE WHEN coalesce(a.transactions, 0) > 0 THEN (1 - a.images / a.transactions) * 100.0 END AS error_rate
    FROM planned p LEFT JOIN agg a USING (run_id, run_level, service)
)"""

LOADTEST_REPORT_SQL = f"""
WITH {_LOADTEST_REPORT_SQL}
SELECT * FROM report
"""

LOADTEST_OVERALL_SQL = f"""
WITH {_LOADTEST_REPORT_SQL},
levels_sum AS (SELECT run_id, run_level, max(threads) AS threads, sum(throughput) AS throughput FROM report GROUP BY ALL)
SELECT run_id, run_level, threads, throughput, max(throughput) OVER (PARTITION BY run_id) AS peak_throughput
FROM levels_sum
"""
