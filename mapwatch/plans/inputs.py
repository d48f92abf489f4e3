"""Shared inputs of the jobs: parsed access logs, the service catalog and rollups."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.operators.rollups import ROLLUP_COLUMNS, ROLLUPS, compute_rollups, finish_rollups, single_rollup
from mapwatch.session import read_table, spread_small_input, storage_root
from mapwatch.sources import store
from mapwatch.sources.access import accepted_requests, parse_combined_log
from mapwatch.sources.catalog import service_catalog


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw log lines, spread over all cores when the table has fewer splits than cores."""
    return spread_small_input(read_table(spark, root, "access_lines"))


def requests(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted requests of the strict grammar, each (fragment, line_no) once, with ``columns`` (default all)."""
    return accepted_requests(access_lines(spark, root), columns)


def combined(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of the lenient combined-log parse, each (fragment, line_no) once, with ``columns`` (default all)."""
    return parse_combined_log(access_lines(spark, root), columns)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return service_catalog(read_table(spark, root, "service_listings"))


def rollups(spark: SparkSession, root: str, names=ROLLUPS) -> DataFrame:
    """The named rollups (default all six) of the whole access log, computed in one pass."""
    return compute_rollups(requests(spark, root), catalog(spark, root), names)


def rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One rollup of the whole access log."""
    return single_rollup(requests(spark, root), catalog(spark, root), name)


def report_store(spark: SparkSession, root: str) -> str:
    """The folder of the rollups behind all reports on ``root``, after adding the lines that are not in it yet.

    The first report of an application ingests the log; later ones only compare line numbers
    with the ledger.
    """
    application = f"{spark.sparkContext.applicationId} {root}"
    target = os.path.join(storage_root(spark), f"reports-{hashlib.sha256(application.encode()).hexdigest()[:16]}")
    lines = access_lines(spark, root)
    if not store.undelivered(lines.select("fragment", "line_no"), store.read_ledger(spark, target)).isEmpty():
        store.ingest_fragments(spark, lines, catalog(spark, root), target)
    return target


def stored_rollups(spark: SparkSession, root: str, *names: str, newest_day: bool = False) -> DataFrame:
    """The named rollups (default all six) as stored for the reports, or only their newest day."""
    facts = store.read_facts(spark, report_store(spark, root)).filter(F.col("rollup").isin(*(names or ROLLUPS)))
    if newest_day:
        facts = facts.filter(F.col("day") == F.lit(facts.select(F.max("day")).first()[0]))
    return finish_rollups(facts.select(*ROLLUP_COLUMNS)).filter(F.col("rollup").isin(*(names or ROLLUPS)))


# Reference SQL (DuckDB) restating the inputs above, shared by the queries' reference SQL.
# Lines are decoded as UTF-8; a line with invalid bytes falls back to DuckDB's escaped
# text with the double quote restored, so it parses into the same fields and only its
# free text (the invalid bytes themselves) is spelled differently.
LINE_TEXT_SQL = "coalesce(try(decode(line)), replace(CAST(line AS VARCHAR), '\\x22', '\"'))"
STRICT_LINE_PATTERN_SQL = (
    r'^([^ ]*) - - \[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) .{5}\] '
    r'"(GET|DELETE|HEAD|OPTIONS|POST|PROPFIND|PUT) (.*?) HTTP/1\.1" ([0-9]+) ([0-9]+) "(.*?)" "(.*?)" "-"'
)

REQUESTS_SQL = f"""
_lines AS (
    SELECT DISTINCT fragment, line_no, {LINE_TEXT_SQL} AS text FROM access_lines
),
_strict AS (
    SELECT fragment, line_no, regexp_matches(text, '{STRICT_LINE_PATTERN_SQL}') AS m,
           regexp_extract(text, '{STRICT_LINE_PATTERN_SQL}',
                          ['ip', 't', 'method', 'path', 'status', 'nbytes', 'referer', 'user_agent']) AS g
    FROM _lines
),
requests AS (
    SELECT fragment, line_no, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS ts, g.ip AS ip, g.method AS method,
           g.path AS path, TRY_CAST(g.status AS INTEGER) AS status, TRY_CAST(g.nbytes AS BIGINT) AS nbytes,
           g.referer AS referer, g.user_agent AS user_agent,
           (TRY_CAST(g.status AS INTEGER) < 200 OR TRY_CAST(g.status AS INTEGER) >= 400) AS errors
    FROM _strict
    WHERE m AND try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') IS NOT NULL
      AND TRY_CAST(g.status AS INTEGER) IS NOT NULL AND TRY_CAST(g.nbytes AS BIGINT) IS NOT NULL
)"""

COMBINED_SQL = f"""
_clines AS (
    SELECT DISTINCT fragment, line_no, regexp_split_to_array(trim({LINE_TEXT_SQL}, ' '), ' +') AS f
    FROM access_lines
),
combined AS (
    SELECT fragment, line_no,
           try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') AS ts,
           f[1] AS ip, regexp_replace(f[6], '^"', '') AS method, f[7] AS url, f[9] AS status_text,
           TRY_CAST(f[9] AS INTEGER) AS status, coalesce(TRY_CAST(f[10] AS BIGINT), 0) AS nbytes,
           regexp_replace(f[11], '^"|"$', '', 'g') AS referer, regexp_replace(f[12], '^"', '') AS agent_word
    FROM _clines
    WHERE len(f) >= 10 AND starts_with(f[4], '[')
      AND try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') IS NOT NULL
)"""

CATALOG_SQL = """
_listed AS (SELECT unnest(services) AS s FROM service_listings WHERE services IS NOT NULL),
catalog AS (
    SELECT DISTINCT
        CASE WHEN contains(s.name, '/') THEN split_part(s.name, '/', 1) END AS folder,
        CASE WHEN contains(s.name, '/') THEN substr(s.name, strpos(s.name, '/') + 1) ELSE s.name END AS service,
        s.type AS service_type
    FROM _listed
    WHERE NOT coalesce(contains(s.name, '/') AND split_part(s.name, '/', 1) IN ('System', 'Utilities'), false)
)"""

SERVICE_PATTERN_SQL = (
    r"(?i)/arcgis(?:/rest)?/services/([A-Za-z0-9_]+)/([A-Za-z0-9_]+)/([A-Za-z0-9_]+)"
    r"(?:(/export.+?f=image)|(/wmsserver.+?request=getmap))?"
)
