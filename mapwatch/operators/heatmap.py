"""Minute-of-day matrices of catalog services: one client's share, and service hits with errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.text import evaluated_once

SERVICE_ROOT = "/arcgis/rest/services/"
EXCLUDED_UNDER_ROOT = ("System", "Utilities", "admin", "tokens", "info")
MINUTES_PER_DAY = 1440


def catalog_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests under the service root in known catalog folders, folder and service by position."""
    path = F.replace(F.col("path"), F.lit("//"), F.lit("/"))
    rows = evaluated_once(requests, "_path", F.regexp_replace(path, "^/[^/]*(?=/arcgis)", ""))
    path = F.col("_path")
    excluded = None
    for name in EXCLUDED_UNDER_ROOT:
        cond = path.startswith(SERVICE_ROOT + name)
        excluded = cond if excluded is None else excluded | cond
    parts = F.split(path, "/")
    rows = rows.select(
        "fragment", "line_no", "ts", "ip", "status",
        F.get(parts, 4).alias("folder"),
        F.substring_index(F.get(parts, 5), "?", 1).alias("service"),
        path.startswith(SERVICE_ROOT).alias("_under"),
        excluded.alias("_excluded"),
    ).filter(F.col("_under") & ~F.col("_excluded") & F.col("service").isNotNull())
    folders = catalog.filter(F.col("folder").isNotNull()).select("folder").distinct()
    return rows.join(folders, "folder", "left_semi").select(
        "fragment", "line_no", "ts", "ip", "folder", "service", "status"
    )


def _catalog_grid(catalog: DataFrame) -> DataFrame:
    """Every (minute of day, folder/service) pair of the catalog, generated per catalog row."""
    services = catalog.filter(F.col("folder").isNotNull()).select(
        F.concat_ws("/", "folder", "service").alias("service")
    ).distinct()
    return services.select("service", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("minute_of_day"))


def _minute_of_day(ts: F.Column) -> F.Column:
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def client_cells(cat_requests: DataFrame) -> DataFrame:
    """Requests per (minute of day, folder/service, client): the heat map's input, folded over days."""
    return cat_requests.groupBy(
        _minute_of_day(F.col("ts")).alias("minute_of_day"), F.concat_ws("/", "folder", "service").alias("service"), "ip"
    ).agg(F.count(F.lit(1)).alias("n"))


def client_share_heatmap(cat_requests: DataFrame, catalog: DataFrame, client, cells: DataFrame | None = None) -> DataFrame:
    """Per minute of day and catalog service: the client's hits, all hits, share and 0-255 intensity.

    ``cells`` may be given as :func:`client_cells` of the same requests, already computed.
    """
    per_ip = cells if cells is not None else client_cells(cat_requests)
    cells = per_ip.groupBy("minute_of_day", "service").agg(
        F.sum(F.when(F.col("ip") == client, F.col("n")).otherwise(0)).alias("client_hits"), F.sum("n").alias("hits")
    )
    grid = _catalog_grid(catalog)
    joined = grid.join(cells, ["minute_of_day", "service"], "left")
    client_hits = F.coalesce(F.col("client_hits"), F.lit(0)).cast("bigint")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    share = F.coalesce(F.try_divide(client_hits.cast("double"), hits.cast("double")), F.lit(0.0))
    return joined.select(
        "minute_of_day", "service", client_hits.alias("client_hits"), hits.alias("hits"), share.alias("share"),
        F.floor(share * 255).cast("int").alias("intensity"),
    )


def service_minute_matrix(cat_requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per minute of day and catalog service: hits, with the minute's total hits and 5xx errors.

    Totals count every catalog request of the minute, unknown services in known folders
    included. Long form; pivot on ``service`` for the wide matrix.
    """
    minute = _minute_of_day(F.col("ts")).alias("minute_of_day")
    per_service = cat_requests.groupBy(minute, F.concat_ws("/", "folder", "service").alias("service")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status") >= 500).alias("errors_5xx")
    )
    totals = per_service.groupBy("minute_of_day").agg(
        F.sum("hits").alias("total_hits"), F.sum("errors_5xx").alias("errors_5xx")
    )
    grid = _catalog_grid(catalog)
    out = grid.join(per_service.select("minute_of_day", "service", "hits"), ["minute_of_day", "service"], "left")
    out = out.join(totals, "minute_of_day", "left")
    return out.select(
        "minute_of_day", "service",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("hits", "total_hits", "errors_5xx")],
    )
