"""Column expressions over request paths and referer URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.text import regex_groups, with_regex_groups

# Word characters of a folder, service or type name (ASCII, as the site names them).
_NAME = "([A-Za-z0-9_]+)"

# '/arcgis[/rest]/services/<folder>/<service>/<type>' anywhere in the path, case ignored,
# optionally followed by the tail that makes the request a map draw.
SERVICE_PATTERN = (
    "(?i)/arcgis(?:/rest)?/services/" + _NAME + "/" + _NAME + "/" + _NAME
    + "(?:(/export.+?f=image)|(/wmsserver.+?request=getmap))?"
)


def service_parts(path: Column) -> Column:
    """Array [folder, service, type, export_tail, wms_tail] of the first service match, or null."""
    return regex_groups(path, SERVICE_PATTERN, 5)


def service_columns_from(parts: Column) -> dict[str, Column]:
    """Folder, service, type and the two map-draw flags from a :func:`service_parts` array."""
    return {
        "folder": parts[0],
        "service": parts[1],
        "service_type": parts[2],
        "export_draw": parts[3] != "",
        "wms_draw": parts[4] != "",
    }


def service_columns(path: Column) -> dict[str, Column]:
    """Folder, service, type and the two map-draw flags of a request path."""
    return service_columns_from(service_parts(path))


def with_service_columns(df: DataFrame, path: Column) -> DataFrame:
    """Add folder, service, service_type, export_draw and wms_draw, matching the path once per row."""
    tagged = with_regex_groups(df, "_svc", path, SERVICE_PATTERN, 5)
    return tagged.withColumns(service_columns_from(F.col("_svc"))).drop("_svc")


_URL_PATTERN = "([A-Za-z][A-Za-z0-9+.\\-]*:)?(//[^/?#]*)?([^?#]*)(?:\\?([^#]*))?"


def _query_mode_from(ref: Column, g: Column) -> Column:
    scheme = F.regexp_replace(g[0], ":$", "")
    netloc = F.regexp_replace(g[1], "^//", "")
    path = F.regexp_replace(g[2], ";[^/]*$", "")
    short = F.concat(scheme, F.lit("://"), netloc, path)
    return F.when(g.isNotNull() & (g[3] != ""), short).otherwise(ref)


def referer_query_mode(ref: Column) -> Column:
    """Keep ``scheme://host/path`` when the URL has a non-empty query; else leave it as is."""
    return _query_mode_from(ref, regex_groups(ref, _URL_PATTERN, 4, anchored=True))


def with_referer_query_mode(df: DataFrame, ref: str, name: str) -> DataFrame:
    """Add ``name``: column ``ref`` in query mode, splitting the URL once per row."""
    parts = with_regex_groups(df, "_url", F.col(ref), _URL_PATTERN, 4, anchored=True)
    return parts.withColumn(name, _query_mode_from(F.col(ref), F.col("_url"))).drop("_url")


def referer_cut_mode(ref: Column) -> Column:
    """Drop everything from the first '?'."""
    return F.substring_index(ref, "?", 1)


_DECIMAL = "[+-]?[0-9]+\\.[0-9]+"
_FOUR_DECIMALS = ",".join([_DECIMAL] * 4)


def referer_geo_mode(ref: Column) -> Column:
    """Cut at '?' or ';', drop double quotes, then remove runs of four comma-separated decimals."""
    head = F.regexp_replace(ref, "[?;].*$", "")
    return F.regexp_replace(F.regexp_replace(head, '"', ""), _FOUR_DECIMALS, "")


def normalize_referer(ref: Column, mode: str) -> Column:
    if mode == "query":
        return referer_query_mode(ref)
    if mode == "cut":
        return referer_cut_mode(ref)
    if mode == "geo":
        return referer_geo_mode(ref)
    raise ValueError(f"unknown referer mode {mode!r}")


def _url_decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), c)


def query_pairs(path: Column) -> Column:
    """The query string as ``array<struct<k, v>>`` in order, names and values decoded and lower-cased.

    The query is the text after the first '?'; pieces split at '&' and then at their first
    '='. Empty pieces are ignored; an invalid escape keeps the raw text.
    """
    query = F.when(path.contains("?"), F.substring(path, F.instr(path, "?") + 1, 1 << 30)).otherwise(F.lit(""))
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.lower(_url_decode(F.substring_index(p, "=", 1))).alias("k"),
            F.lower(_url_decode(F.when(p.contains("="), F.substring(p, F.instr(p, "=") + 1, 1 << 30))
                                .otherwise(F.lit("")))).alias("v"),
        ),
    )


def first_value(pairs: Column, name: str) -> Column:
    """First value of parameter ``name`` in :func:`query_pairs` output, or null (one linear scan)."""
    return F.get(F.filter(pairs, lambda x: x["k"] == name), 0)["v"]


def query_params(path: Column) -> Column:
    """``map<string, array<string>>`` of the query string, names and values decoded and lower-cased.

    The pairs are the argument of a lambda, so they are decoded once and not again for every name.
    """
    def by_name(pairs: Column) -> Column:
        names = F.array_distinct(F.transform(pairs, lambda x: x["k"]))
        return F.map_from_entries(F.transform(names, lambda n: F.struct(
            n.alias("k"), F.transform(F.filter(pairs, lambda x: x["k"] == n), lambda x: x["v"]).alias("v")
        )))

    return F.get(F.transform(F.array(query_pairs(path)), by_name), 0)


def first_param(params: Column, name: str) -> Column:
    """First value of a query parameter, or null."""
    return F.try_element_at(F.try_element_at(params, F.lit(name)), F.lit(1))


# Request-kind patterns of the monthly report, applied to the lower-cased URL.
KIND_PATTERNS = {
    "wms": "wmsserver?.*request=getmap",
    "export": "(image|map)server/export",
    "wfs": "wfsserver.*request=getfeature",
    "tile": "mapserver/tile/[0-9]+/[0-9]+/[0-9]+",
}
