"""WMS checks: plan probes from captured capabilities and score captured GetMap responses."""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.urls import first_value, query_pairs, with_service_columns
from mapwatch.operators.common import first_per_group

# The pandas functions below run in Python workers; pickling this module by value lets
# executors run them without the package being installed on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = "89504E47"
EXCLUDED_TITLE_WORDS = ("Boundary", "Footprint", "Label")
LAYERS_SCHEMA = "capture_id bigint, service string, layer int, bbox string, ok boolean"
OFFERED_SCHEMA = "capture_id bigint, service string, fetched_at timestamp, names array<string>"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _children(elt: ET.Element, name: str) -> list[ET.Element]:
    return [c for c in elt if _local(c.tag) == name]


def _leaf_layers(body: bytes) -> list[tuple[int, str]] | None:
    """Eligible leaf layers of one capabilities document, or None when it is not well-formed XML."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []
    for layer in root.iter():
        if _local(layer.tag) != "Layer" or _children(layer, "Layer"):
            continue
        title = "".join(t.text or "" for t in _children(layer, "Title"))
        if any(w in title for w in EXCLUDED_TITLE_WORDS):
            continue
        names = _children(layer, "Name")
        if not names:
            continue
        try:
            number = int((names[0].text or "").strip())
        except ValueError:
            continue
        for box in _children(layer, "BoundingBox"):
            if box.get("CRS") != "EPSG:4326":
                continue
            try:
                vals = [repr(float(box.get(k))) for k in ("miny", "minx", "maxy", "maxx")]
            except (TypeError, ValueError):
                continue
            out.append((number, ",".join(vals)))
            break
    return out


def _plan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for cid, service, status, body in zip(pdf["capture_id"], pdf["service"], pdf["http_status"], pdf["body"]):
            layers = _leaf_layers(bytes(body)) if (status == 200 and body is not None) else None
            if layers is None:
                rows.append((cid, service, -1, None, False))
            else:
                rows.extend((cid, service, n, box, True) for n, box in layers)
        yield pd.DataFrame(rows, columns=["capture_id", "service", "layer", "bbox", "ok"])


def service_from_url(url: F.Column, parts: int) -> F.Column:
    """The first ``parts`` path segments after '/services/' of a URL, joined by '/'."""
    path = F.regexp_extract(url, "/services/([^?#]*)", 1)
    segs = F.slice(F.split(path, "/"), 1, parts)
    return F.when(F.size(segs) == parts, F.array_join(segs, "/"))


def wms_layers(captures: DataFrame) -> DataFrame:
    """Probe plan: eligible leaf layers with their EPSG:4326 box as 'miny,minx,maxy,maxx'.

    Capabilities documents may be cut off or be error pages, which Spark's XPath functions
    cannot read without failing the task, so each document is checked and read with the
    standard XML parser inside ``mapInPandas``; a failed capture is one row for layer -1.
    """
    caps = captures.filter(F.col("kind") == "capabilities").select(
        "capture_id", service_from_url(F.col("url"), 3).alias("service"), "http_status", "body"
    )
    caps = caps.filter(F.col("service").isNotNull() & ~F.lower(F.col("service")).endswith("/featureserver"))
    return caps.mapInPandas(_plan_batches, LAYERS_SCHEMA)


def score_probes(captures: DataFrame) -> DataFrame:
    """Each GetMap probe's success: a response below 400 whose body starts with the PNG signature."""
    probes = captures.filter(F.col("kind") == "probe")
    layer = first_value(query_pairs(F.col("url")), "layers")
    png = F.coalesce(F.hex(F.substring(F.col("body"), 1, 4)) == PNG_SIGNATURE, F.lit(False))
    return probes.select(
        "capture_id",
        service_from_url(F.col("url"), 2).alias("service"),
        F.coalesce(F.when(layer.rlike("^[-+]?[0-9]+$"), layer.try_cast("int")), F.lit(-1)).alias("layer"),
        F.col("fetched_at").alias("ts"),
        (F.coalesce(F.col("http_status") < 400, F.lit(False)) & png).alias("success"),
    )


def append_probe_log(scores: DataFrame, path: str) -> None:
    """Append scored probes to the probe log table."""
    scores.write.mode("append").parquet(path)


def wms_check(captures: DataFrame) -> DataFrame:
    """Per service and layer: whether it is planned, how many probes ran, how many succeeded, the last result."""
    plan = wms_layers(captures).filter("ok").select(
        F.regexp_replace("service", "/[^/]*$", "").alias("service"), "layer", F.lit(True).alias("planned")
    ).distinct()
    scores = score_probes(captures).groupBy("service", "layer").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if("success").alias("successes"),
        F.max("ts").alias("last_ts"),
        F.max_by("success", "ts").alias("last_success"),
    )
    out = plan.join(scores, ["service", "layer"], "full")
    return out.select(
        "service", "layer", F.coalesce("planned", F.lit(False)).alias("planned"),
        F.coalesce("probes", F.lit(0)).cast("bigint").alias("probes"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        "last_ts", "last_success",
    )


def _offered_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for cid, service, fetched, body in zip(pdf["capture_id"], pdf["service"], pdf["fetched_at"], pdf["body"]):
            try:
                layers = [e for e in ET.fromstring(bytes(body)).iter() if _local(e.tag) == "Layer" and not _children(e, "Layer")]
            except ET.ParseError:
                continue
            rows.append((cid, service, fetched, [(n.text or "").strip() for e in layers for n in _children(e, "Name")[:1]]))
        yield pd.DataFrame(rows, columns=["capture_id", "service", "fetched_at", "names"])


def offered_layers(captures: DataFrame) -> DataFrame:
    """``service, names``: the drawable layers in each service's newest readable capabilities document."""
    service = F.lower(F.regexp_extract("url", "(?i)/services/([^?#]*)/WMSServer", 1))
    documents = captures.filter((F.col("kind") == "capabilities") & (F.col("http_status") == 200) & F.col("body").isNotNull())
    documents = documents.select("capture_id", service.alias("service"), "fetched_at", "body").filter("service != ''")
    read = documents.mapInPandas(_offered_batches, OFFERED_SCHEMA)
    return first_per_group(read, ["service"], [F.desc("fetched_at"), F.desc("capture_id")]).select("service", "names")


def _layer_numbers(names: F.Column) -> F.Column:
    """The distinct numbers among layer names; other names are left out."""
    return F.array_distinct(F.transform(F.filter(names, lambda n: n.rlike("\\A[0-9]{1,9}\\z")), lambda n: n.cast("int")))


def wms_layer_demand(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """``service, layer, offered, draws, failed, clients, last_draw`` of each layer offered or drawn.

    ``offered`` is null for a service without a readable capabilities document. A request that
    names a layer twice draws it once. Clients are counted after reducing draws to one row
    per layer and client, so a popular layer is spread over tasks.
    """
    offers = offered_layers(captures)
    offered = offers.select("service", F.explode(_layer_numbers(F.col("names"))).alias("layer"), F.lit(True).alias("_offered"))
    drawn = with_service_columns(requests, F.col("path")).filter("wms_draw").select(
        F.lower(F.concat_ws("/", "folder", "service", "service_type")).alias("service"), "ip", "ts", "errors",
        F.explode(_layer_numbers(F.split(first_value(query_pairs(F.col("path")), "layers"), ","))).alias("layer"),
    )
    by_client = drawn.groupBy("service", "layer", "ip").agg(
        F.count(F.lit(1)).alias("draws"), F.count_if("errors").alias("failed"), F.max("ts").alias("last_draw")
    )
    draws = by_client.groupBy("service", "layer").agg(
        F.sum("draws").alias("draws"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("clients"),
        F.max("last_draw").alias("last_draw"),
    )
    known = offers.select("service", F.lit(False).alias("_known"))
    return offered.join(draws, ["service", "layer"], "full").join(known, "service", "left").select(
        "service", "layer", F.coalesce("_offered", "_known").alias("offered"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("draws", "failed", "clients")], "last_draw",
    )
