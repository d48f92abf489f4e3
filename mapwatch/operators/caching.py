"""What a cache with a fixed lifetime would have answered, replaying real requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.urls import query_pairs, with_service_columns
from mapwatch.operators.chains import chain_sums

_ANSWER_PATH = "(?i)/arcgis(?:/rest)?/services/[A-Za-z0-9_]+/[A-Za-z0-9_]+/[A-Za-z0-9_]+[^?]*"


def answer_key(path: Column) -> Column:
    """A digest that is equal for requests with the same answer: service path and parameters, in any order."""
    numbered = F.transform(query_pairs(path), lambda p, n: F.struct(p["k"].alias("k"), n.alias("n"), p["v"].alias("v")))
    params = F.transform(F.array_sort(numbered), lambda p: F.struct(p["k"].alias("k"), p["v"].alias("v")))
    place = F.lower(F.regexp_extract(path, _ANSWER_PATH, 0))
    return F.unhex(F.sha2(F.to_json(F.struct(place.alias("place"), params.alias("params"))), 256))


def cache_savings(requests: DataFrame, lifetime: int = 600) -> DataFrame:
    """``service, requests, hits, hit_pct, nbytes, saved_nbytes`` of a cache in front of the map services.

    Only GET requests with status 200 count. An answer is fetched at its first request and
    again at the first one ``lifetime`` seconds or more after the last fetch; all others are
    hits. With a lifetime of 0 nothing is a hit.

    Each fetch decides the next, so an answer's requests form one chain. They are summed by
    second first.
    """
    rows = with_service_columns(requests.filter((F.col("method") == "GET") & (F.col("status") == 200)), F.col("path"))
    rows = rows.filter(F.col("folder").isNotNull())
    service = F.lower(F.concat_ws("/", "folder", "service", "service_type"))
    seconds = rows.groupBy(service.alias("service"), answer_key(F.col("path")).alias("answer"), F.unix_seconds("ts").alias("time")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("nbytes").alias("nbytes"), F.min_by("nbytes", F.struct("fragment", "line_no")).alias("first"),
    )
    misses, missed = ("requests", "nbytes") if lifetime <= 0 else (F.lit(1).cast("bigint"), "first")
    fetches = seconds.select("answer", "service", "time", *[
        (F.col(c) if isinstance(c, str) else c).alias(n) for c, n in ((misses, "misses"), (missed, "missed"))
    ])
    whole = chain_sums(fetches, "answer", max(lifetime, 1), ["misses", "missed"])
    fetched = whole.groupBy("service").agg(F.sum("misses").alias("misses"), F.sum("missed").alias("missed"))
    totals = seconds.groupBy("service").agg(F.sum("requests").alias("requests"), F.sum("nbytes").alias("nbytes"))
    hits = F.col("requests") - F.col("misses")
    return totals.join(fetched, "service").select(
        "service", "requests", hits.alias("hits"), (hits / F.col("requests") * 100).alias("hit_pct"), "nbytes",
        (F.col("nbytes") - F.col("missed")).alias("saved_nbytes"),
    )
