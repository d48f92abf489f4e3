"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps, lookup_join


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); the root is the smallest reachable node.

    Each round first links the larger neighbours of every node to its smallest neighbour,
    then the smaller ones, until only stars around the roots are left. The number of links
    never grows, and a node with very many neighbours is split by :func:`lookup_join`.
    """
    links = steps.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links-0")
    seen, step = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("all")).first()
        if state == seen or not state["n"]:
            break
        seen, step = state, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = lookup_join(up, _lowest(both), "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        large = steps.keep(large, f"large-{step}")
        joined = lookup_join(large, _lowest(large), "a")
        small = joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*")
        links = steps.keep(small.filter("a > b").distinct(), f"links-{step}")
    return links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
