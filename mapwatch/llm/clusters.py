"""Centroid clustering in whole numbers, with distances kept up to date instead of computed anew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps
from mapwatch.llm.search import exact_product, whole_vector

SCALE = 1024
# Squared distances between vectors with larger components might not fit in 64 bits.
LARGEST = 1 << 27

BLOCK = "names array<bigint>, vectors binary, dots binary, clusters array<int>, distances array<bigint>, sums array<bigint>"


def update_dots(dots: np.ndarray, vectors: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
    """Turn products of ``vectors`` with centroids ``before`` into those with ``after``, in place.

    A centroid's column changes only by the components in which the centroid moved.
    """
    moved = after - before
    for number, step in enumerate(moved):
        if len(changed := np.flatnonzero(step)):
            dots[:, number] += exact_product(vectors[:, changed], step[changed, None])[:, 0]


def _to_blocks(batches: Iterator[pd.DataFrame], k: int, width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            vectors = np.stack(batch["vector"].to_numpy()).astype("<i4")
            names = batch["vec_id"].astype("Int64").astype(object).where(batch["vec_id"].notna(), None).tolist()
            yield pd.DataFrame({
                "names": [names], "vectors": [vectors.tobytes()], "dots": [bytes(8 * k * len(batch))],
                "clusters": [[]], "distances": [[]], "sums": [[]],
            })


def _assign(batches: Iterator[pd.DataFrame], before: np.ndarray, after: np.ndarray) -> Iterator[pd.DataFrame]:
    """Blocks with products, clusters and per-cluster sums (components, then the count) for centroids ``after``."""
    k, width = after.shape
    norms = (after**2).sum(axis=1)
    for batch in batches:
        for row in batch.itertuples(index=False):
            vectors = np.frombuffer(row.vectors, "<i4").reshape(-1, width).astype(np.int64)
            dots = np.frombuffer(row.dots, "<i8").reshape(-1, k).copy()
            update_dots(dots, vectors, before, after)
            distances = (vectors**2).sum(axis=1)[:, None] - 2 * dots + norms
            clusters = distances.argmin(axis=1)
            member = (clusters == np.arange(k)[:, None]).astype(np.int64)
            sums = np.column_stack([exact_product(member, vectors), member.sum(axis=1)])
            yield pd.DataFrame({
                "names": [row.names], "vectors": [row.vectors], "dots": [dots.tobytes()], "clusters": [clusters.astype(np.int32)],
                "distances": [distances[np.arange(len(vectors)), clusters]], "sums": [sums.ravel()],
            })


def first_centroids(vectors: DataFrame, order: Column, k: int) -> np.ndarray:
    """The ``k`` vectors that come first in ``order``; equal ones by their components."""
    rows = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, order: Column, steps: Steps, k: int = 8, width: int = 64, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """``vec_id, cluster, distance`` of each vector and ``cluster, centroid, cluster_inertia, inertia`` of each centroid.

    ``vectors`` holds ``vec_id`` and ``vector``. Components become ``floor(1024 * x)``, and
    everything after that is exact. Rows take part if their vector has ``width`` components,
    none of them null, non-finite or beyond 2^27 once scaled; rows with the same or no id
    count each for itself. Centroids start as the first ``k`` vectors in ``order``, fewer
    rows giving fewer clusters. Each of ``rounds`` rounds assigns every vector to the nearest
    centroid, the first of equally near ones, and moves each centroid to the rounded-down
    mean of its vectors; an empty cluster keeps its centroid. The last assignment follows.

    Vectors are stored in blocks, each with its products with all centroids, so a round
    costs only the components that changed. A round reads the stored blocks of the one
    before and writes its own; per-cluster sums, ``k * (width + 1)`` numbers, are all that
    reaches the driver.
    """
    kept = (
        vectors.select("vec_id", whole_vector(F.col("vector"), SCALE).alias("vector"))
        .filter((F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) <= LARGEST))
    )
    centroids = first_centroids(kept, order, k)
    k = len(centroids)
    before, blocks = np.zeros((k, width), np.int64), steps.keep(kept.mapInPandas(lambda b: _to_blocks(b, k, width), BLOCK), "blocks")
    if k == 0:
        centroids = before
    for number in range(rounds + 1 if k else 0):
        blocks = steps.keep(blocks.mapInPandas(lambda b, old=before, new=centroids: _assign(b, old, new), BLOCK), f"round-{number}")
        steps.drop(f"round-{number - 1}" if number else "blocks")
        if number < rounds:
            totals = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
            sums = np.zeros(k * (width + 1), np.int64)
            for row in totals.collect():
                sums[row["at"]] = row["value"]
            sums = sums.reshape(k, width + 1)
            filled = sums[:, -1:] > 0
            before, centroids = centroids, np.where(filled, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
    assigned = blocks.select(F.explode(F.arrays_zip("names", "clusters", "distances")).alias("row")).select(
        F.col("row.names").alias("vec_id"), F.col("row.clusters").alias("cluster"), F.col("row.distances").alias("distance")
    )
    final = vectors.sparkSession.createDataFrame([(n, c) for n, c in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    final = final.join(inertia, "cluster", "left").fillna(0, ["cluster_inertia"])
    # One row for each of the k clusters.
    return assigned, final.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
