"""Exact search for the highest inner products, with MaxScore over vector dimensions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps

SHARD_ROWS = 4096
QUERY_ROWS = 512
SCALE = 256


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null for a vector with a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(
        F.forall(vector, lambda x: F.coalesce(finite(x.cast("double")), F.lit(False))),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))),
    )


def exact_product(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers; in floating point, which is faster, where that is exact."""
    largest = [float(np.abs(m).max(initial=0)) for m in (rows, columns)]
    if largest[0] * largest[1] * rows.shape[1] < 2**52:
        return (rows.astype(float) @ columns.astype(float)).astype(np.int64)
    return rows.astype(np.int64) @ columns


def best_rows(query: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` rows with the highest products, equal scores by position.

    The dimensions are the query's terms. ``low`` and ``high`` bound each dimension over the
    rows, so each term has a least and a greatest contribution. A few full scores give a
    first threshold. The terms whose ranges together cannot bridge the distance from the
    least possible score to the threshold are non-essential: all others are added up for
    every row, then the non-essential ones, largest range first, only for rows that can
    still reach the threshold.
    """
    ends = np.stack([query * low, query * high])
    least, most = ends.min(axis=0), ends.max(axis=0)
    order = np.argsort(least - most, kind="stable")
    spread = np.cumsum((most - least)[order][::-1])[::-1]
    first = rows[: 16 * k] @ query
    if 0 <= skip < len(first):
        first = np.delete(first, skip)
    floor = np.partition(first, -k)[-k] if len(first) >= k else least.sum()
    essential = max(1, int(np.searchsorted(-spread, -(floor - least.sum()), side="right")))
    alive = np.arange(len(rows))
    score = rows[:, order[:essential]] @ query[order[:essential]]
    if skip >= 0:
        alive, score = np.delete(alive, skip), np.delete(score, skip)
    for start in range(essential, len(order), 8):
        rest = order[start:]
        if len(score) > k:
            floor = max(floor, np.partition(score, -k)[-k] + least[rest].sum())
        open_ = score + most[rest].sum() >= floor
        alive, score = alive[open_], score[open_]
        score = score + rows[np.ix_(alive, rest[:8])] @ query[rest[:8]]
    if len(score) > k:
        near = score >= np.partition(score, -k)[-k]
        alive, score = alive[near], score[near]
    best = np.lexsort((alive, -score))[:k]
    return alive[best], score[best]


def top_products(vectors: DataFrame, asked: Column, steps: Steps, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query row.

    ``vectors`` holds ``vec_id`` and ``vector``; the rows where ``asked`` is true are the
    queries. A query never finds its own row, though it finds other rows of the same id.
    Vectors that are null or empty, hold null or non-finite components, or differ in length
    from the query take no part. Equal scores go to the smaller id, null ids last.

    Queries meet all rows in blocks of bounded size, each block keeps its best ``k`` for a
    query, and these few rows are merged.
    """
    # A row is known by its place among all rows, so ids may repeat.
    rows = steps.keep(
        vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", whole_vector(F.col("vector")).alias("vector"))
        .filter(F.size("vector") > 0),
        "vectors",
    )
    asked = rows.filter(asked)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.select("*", dealt(shards).alias("shard"), every(blocks).alias("block"), F.size("vector").alias("width"))
    left = asked.select("*", every(shards).alias("shard"), dealt(blocks).alias("block"), F.size("vector").alias("width"))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            found = found.sort_values(["vec_id", "row"], na_position="last")
            matrix, asked = np.stack(found["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
            if float(np.abs(matrix.astype(float)).max()) * float(np.abs(asked.astype(float)).max()) * matrix.shape[1] < 2**52:
                matrix, asked = matrix.astype(float), asked.astype(float)  # exact, and much faster
            place = {r: i for i, r in enumerate(found["row"])}
            low, high = matrix.min(axis=0), matrix.max(axis=0)
            for row, name, query in zip(queries["row"], queries["vec_id"], asked):
                at, scores = best_rows(query, matrix, low, high, k, place.get(row, -1))
                out.append(pd.DataFrame({"row": row, "query_id": name, "vec_id": found["vec_id"].to_numpy()[at], "score": scores.astype(np.int64)}))
        columns = {"row": "int64", "query_id": "Int64", "vec_id": "Int64", "score": "int64"}
        return pd.concat(out).astype(columns) if out else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})

    key = ["shard", "block", "width"]
    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
