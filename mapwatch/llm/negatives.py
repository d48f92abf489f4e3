"""Hard negatives: for an anchor and one of its positives, the best rows of other labels that score just below it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps
from mapwatch.llm.search import exact_product, whole_vector

# Rows that a task holds at a time, and anchors that it compares with them at once.
SHARD_ROWS = 1 << 16
ANCHORS = 64
# Products of vectors with larger components might not fit in 64 bits.
LARGEST = 1 << 27

SCORED = "anchor long, anchor_id long, row long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, equal ones by position."""
    found = np.flatnonzero(allowed)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.argsort(-scores[found], kind="stable")][:k]


def _score(rows: DataFrame, anchors: DataFrame, pick: Callable[[pd.DataFrame, pd.Series, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows that ``pick`` chooses for each anchor from each shard of all rows, with their scores.

    Rows are dealt over shards once. The few anchors are sent to every shard, and a task
    reads its shard's rows first and then the anchors one batch after another.
    """
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    empty = F.lit(None).cast("array<bigint>")
    held = rows.select("*", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), empty.alias("positives"))
    asked = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"))
    stream = held.unionByName(asked, allowMissingColumns=True).withColumn("width", F.size("vector"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, found, matrix = None, [], None, None
        for batch in batches:
            for key, piece in batch.groupby(["shard", "width", "asks"], sort=True):
                if not key[2]:
                    parts = [*parts, piece] if key[:2] == shard else [piece]
                    shard, matrix = key[:2], None
                    continue
                if key[:2] != shard:
                    continue
                if matrix is None:
                    found = pd.concat(parts, ignore_index=True).drop(columns="vector")
                    matrix, parts = np.concatenate([np.stack(p["vector"].to_numpy()) for p in parts]), []
                for at in range(0, len(piece), ANCHORS):
                    some = piece.iloc[at : at + ANCHORS]
                    scores = exact_product(np.stack(some["vector"].to_numpy()), matrix.T)
                    for (_, anchor), score in zip(some.iterrows(), scores):
                        chosen = pick(found, anchor, score)
                        yield pd.DataFrame({
                            "anchor": anchor["row"], "anchor_id": pd.array([anchor["vec_id"]] * len(chosen), "Int64"),
                            "row": found["row"].to_numpy()[chosen], "vec_id": found["vec_id"].astype("Int64").array[chosen], "score": score[chosen],
                        })

    order = ["shard", "width", "asks", F.col("vec_id").asc_nulls_last(), "row"]
    return stream.repartitionById(shards, F.col("shard")).sortWithinPartitions(*order).mapInPandas(compare, SCORED)


def _mine(batches: Iterator[pd.DataFrame], k: int, low: int) -> Iterator[pd.DataFrame]:
    """Read scores in key order: a positive opens a window, and a negative goes to every window still open to it."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.anchor != anchor:
                anchor, windows = row.anchor, []
            if not row.negative:
                windows.append([row.vec_id, row.score, 0])
                continue
            windows = [w for w in windows if w[2] < k and low * w[1] <= 100 * row.score]
            for window in windows:
                window[2] += 1
                out.append((row.anchor_id, window[0], window[2], row.vec_id, window[1], row.score))
        ids = {"anchor_id": "Int64", "positive_id": "Int64", "rank": "int32", "negative_id": "Int64", "positive_score": "int64", "negative_score": "int64"}
        yield pd.DataFrame(out, columns=list(ids)).astype(ids)


def hard_negatives(
    vectors: DataFrame, asked: Column, steps: Steps, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id``, ``vector`` and ``label``; the rows where ``asked`` is true
    are the anchors. Scores are inner products of ``floor(256 * x)``, higher ones first and
    equal ones by id, null ids last. An anchor's positives are its best ``positives`` other
    rows of its label. Each positive gets the best ``negatives`` rows of other labels that
    score from ``low`` to ``high`` percent of its own score; there may be none.

    Rows without a label or vector, with an empty vector, or with a component that is null,
    non-finite or beyond 2^27 once scaled take no part, and rows are compared only with
    those of the same length. Rows of the same or no id count each for itself.

    One pass over all rows finds the positives. With their scores known, a second pass
    passes on only negatives that can be among the best of some window. Both then meet in
    one shuffle sorted by anchor, falling score and id, and are read as a stream.
    """
    rows = steps.keep(
        vectors.select(
            F.monotonically_increasing_id().alias("row"), "vec_id", "label", whole_vector(F.col("vector")).alias("vector"), asked.alias("asked"),
        ).filter(F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) <= LARGEST)),
        "vectors",
    )
    anchors = rows.filter("asked")

    def same_label(found: pd.DataFrame, anchor: pd.Series, scores: np.ndarray) -> np.ndarray:
        return best(scores, ((found["label"] == anchor["label"]) & (found["row"] != anchor["row"])).to_numpy(), positives)

    def below_positives(found: pd.DataFrame, anchor: pd.Series, scores: np.ndarray) -> np.ndarray:
        other = (found["label"] != anchor["label"]).to_numpy()
        windows = [other & (100 * scores >= low * p) & (100 * scores <= high * p) for p in np.unique(anchor["positives"])]
        return np.unique(np.concatenate([best(scores, w, negatives) for w in windows]))

    by_score = Window.partitionBy("anchor").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last(), "row")
    found = _score(rows, anchors, same_label).withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
    found = steps.keep(found.drop("place"), "positives")
    known = found.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("positives"))
    scored = _score(rows, anchors.join(known, "row"), below_positives)
    # A positive comes where its window begins, before negatives of that score.
    first = lambda negative, share: F.struct("anchor", (-share * F.col("score")).alias("falling"), F.lit(negative).alias("negative"), F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row")
    both = found.withColumn("key", first(0, high)).unionByName(scored.withColumn("key", first(1, 100)))
    ordered = both.repartition("anchor").sortWithinPartitions("key").select("anchor", "anchor_id", F.col("key.negative").alias("negative"), "vec_id", "score")
    return ordered.mapInPandas(lambda batches: _mine(batches, negatives, low), MINED)
