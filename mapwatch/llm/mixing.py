"""Mix sources to target weights with an exact word budget for each source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps, running_total, spread_join, words


def source_targets(
    sources: DataFrame, steps: Steps, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn. Together they get
    ``share`` of all words; none gets more than ``most`` times its own size. What a full
    source cannot take goes to the others by weight: the level at which every open source
    gets ``weight * level`` rises until no further source is full. Only that level and two
    sums pass through the driver, whatever the number of sources.
    """
    order = [F.col("source").asc_nulls_last()]
    placed = running_total(sources.withColumn("_one", F.lit(1)), order, "_one", "place", steps).drop("_one")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = steps.keep(placed.withColumn("weight", weight).withColumn("most", F.col("source_size") * most), "weighted")
    level, full = 0.0, -1
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0)) * share).first()[0]
    while True:
        is_full = F.col("weight") * level >= F.col("most")
        row = weighted.agg(
            F.count_if(is_full).alias("full"),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["given"]) / row["open"]
    return weighted.withColumn("target", F.least(F.col("weight") * level, F.col("most"))).drop("weight", "most", "place")


def mix_sources(
    documents: DataFrame,
    steps: Steps,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of each document.

    Every document gets a random key from its id and text, so reruns agree. Within each
    source the documents are range-sorted by that key and their word counts summed up
    across the ranges. A target above the source's size takes whole epochs first; the
    rest is cut exactly where the running sum reaches it, which may be inside a document.

    Returns ``doc_id, source, key, size, source_size, target, taken`` for each row of
    ``documents``. A null text has size 0, a null source is a source of its own, and
    repeated rows count each time. An empty table gives no rows.
    """
    sized = steps.keep(
        documents.select(
            "doc_id", "source",
            F.size(words(F.col("text"))).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, steps, weights, share, most)
    starts = steps.keep(
        running_total(targets, [F.col("source").asc_nulls_last()], "source_size", "source_start", steps), "targets"
    )
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    placed = spread_join(running_total(sized, order, "size", "start", steps), starts, ["source"], "key")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    cut = F.least(F.greatest(rest - (F.col("start") - F.col("source_start")), F.lit(0)), F.col("size"))
    return placed.select(
        "doc_id", "source", "key", "size", "source_size", "target", (F.col("size") * epochs + cut).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, steps: Steps, seed: int = 17, **mix) -> DataFrame:
    """The documents of the mix, whole, once for each time that it takes them.

    A document on a source's cut stays if at least half of its words are within the
    budget. Columns are those of ``documents``; a text without words adds nothing to a mix
    and is left out.
    """
    taken = mix_sources(documents, steps, seed=seed, **mix)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = taken.filter("size > 0").groupBy("source", "key", "doc_id").agg(
        F.sum(times).alias("_times"), F.count(F.lit(1)).alias("_rows")
    ).select(
        F.col("source").alias("_source"), F.col("key").alias("_key"), F.col("doc_id").alias("_id"),
        F.ceil(F.col("_times") / F.col("_rows")).cast("int").alias("_copies"),
    ).filter("_copies > 0")
    keyed = documents.select(
        F.struct(*documents.columns).alias("document"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash")
    )
    same = (
        (F.col("_hash") == F.col("_key"))
        & F.col("document.doc_id").eqNullSafe(F.col("_id"))
        & F.col("document.source").eqNullSafe(F.col("_source"))
    )
    return (
        keyed.join(copies, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("document.*")
    )
