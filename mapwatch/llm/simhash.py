"""Near-duplicates by SimHash: fingerprints, an inverted index over their bytes, and groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps, lookup_join
from mapwatch.llm.components import components

# For each byte value, its eight bits in the eight byte lanes of one 64-bit number.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()

# Posting lists up to this length are compared pair by pair, longer ones through midpoints.
PAIRWISE = 32


def shingle_hashes(text: bytes | None, width: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, A-Z in lower case; of all words if there are fewer."""
    found = (text or b"").lower().split()
    if len(found) > width:
        runs = map(b" ".join, zip(*(found[i:] for i in range(width))))
        count = len(found) - width + 1
    else:
        runs, count = iter([b" ".join(found)]), min(1, len(found))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), dtype=np.uint64, count=count)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits set in more than half of them; 0 for an empty one."""
    counts = np.array([len(h) for h in hashes], dtype=np.int64)
    result = np.zeros(len(hashes), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    counts = counts[filled]
    # A byte lane counts up to 255 hashes, so each document is summed in pieces of that length.
    pieces = -(-counts // 255)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    octets = np.concatenate([hashes[i] for i in filled]).astype("<u8").view(np.uint8).reshape(-1, 8)
    lanes = np.add.reduceat(_LANES[octets], starts, axis=0)
    ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64).astype(np.int64), first, axis=0)
    result[filled] = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return result


def fingerprint(text: Column, width: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text over its word shingles, as a signed long.

    Words are runs without ASCII white space. A null, empty or blank text has fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out, waiting, held = [], [], 0
            for text in texts:
                waiting.append(shingle_hashes(text, width, seed))
                held += len(waiting[-1])
                if held > 200_000:
                    out.append(majority_bits(waiting))
                    waiting, held = [], 0
            out.append(majority_bits(waiting))
            yield pd.Series(np.concatenate(out).view(np.int64))

    return of(text.cast("binary"))


def _byte(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, steps: Steps) -> DataFrame:
    """Links ``a > b`` between distinct fingerprints at most two bits apart.

    Two differing bits touch at most two of the eight byte positions, so such fingerprints
    share at least six positional bytes. The inverted index lists a fingerprint under the
    bytes of four positions at a time (two of the four byte pairs, six ways), of which a
    close pair shares at least one list; a list of a single byte would hold 1/256 of all
    fingerprints. For each pair that meets in a list the shared positional bytes are
    tallied, pairs with six or more are kept, and the exact bit distance decides.

    A long list comes from many near copies. Its pairs would grow with its square, so its
    fingerprints meet at their midpoints instead: two fingerprints are at most two bits
    apart exactly if some 64-bit value is at most one bit from both. Everything at one
    midpoint is linked to its smallest member, which joins the same groups.
    """
    pairs = [(i, j) for i in range(4) for j in range(i + 1, 4)]
    part = lambda value, i: F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(65535))
    keys = F.array(*[
        F.lit(n << 32).bitwiseOR(F.shiftleft(part(F.col("print"), i), 16)).bitwiseOR(part(F.col("print"), j))
        for n, (i, j) in enumerate(pairs)
    ])
    postings = prints.select("print", F.explode(keys).alias("key"))
    lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    shared = steps.keep(lookup_join(postings, lists, "key").filter("length is not null"), "postings")

    short = shared.filter(F.col("length") <= PAIRWISE)
    met = short.select("key", F.col("print").alias("a")).join(short.select("key", F.col("print").alias("b")), "key").filter("a > b")
    tally = sum(((_byte(F.col("a"), i) == _byte(F.col("b"), i)).cast("int") for i in range(8)), F.lit(0))
    verified = met.filter(tally >= 6).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")

    crowded = shared.filter(F.col("length") > PAIRWISE).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.uint64(1 << i).astype(np.int64).item()) for i in range(64)])
    near = crowded.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    least = near.groupBy("midpoint").agg(F.min("print").alias("b"), F.max("print").alias("most")).filter("most > b")
    through = near.join(least, "midpoint").filter("print > b").select(F.col("print").alias("a"), "b")
    return verified.union(through).distinct()


def name_groups(printed: DataFrame, steps: Steps) -> DataFrame:
    """``print, root, component_id`` for each distinct ``print`` in rows of ``doc_id`` and ``print``.

    ``root`` is a fingerprint that tells groups apart, also those whose smallest ids are equal or null.
    """
    distinct = steps.keep(printed.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct")
    roots = components(close_pairs(distinct.select("print"), steps), steps)
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return lookup_join(rooted.select("print", "root"), named, "root").select("print", "root", "component_id")


def near_duplicate_groups(documents: DataFrame, steps: Steps, width: int = 3) -> DataFrame:
    """``doc_id, print, component_id``: each document's fingerprint and its group's smallest ``doc_id``.

    Documents whose fingerprints differ in at most two bits are linked, and groups are all
    that links reach. Copies share a fingerprint and take part as one. Texts without words
    have fingerprint 0 and are linked like any other. A null id only names a group that has
    no other.
    """
    printed = steps.keep(documents.select("doc_id", fingerprint(F.col("text"), width).alias("print")), "prints")
    return lookup_join(printed, name_groups(printed, steps).drop("root"), "print")


def drop_near_duplicates(documents: DataFrame, steps: Steps, width: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, of repeated rows one."""
    rows = steps.keep(
        documents.select(
            F.struct(*documents.columns).alias("document"), "doc_id",
            F.monotonically_increasing_id().alias("row"), fingerprint(F.col("text"), width).alias("print"),
        ),
        "prints",
    )
    printed = rows.select("doc_id", "row", "print")
    kept = (
        lookup_join(printed, name_groups(printed, steps), "print")
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root").agg(F.min("row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("document.*")
