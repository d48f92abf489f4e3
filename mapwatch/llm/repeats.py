"""Remove text that occurs elsewhere too, found through difference-cover samples of all positions.

A suffix array sorts every suffix; to know which long strings repeat, a sample of positions
is enough. Positions whose remainder by 133 is in the cover below are sampled. Every two
positions reach a sampled pair by the same step of less than 133, so two equal strings of
200 bytes share, at the same place, the 68 bytes from some sampled position on.

1. Sampled positions are named by their next 68 bytes, and names are sorted across the corpus.
2. The remaining positions that can start a repeated string are those up to 132 before a
   sampled position whose name repeats. They are named by their whole 200 bytes.
3. Sorted again, neighbours with equal names are repeated strings.

Names are 64-bit hashes, sorted in ranges that all tasks share. A block of documents sends
only its names in each range and gets back one bit for each, so text never moves.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps

PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BLOCK_BYTES = 3 << 20
RANGE_BYTES = 16 << 20
# Bytes sent of a name, besides what its range tells. A mistaken anchor only adds positions to look at.
ANCHOR_BYTES = 5
STRING_BYTES = 7

BLOCK = "block string, doc_ids array<bigint>, sizes array<bigint>, text binary"
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Names:
    """Hashes of any window of a block's bytes, from sums over its prefixes."""

    def __init__(self, text: np.ndarray):
        n = len(text) + 1
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        power = np.full(n, _BASE, np.uint64)
        inverse[0] = power[0] = 1
        self.power = np.cumprod(power)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[text] * np.cumprod(inverse)[:-1], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        found = (self.sums[starts + length] - self.sums[starts]) * self.power[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(29)


def whole_starts(sizes: np.ndarray, length: int) -> np.ndarray:
    """For each byte of a block, whether ``length`` bytes from there stay in its document."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    return np.arange(len(ends)) + length <= ends


def sampled(sizes: np.ndarray, length: int) -> np.ndarray:
    """Sampled positions with ``length - 132`` bytes to go in their document."""
    chosen = np.zeros(PERIOD, bool)
    chosen[list(COVER)] = True
    inside = whole_starts(sizes, length - PERIOD + 1)
    return np.flatnonzero(inside & np.resize(chosen, len(inside)))


def near_sampled(sizes: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Starts of whole strings of ``length`` bytes at most 132 before one of ``anchors``."""
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(change, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(change, anchors + 1, -1)
    return np.flatnonzero((np.cumsum(change[:-1]) > 0) & whole_starts(sizes, length))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which bytes lie in a string of ``length`` bytes from one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def repeated_names(asked: DataFrame, ranges: int, width: int) -> DataFrame:
    """``block, answers``: for each block's names in each range, a bit that tells if they occur in another block.

    ``asked`` holds ``block, part, names``: distinct names in order, as the
    columns of their ``width`` low bytes. The high ones hardly change and compress well.
    """

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows["names"].map(len).to_numpy() // width
        octets = np.zeros((counts.sum(), 8), np.uint8)
        octets[:, :width] = np.concatenate([np.frombuffer(n, np.uint8).reshape(width, -1) for n in rows["names"]], axis=1).T
        names = octets.view("<u8").ravel()
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        shared = np.zeros(len(names), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        bits = [np.packbits(b).tobytes() for b in np.split(shared, np.cumsum(counts)[:-1])]
        return pd.DataFrame({"block": rows["block"], "part": key[0], "bits": bits})

    answers = asked.repartition(ranges, "part").groupBy("part").applyInPandas(answer, "block string, part int, bits binary")
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("answers"))


def ask(block: str, names: np.ndarray, ranges: int, width: int) -> pd.DataFrame:
    """A block's distinct names, split by range and packed; no rows without names."""
    distinct = np.unique(names)
    parts = _part(distinct, ranges)
    filled, starts = np.unique(parts, return_index=True)
    packed = distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return pd.DataFrame({"block": block, "part": filled.astype(np.int32), "names": [p.T.tobytes() for p in np.split(packed, starts)[1:]]})


def _part(names: np.ndarray, ranges: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def told(names: np.ndarray, answers: list | None, ranges: int) -> np.ndarray:
    """Which of ``names`` occur twice in the block or in any other, given the answers to :func:`ask`."""
    distinct, place, counts = np.unique(names, return_inverse=True, return_counts=True)
    if not len(distinct):
        return np.zeros(0, bool)
    sizes = np.unique(_part(distinct, ranges), return_counts=True)[1]
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=n) for a, n in zip(answers, sizes, strict=True)]
    return ((np.concatenate(bits) > 0) | (counts > 1))[place]


def remove_repeats(documents: DataFrame, steps: Steps, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each document, with ``kept`` the bytes that stay.

    A byte goes if it lies in any string of ``length`` bytes that also starts at another
    position, in the same document or another one. Texts are compared as UTF-8 bytes of the
    whole input and matches end with their document. Null texts are empty. Repeated rows are
    copies of each other like any other documents.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, texts, held = [], [], 0

        def close() -> pd.DataFrame:
            key = hashlib.sha256(repr((names[0], len(names), held)).encode() + b"".join(texts)).hexdigest()[:20]
            return pd.DataFrame({"block": [f"{key}-{number}"], "doc_ids": [names], "sizes": [[len(t) for t in texts]], "text": [b"".join(texts)]})

        number = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                names.append(None if pd.isna(name) else int(name))
                texts.append(text or b"")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield close()
                    names, texts, held, number = [], [], 0, number + 1
        if names:
            yield close()

    spark = documents.sparkSession
    plain = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    total = plain.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(8, -(-total // RANGE_BYTES))
    # Bucketed by block, so that joining a block with its answers leaves the text where it is.
    table = f"repeats_{uuid.uuid4().hex}"
    packed = plain.mapInPandas(pack, BLOCK)
    packed.write.bucketBy(int(ranges), "block").option("path", f"{steps.path}/blocks").saveAsTable(table)
    blocks = spark.table(table)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(batches):
            at = sampled(row.sizes, length)
            yield ask(row.block, Names(row.text).at(at, length - PERIOD + 1), ranges, ANCHOR_BYTES)

    def candidates(row) -> tuple[Names, np.ndarray]:
        names, at = Names(row.text), sampled(row.sizes, length)
        anchors = at[told(names.at(at, length - PERIOD + 1), row.answers, ranges)]
        return names, near_sampled(row.sizes, anchors, length)

    def second(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(batches):
            names, starts = candidates(row)
            yield ask(row.block, names.at(starts, length), ranges, STRING_BYTES)

    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(batches):
            names, starts = candidates(row)
            gone = covered(starts[told(names.at(starts, length), row.later, ranges)], len(row.text), length)
            ends = np.cumsum(row.sizes)
            begins = ends - row.sizes
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[begins[row.sizes > 0]] = gone[begins[row.sizes > 0]]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.concatenate([[0], ends])])
            yield pd.DataFrame({
                "doc_id": pd.array(row.doc_ids, "Int64"), "n_bytes": row.sizes, "n_removed": count(gone), "n_spans": count(edge),
                "kept": [row.text[a:b][~gone[a:b]].tobytes() for a, b in zip(begins, ends)],
            })

    asks = "block string, part int, names binary"
    anchors = steps.keep(repeated_names(blocks.mapInPandas(first, asks), ranges, ANCHOR_BYTES), "anchors")
    known = blocks.join(anchors, "block", "left")
    strings = steps.keep(repeated_names(known.mapInPandas(second, asks), ranges, STRING_BYTES), "strings")
    return known.join(strings.withColumnRenamed("answers", "later"), "block", "left").mapInPandas(
        last, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator:
    """Blocks one by one, with text and sizes as arrays."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield row._replace(text=np.frombuffer(row.text, np.uint8), sizes=np.asarray(row.sizes, np.int64))
