"""Token ids of a corpus as compact binary files, readable document by document.

A file row is a block of consecutive documents. Ids are replaced by their rank in corpus
frequency, and each rank takes one to four bytes, low byte first. The lengths stand apart
in control bytes: four two-bit codes (bytes less one) each, first id in the low bits. Ranks
and ids are paired in the small table ``ranks`` beside the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mapwatch.llm.common import Steps
from mapwatch.llm.bpe import in_groups
from mapwatch.llm.tokens import text_tokenizer

BLOCK_IDS = 1 << 18
END_ID = 0
# The four lengths that a control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_PLACES = np.arange(4)

BLOCK = "part int, block int, start long, doc_ids array<bigint>, counts array<bigint>, control binary, data binary"


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[_PLACES <= codes[:, None]]
    fours = np.pad(codes, (0, -len(codes) % 4)).reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    return fours.sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that :func:`pack` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    octets = np.zeros((count, 4), np.uint8)
    octets[_PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return octets.view("<u4").ravel()


def write_token_files(documents: DataFrame, tokenizer: str, path: str, steps: Steps) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write their blocks to ``path``, by ascending id.

    Every document ends with id 0. Null texts are empty, null ids come first, and documents
    with the same id follow each other in the order of their token ids. Texts are encoded
    once; counting, sorting and packing read the stored ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = text_tokenizer(tokenizer)
        for batch in batches:
            names, at = batch["doc_id"].astype("Int64"), 0
            for group in in_groups(batch["text"]):
                yield pd.DataFrame({"doc_id": names.iloc[at : at + len(group)], "ids": coder.encode(group), "width": coder.dtype.itemsize})
                at += len(group)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch["ids"]), f"<u{batch['width'].iloc[0]}"))
            totals = np.pad(totals, (0, max(0, len(seen) - len(totals))))
            totals[: len(seen)] += seen
        yield pd.DataFrame({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    spark = documents.sparkSession
    encoded = steps.keep(documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, width int"), "ids")
    totals = encoded.select("ids", "width").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id that occurs: as long as the vocabulary, however large the corpus.
    by_rank = totals.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    by_rank = np.append(by_rank, END_ID) if END_ID not in by_rank else by_rank
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(by_rank)), "id": by_rank})).coalesce(1).write.parquet(os.path.join(path, "ranks"))
    rank_of = np.zeros(by_rank.max() + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names, held, size, width = [], [], 0, 2

        def close() -> pd.DataFrame:
            control, data = pack(rank_of[np.frombuffer(b"".join(held), f"<u{width}")])
            return pd.DataFrame({
                "part": [part], "block": [block], "start": [start], "doc_ids": [names],
                "counts": [[len(h) // width for h in held]], "control": [control], "data": [data],
            })

        for batch in batches:
            width = int(batch["width"].iloc[0])
            for name, ids in zip(batch["doc_id"].astype("Int64").astype(object), batch["ids"]):
                names.append(None if name is pd.NA else name)
                held.append(ids + END_ID.to_bytes(width, "little"))
                size += len(held[-1]) // width
                if size >= BLOCK_IDS:
                    yield close()
                    names, held, block, start, size = [], [], block + 1, start + size, 0
        if held:
            yield close()

    order = [F.col("doc_id"), F.col("ids")]
    encoded.repartitionByRange("doc_id").sortWithinPartitions(*order).mapInPandas(blocks, BLOCK).write.parquet(os.path.join(path, "blocks"))
    steps.drop("ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone.

    ``start`` is the number of ids of all documents before it; the checksum is taken of the
    decoded ids as little-endian 32-bit numbers.
    """
    ranks = spark.read.parquet(os.path.join(path, "ranks")).toPandas().sort_values("rank")
    id_of = ranks["id"].to_numpy("<u4")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                counts = np.asarray(row.counts, np.int64)
                ids, ends = id_of[unpack(row.control, row.data, counts.sum())], np.cumsum(counts)
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.offset + row.start + ends - counts, "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)],
                })

    blocks = spark.read.schema(BLOCK).parquet(os.path.join(path, "blocks"))
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    # One row for each written part, so small enough to send to every task.
    return blocks.join(F.broadcast(offsets), "part").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
