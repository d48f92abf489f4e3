"""Pack whole documents into training sequences, cutting only those longer than a sequence.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths, which attention within documents costs). The longest pieces are placed first.
Each goes to the sequence that it leaves with the smallest weighted norm of free capacity,
never beyond any of the three, and opens a new sequence if it fits nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.bpe import in_groups
from mapwatch.llm.common import Steps
from mapwatch.llm.tokens import text_tokenizer

END_ID = 0
COLUMNS = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# Tokens that are packed together, and the share of them that may wait for more pieces.
WINDOW_TOKENS = 1 << 22
WAITING = 1 / 8


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence. By default documents and attention cost bind no earlier than tokens."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def piece(self) -> int:
        """The longest piece that fits into an empty sequence."""
        return min(self.tokens, isqrt(self.attention))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The number of the sequence that takes each piece."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    free = np.tile(limits, (len(lengths), 1))
    numbers = np.arange(len(lengths))
    chosen, opened = np.empty(len(lengths), np.int64), 0
    # Free capacities of the sequences that can still take a piece, and the numbers of these.
    live = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[at], 1, lengths[at] ** 2])
        rest = free[:live] - need
        fits = np.flatnonzero(rest.min(axis=1) >= 0) if live else []
        if len(fits):
            best = int(fits[(rest[fits].astype(float) ** 2 @ weights).argmin()])
        else:
            best, live = live, live + 1
            free[best], numbers[best] = limits, opened
            opened += 1
        free[best] -= need
        chosen[at] = numbers[best]
        if free[best].min() == 0:
            live -= 1
            free[best], numbers[best] = free[live], numbers[live]
    return chosen


def cut(ids: np.ndarray, longest: int) -> list[tuple[int, int]]:
    """Start and end of each piece of a document; only the first may be shorter than ``longest``."""
    starts = [0, *range(len(ids) % longest or longest, len(ids), longest)]
    return list(zip(starts, [*starts[1:], len(ids)]))


def _place(pieces: list[tuple], capacity: Capacity, first: int, waiting: int = 0) -> tuple[pd.DataFrame, list[tuple]]:
    """Sequences numbered from ``first``, and the pieces of the emptiest ones: up to ``waiting`` tokens."""
    lengths = np.array([p[3] for p in pieces], np.int64)
    chosen = best_fit(lengths, capacity)
    held = np.bincount(chosen, lengths).astype(np.int64)
    emptiest = np.argsort(held, kind="stable")
    open_ = np.zeros(len(held), bool)
    open_[emptiest[np.cumsum(held[emptiest]) <= waiting]] = True
    open_ &= held < capacity.tokens
    order = np.argsort(chosen, kind="stable")
    ends = np.cumsum(lengths[order])
    offset = ends - lengths[order] - (np.cumsum(held) - held)[chosen[order]]
    placed = [
        (*pieces[at][:5], first + number, place)
        for at, number, place in zip(order.tolist(), chosen[order].tolist(), offset.tolist())
        if not open_[number]
    ]
    return _frame(placed), [pieces[at] for at in np.flatnonzero(open_[chosen]).tolist()]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    whole = {"doc_id": "Int64", "piece": "int32", "start": "int64", "length": "int64", "sequence_id": "Int64", "offset": "Int64"}
    return pd.DataFrame(rows, columns=COLUMNS).astype(whole)


def pack_documents(documents: DataFrame, tokenizer: str, steps: Steps, capacity: Capacity = Capacity()) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` of every piece of ``documents``.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers, with id 0 after each
    document; ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence. A null or empty text is a document of the end id alone. Documents
    with the same or no id are packed each for itself, and other columns are ignored.

    Each task packs its own documents window by window. Only the pieces of sequences that
    are still open at its end, a bounded number, are shuffled and packed together.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, first = text_tokenizer(tokenizer), TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            names = iter(batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None))
            for group in in_groups(batch["text"]):
                # The group comes first: zip takes an item of the first iterator before it sees that the other has ended.
                for packed, name in zip(coder.encode(group), names):
                    ids = np.append(np.frombuffer(packed, coder.dtype), END_ID).astype("<u4")
                    held += [(name, at, a, b - a, ids[a:b].tobytes()) for at, (a, b) in enumerate(cut(ids, capacity.piece))]
                    size += len(ids)
                if size >= WINDOW_TOKENS:
                    placed, held = _place(held, capacity, first, int(WINDOW_TOKENS * WAITING))
                    size, first = sum(p[3] for p in held), int(placed["sequence_id"].max()) + 1
                    yield placed
        if held:
            placed, held = _place(held, capacity, first, int(WINDOW_TOKENS * WAITING))
            yield placed
            yield _frame([(*p, None, None) for p in held])

    packed = steps.keep(documents.select("doc_id", "text").mapInPandas(pack, PLACED), "packed")
    waiting = packed.filter(F.col("sequence_id").isNull())
    windows = waiting.agg(F.ceil(F.coalesce(F.sum("length"), F.lit(0)) / WINDOW_TOKENS)).first()[0]

    def pack_rest(key: tuple, rest: pd.DataFrame) -> pd.DataFrame:
        pieces = list(rest[COLUMNS[:5]].astype({"doc_id": object}).where(rest[COLUMNS[:5]].notna(), None).itertuples(index=False, name=None))
        return _place(pieces, capacity, (1 << 62) + (key[0] << 32))[0]

    dealt = waiting.withColumn("window", F.pmod(F.xxhash64("ids", F.monotonically_increasing_id()), F.lit(max(1, windows))))
    return packed.filter(F.col("sequence_id").isNotNull()).unionByName(dealt.groupBy("window").applyInPandas(pack_rest, PLACED))
