"""Packed sequences: every token once and in order, capacities kept, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from mapwatch.llm import packing
from mapwatch.llm.common import Steps

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENTS = "doc_id long, text string, ids string, length int"


def check(rows: list[tuple], packed: list, capacity: packing.Capacity) -> int:
    library, pieces, sequences = Tokenizer.from_file(TOKENIZER), {}, {}
    for row in packed:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert set(pieces) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.piece for r in own] == list(range(len(own))) and [r.start for r in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
        assert all(r.length == capacity.piece for r in own[1:]) and len(own) == -(-len(ids) // capacity.piece)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(p.length for p in held[:n]) for n in range(len(held))]
        assert len(held) <= capacity.documents and sum(r.length for r in held) <= capacity.tokens
        assert sum(r.length**2 for r in held) <= capacity.attention
    return len(sequences)


def test_documents_fill_sequences(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(n, " ".join(draw.choices(["river", "maps", "tide,", "é", "storm"], k=int(draw.lognormvariate(3.5, 1)))), "x", 1) for n in range(900)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "long " * 2000, None, None), (1003, "x" * 127, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    for window, capacity in [
        (1 << 22, packing.Capacity(tokens=128)), (1500, packing.Capacity(tokens=128)), (4000, packing.Capacity(128, documents=3, attention=6000)),
    ]:
        monkeypatch.setattr(packing, "WINDOW_TOKENS", window)
        packed = packing.pack_documents(documents, TOKENIZER, Steps(spark, "test"), capacity).collect()
        sequences = check(rows, packed, capacity)
        if capacity.documents > 3:
            assert sequences <= 1.05 * sum(r.length for r in packed) / 128 + 2


def test_repeated_ids_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    packed = packing.pack_documents(documents, TOKENIZER, Steps(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.length, r.start) for r in packed) == [(0, 2, 0), (1, 3, 0), (1, 3, 0)] and len({r.sequence_id for r in packed}) == 1
    assert packing.pack_documents(documents.limit(0), TOKENIZER, Steps(spark, "test")).count() == 0


def test_batches_of_much_text_keep_their_ids(spark):
    rows = [(n, f"{n} tide " * 60_000, "x", 1) for n in range(6)] + [(n, f"note {n}", "x", 1) for n in range(6, 10)]
    documents = spark.createDataFrame(rows, DOCUMENTS).coalesce(1)
    packed = packing.pack_documents(documents, TOKENIZER, Steps(spark, "test")).collect()
    check(rows, packed, packing.Capacity())
