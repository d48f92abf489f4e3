"""The corpus pipeline as a whole, and its stages on tables without rows."""

from __future__ import annotations

import corpus_pipeline
from mapwatch.session import read_table


def test_pipeline_encodes_what_it_keeps(spark, sf0001):
    encoded = corpus_pipeline.run(spark, sf0001).collect()
    documents = {r.doc_id: r for r in read_table(spark, sf0001, "documents").collect()}
    kept = {r.doc_id for r in encoded}
    assert len(documents) * 0.5 < len(kept) < len(documents) and kept <= set(documents)
    texts = [documents[n].text for n in kept]
    assert len(texts) == len(set(texts))
    assert all(r.ids and r.decoded for r in encoded if (documents[r.doc_id].text or "").strip())


def test_stages_take_no_documents(spark, sf0001):
    documents = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents, sf0001)
        assert found.count() == 0
        assert name == corpus_pipeline.STAGES[-1][0] or set(documents.columns) <= set(found.columns)
