"""Prepare a corpus for training: filter, deduplicate, mask, mix and encode its documents.

``run(spark, folder)`` reads ``documents`` and ``labels`` from ``folder`` and applies the stages in order.
Each stage takes all documents that the one before it kept and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwatch.llm.bpe import encode_documents
from mapwatch.llm.common import Steps
from mapwatch.llm.mixing import mixed_documents
from mapwatch.llm.queries import tokenizer_file
from mapwatch.llm.secrets import mask_secrets
from mapwatch.llm.simhash import drop_near_duplicates
from mapwatch.llm.toxicity import drop_toxic
from mapwatch.session import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs, Steps(spark, "pipeline-simhash"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in the text; every document stays."""
    return mask_secrets(docs, Steps(spark, "pipeline-secrets"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source is cut or repeated to its share of the mix."""
    return mixed_documents(docs, Steps(spark, "pipeline-mix"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result of the last one."""
    docs, steps = read_table(spark, sf_dir, "documents"), Steps(spark, "pipeline")
    for name, stage in STAGES:
        docs = steps.keep(stage(spark, docs, sf_dir), name)
    return docs
