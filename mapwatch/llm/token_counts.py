"""Token totals by source, language and tokenizer version, maintained by signed changes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.llm.bpe import in_groups
from mapwatch.llm.tokens import text_tokenizer

KEYS = ["source", "lang", "tokenizer"]
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string"


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of each document; null texts have none.

    The tokenizer's version is its file's name without the ending.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = text_tokenizer(tokenizer)
        for texts in batches:
            yield pd.Series([len(i) // coder.dtype.itemsize for group in in_groups(texts) for i in coder.encode(group)], dtype="int64")

    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return documents.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens("text").alias("tokens"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit_changes(
    spark: SparkSession, path: str, batch: str, before: DataFrame | None = None, after: DataFrame | None = None
) -> None:
    """Add one batch of changes to the rollup at ``path``.

    ``before`` holds the counted documents as they were (deleted ones, and the old state of
    revised ones) and ``after`` as they are now (inserted ones, and the new state of revised
    ones). They count with opposite signs, so totals stay sums. A batch counts once however
    often it is committed: its sums are written under an attempt of their own, then the
    attempt is recorded, and only a batch's first record is ever read.
    """
    if not _read(spark, f"{path}/commits", _COMMITS).filter(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    signed = [df.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens")) for df, sign in ((before, -1), (after, 1)) if df is not None]
    if signed:
        changes = signed[0].union(signed[-1]) if len(signed) > 1 else signed[0]
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{path}/changes")
    spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def token_rollup(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; emptied groups are gone."""
    commits = _read(spark, f"{path}/commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    changes = _read(spark, f"{path}/changes", _CHANGES).join(commits, ["batch", "attempt"], "left_semi")
    totals = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter((F.col("documents") != 0) | (F.col("tokens") != 0))
