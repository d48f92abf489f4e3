"""The text operators applied to whole tables: one function of ``(spark, root)`` for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwatch.llm.bpe import encode_documents
from mapwatch.llm.clusters import cluster_vectors
from mapwatch.llm.common import Steps
from mapwatch.llm.mixing import mix_sources
from mapwatch.llm.packing import pack_documents
from mapwatch.llm.quality import judge_documents
from mapwatch.llm.repeats import remove_repeats
from mapwatch.llm.search import top_products
from mapwatch.llm.secrets import KINDS, count_kind, listed, scan_secrets
from mapwatch.llm.simhash import near_duplicate_groups
from mapwatch.llm.token_counts import commit_changes, count_tokens, token_rollup
from mapwatch.llm.token_files import read_token_files, write_token_files
from mapwatch.llm.toxicity import fit_toxicity, held_out, toxicity_score
from mapwatch.session import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document, by source weights 5, 2, 1."""
    mixed = mix_sources(read_table(spark, root, "documents"), Steps(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(documents, Steps(spark, "simhash"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document: counts by kind, all spans, and how far they are spread."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    found = scan_secrets(documents, Steps(spark, "secrets"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        "n_live", "n_examples", "n_repositories",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it is kept, given its source's record."""
    judged = judge_documents(read_table(spark, root, "documents"), Steps(spark, "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary token files and return each one's place and checksum, read from them.

    ``tokenizer`` is a byte-level tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    steps = Steps(spark, "tokens")
    path = f"{steps.path}/files"
    write_token_files(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), path, steps)
    return read_token_files(spark, path)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document; 0.3 or more counts as toxic."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_totals(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept as a rollup of signed changes.

    The documents are committed in four parts, as deliveries would be: one arrives twice,
    one without languages until a revision adds them, and one is withdrawn and restored.
    The totals are those of all documents, each counted once.
    """
    steps = Steps(spark, "token-totals")
    counted = count_tokens(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    counted = steps.keep(counted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(4))), "counted")
    plain, twice, revised, restored = (counted.filter(F.col("part") == n) for n in range(4))
    unfiled = revised.withColumn("lang", F.lit(None).cast("string"))
    path = f"{steps.path}/rollup"
    for batch, before, after in [
        ("plain", None, plain), ("twice", None, twice), ("twice", None, twice), ("unfiled", None, unfiled), ("filed", unfiled, revised),
        ("delivered", None, restored), ("withdrawn", restored, None), ("restored", None, restored),
    ]:
        commit_changes(spark, path, batch, before, after)
    return token_rollup(spark, path)


def word_pair_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode each document with a word-level BPE file and decode it again; digests of both."""
    coded = encode_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, Steps(spark, "search"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats in strings of 200 bytes, and a digest of what stays."""
    found = remove_repeats(read_table(spark, root, "documents"), Steps(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), Steps(spark, "packing"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding among eight, its squared distance, and how tight the clusters are."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster_vectors(vectors, drawn, Steps(spark, "clusters"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    # One row for each of the eight clusters.
    return assigned.join(F.broadcast(centroids.withColumn("centroid_sha256", digest)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
