"""Rule-based quality filter with verdicts on whole hosts, in built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import SPACES, Steps, let, spread_join, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A text may have at most one symbol for ten words, and three of ten lines as copies of earlier ones.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.4
# Hosts whose shrunk failure rate is above this lose all their documents.
MAX_HOST_RATE = 0.75


def repeated_words(found: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the array.

    Every window becomes its 64-bit hash and its position. Sorted, copies of a window are
    neighbours and ascend by position. The positions of windows with an equal neighbour are
    sorted, and each adds three words less what it overlaps with the one before.
    """

    def windows(text: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(text, 1, F.greatest(F.size(text) - 2, F.lit(0))),
            lambda word, i: F.struct(F.xxhash64(word, F.get(text, i + 1), F.get(text, i + 2)).alias("hash"), i.alias("at")),
        ))

    def covered(placed: Column) -> Column:
        repeated = F.filter(placed, lambda window, i: (
            (window["hash"] == F.get(placed, i + 1)["hash"]) | ((i > 0) & (window["hash"] == F.get(placed, i - 1)["hash"]))
        ))
        return F.sort_array(F.transform(repeated, lambda window: window["at"].cast("long")))

    def total(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.when(i == 0, F.lit(3).cast("long")).otherwise(F.least(at - F.get(starts, i - 1), F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda a, b: a + b,
        )

    return let(let(let(found, windows), covered), total)


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""

    def count(args: Column) -> Column:
        found, lines = args["words"], args["lines"]
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            args["symbols"].alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            repeated_words(found).alias("n_repeat_words"),
        )

    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")
    return let(F.struct(words(text).alias("words"), lines.alias("lines"), symbols.alias("symbols")), count)


def judge_documents(documents: DataFrame, steps: Steps, host: str = "source") -> DataFrame:
    """Counts, rule failures and the verdict ``kept`` for each row of ``documents``.

    A document fails the base rules with fewer than 50 words or with more than half of its
    words in repeated windows, and the line rules with too many symbols or copied lines.
    Failures are summed by host. The rates of all hosts give a beta prior by their mean
    and variance, and each host's own rate is shrunk towards it, so a host with a few bad
    pages is not judged on those alone. A host whose shrunk rate is above 0.75 loses all
    its documents; elsewhere only the failing documents go.

    Null and empty texts have no words and fail. Rows without a host form one group.
    Repeated rows count each time.
    """
    counted = steps.keep(
        documents.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*"),
        "measures",
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lines = (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")) | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    judged = counted.withColumn("base_failed", base).withColumn("failed", base | lines)
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad"))
    prior = hosts.agg(F.avg(F.col("bad") / F.col("n")).alias("mean"), F.var_pop(F.col("bad") / F.col("n")).alias("var"), F.avg(1 / F.col("n")).alias("noise"))
    # Of the variance between hosts, what chance explains at their sizes says nothing about them.
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("var") - spread * F.col("noise"), spread / 1000)
    weight = F.when(spread > 0, F.greatest(spread / between - 1, F.lit(2.0))).otherwise(2.0)
    rates = hosts.crossJoin(F.broadcast(prior.select("mean", weight.alias("weight")))).select(
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate")
    )
    return spread_join(judged, rates, ["host"], "doc_id").withColumn(
        "kept", ~F.col("failed") & (F.col("host_rate") <= MAX_HOST_RATE)
    )
