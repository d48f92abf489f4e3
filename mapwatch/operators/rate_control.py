"""Whom a rate control would have blocked, replaying real requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.operators.chains import chain_sums, span_of

BURST_SECONDS = 5
AVERAGE_SECONDS = 120
REFUSED = ("refused", "refused_valid", "refused_nbytes")


def _requests_by_second(requests: DataFrame, burst: int, average: int) -> DataFrame:
    """Per client and second: all requests, and those over a limit, as counts, valid ones and bytes."""
    time = F.unix_seconds("ts")
    rows = requests.select(
        "ip", "fragment", "line_no", "errors", "nbytes", time.alias("time"),
        F.floor(time / BURST_SECONDS).alias("_short"), F.floor(time / AVERAGE_SECONDS).alias("_long"),
    )
    # Short windows lie within long ones, so one sort serves both counts.
    so_far = lambda *keys: F.row_number().over(
        Window.partitionBy("ip", *keys).orderBy("_short", "time", "fragment", "line_no")
    )
    over = (so_far("_long", "_short") > burst) | (so_far("_long") > average)
    sums = lambda condition: (
        F.count_if(condition), F.count_if(condition & ~F.col("errors")), F.sum(F.when(condition, F.col("nbytes")).otherwise(0))
    )
    return rows.withColumn("_over", over).groupBy("ip", "_long", "time").agg(
        *[c.alias(f"all_{n}") for c, n in zip(sums(F.lit(True)), REFUSED)],
        *[c.alias(f"over_{n}") for c, n in zip(sums(F.col("_over")), REFUSED)],
    )


def rate_control_trial(requests: DataFrame, burst: int = 5, average: int = 30, block_seconds: int = 600) -> DataFrame:
    """``ip, hits, blocks, refused, refused_valid, refused_nbytes, first_block`` of each client that would be blocked.

    A request is over the limit if it is more than the ``burst``-th of its client in a clock-aligned
    5 seconds or more than the ``average``-th in 120 seconds. It is refused and starts a block, in
    which all requests less than ``block_seconds`` (1 or more) later are refused too; these
    count towards the limits but never prolong the block.

    Requests are summed by client and second, and what a block beginning at a second would refuse
    is a sum over the seconds after it. Each block decides the next, so the blocks form a chain.
    A client with a large share of all requests is spread over tasks by time.
    """
    if block_seconds < 1:
        raise ValueError("block_seconds must be at least 1")
    seconds, span = _requests_by_second(requests, burst, average), span_of(block_seconds)
    # Seconds early in a span also go to the span before, where a block may reach them.
    own = F.floor(F.col("time") / span)
    reached = F.when(F.col("time") % span < block_seconds, F.array(own, own - 1)).otherwise(F.array(own))
    following = Window.partitionBy("ip", "_span").orderBy("time").rangeBetween(0, block_seconds - 1)
    blocks = seconds.withColumn("_span", F.explode(reached)).select(
        "ip", "time", "_span", F.lit(1).cast("bigint").alias("blocks"), (F.col("over_refused") > 0).alias("_starts"),
        *[(F.sum(f"all_{n}").over(following) - F.col(f"all_{n}") + F.col(f"over_{n}")).alias(n) for n in REFUSED],
    ).filter(F.col("_starts") & (F.col("_span") == own))
    chains = chain_sums(blocks.select("ip", "time", "blocks", *REFUSED), "ip", block_seconds, ["blocks", *REFUSED])
    hits = seconds.groupBy("ip").agg(F.sum("all_refused").alias("hits"))
    return hits.join(chains, "ip").select(
        "ip", "hits", "blocks", *REFUSED, F.timestamp_seconds("time").alias("first_block")
    )
