"""Reusable building blocks: time spines, global sequences, ranked top-k and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.session import cut_lineage


GIB = 1024.0 ** 3
MIB = 1024.0 ** 2
TIB = 1024.0 ** 4

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """Gather rows by ``columns`` for writing; Spark splits values too large for one task and joins small ones."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def as_they_are(sep: str, quoted: bool = True) -> dict[str, str]:
    """Options to write and read delimited text without changing it: outer blanks and empty values stay.

    Quoted values may hold anything but a line feed, and a null is written as ``\\N``.
    Without quotes a null and an empty value look the same.
    """
    options = {"sep": sep, "lineSep": "\n", "escape": '"', "emptyValue": ""}
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return options | ({"quoteAll": "true", "nullValue": "\\N"} if quoted else {})


def truncate(ts: Column, grain: str) -> Column:
    """Period start of ``ts`` at ``grain`` (UTC session)."""
    if grain not in _UNIT_SECONDS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(_UNIT_SECONDS)}")
    return F.date_trunc(grain, ts)


def grain_seconds(grain: str) -> int:
    if grain not in _UNIT_SECONDS:
        raise ValueError(f"unknown grain {grain!r}")
    return _UNIT_SECONDS[grain]


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def time_spine(periods: DataFrame, column: str, unit: str, name: str) -> DataFrame:
    """Every ``unit`` step from the smallest to the largest ``column`` value of ``periods``.

    Built day by day and spread over tasks, so a single stray timestamp far from the rest
    cannot make one huge array or a single-task explosion.
    """
    step = grain_seconds(unit)
    if step > 86400:
        raise ValueError("spine unit must be at most a day")
    bounds = periods.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("interval 1 day"))).alias("d"),
    ).repartition(F.col("d"))
    per_day = 86400 // step
    spine = days.select(
        "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("i"),
        F.unix_seconds(F.col("d").cast("timestamp")).alias("d0"),
    ).select(F.timestamp_seconds(F.col("d0") + F.col("i") * step).alias(name), "lo", "hi")
    return spine.filter((F.col(name) >= F.col("lo")) & (F.col(name) <= F.col("hi"))).select(name)


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add a gap-free 1-based position in ``order`` without a single-task window.

    Rows are range-partitioned by ``order``, sorted within partitions and stored once, so
    that positions and partition sizes come from the same partitions. Each row's
    position inside its partition comes from ``monotonically_increasing_id`` (partition
    id in the high bits, row index in the low 33 bits), and each partition adds the row
    counts of all earlier partitions (one small row per partition). ``order`` must be a
    total order (break ties on a unique column) for the positions to be deterministic.
    """
    ordered = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off", "_mid")
    )


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed partial top-k, then a final merge)."""
    return df.orderBy(*order).limit(n)


def ranked_top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Top ``n`` rows in ``order`` with a 1-based rank; ``n`` rows is a bounded set."""
    top = top_n(df, n, order)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in ``order`` (planned as a per-group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def running_aggregate(
    df: DataFrame,
    order: list[Column],
    value: str,
    kind: str,
    name: str,
    exclusive: bool = False,
    bucket_rows: int = 1 << 16,
    sequence: str | None = None,
) -> DataFrame:
    """:func:`running_aggregates` of one column."""
    return running_aggregates(df, order, {name: value}, kind, exclusive, bucket_rows, sequence)


def running_aggregates(
    df: DataFrame,
    order: list[Column],
    values: dict[str, str],
    kind: str,
    exclusive: bool = False,
    bucket_rows: int = 1 << 16,
    sequence: str | None = None,
) -> DataFrame:
    """Running ``max`` or ``sum`` over a global ``order``, without a single-task window.

    ``values`` maps each new column to the one it aggregates.
    Rows are numbered (:func:`with_sequence`) and cut into buckets of ``bucket_rows``.
    Each bucket runs its own ordered window; a small per-bucket summary supplies the
    aggregate of all earlier buckets. ``exclusive`` leaves the row itself out. When the
    rows already carry their 1-based position in ``order`` in column ``sequence``, it is
    used instead of numbering them again.
    """
    if kind not in ("max", "sum"):
        raise ValueError("kind must be max or sum")
    agg = F.max if kind == "max" else F.sum
    seq = with_sequence(df, order, "_seq") if sequence is None else df.withColumn("_seq", F.col(sequence))
    seq = seq.withColumn("_b", F.floor((F.col("_seq") - 1) / bucket_rows))
    frame = Window.partitionBy("_b").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    local = seq.withColumns({f"_local_{name}": agg(value).over(frame) for name, value in values.items()})
    per_bucket = seq.groupBy("_b").agg(*[agg(value).alias(f"_all_{name}") for name, value in values.items()])
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_b", *[agg(f"_all_{name}").over(earlier).alias(f"_prior_{name}") for name in values])

    def combined(name: str) -> Column:
        parts = F.col(f"_prior_{name}"), F.col(f"_local_{name}")
        return F.greatest(*parts) if kind == "max" else F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    helpers = [f"_{part}_{name}" for part in ("local", "prior") for name in values]
    return local.join(prior, "_b").withColumns({name: combined(name) for name in values}).drop("_seq", "_b", *helpers)
