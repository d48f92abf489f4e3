"""Building blocks of the text operators: words, joins with hot keys, running totals, stored steps."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwatch.session import new_run_dir

# Space and the control characters from tab to carriage return separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


class Steps:
    """Intermediate tables of one run, as Parquet below the shared storage folder.

    A stored step cuts the lineage: a lost executor costs a reread, never a recomputation
    with other partitions, so row ids and partition numbers taken before it stay valid.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_run_dir(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a step that :meth:`keep` wrote in this run and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], spread: str, salts: int = 32) -> DataFrame:
    """Left join on null-safe ``keys`` where one key may hold a large share of ``left``.

    ``right`` has one small row for each of few keys. It is repeated once per salt, and ``left`` rows of
    one key are dealt over the salts by the hash of column ``spread``, so no task gets all
    rows of a key. Spark still broadcasts ``right`` where its size statistics allow it.
    """
    left = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    right = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_right_salt"),
    )
    on = F.col("_salt") == F.col("_right_salt")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(right, on, "left").drop("_salt", "_right_salt", *[f"_right_{k}" for k in keys])


def lookup_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` with a ``right`` that has one row per key and grows with the corpus.

    The null-safe comparison hashes the key anew, so both sides come straight from a shuffle
    made for this join. Adaptive execution can then deal the rows of a hot key over several
    tasks, and no row of ``right`` has to be repeated in advance.
    """
    right = right.withColumnRenamed(key, "_right")
    return left.join(right, F.col(key).eqNullSafe(F.col("_right")), "left").drop("_right")


def running_total(df: DataFrame, order: list[Column], value: str, name: str, steps: Steps) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    The rows are range-sorted and stored once. Each range sums its own rows; one small row
    per range carries the sum of the ranges before it. Rows equal in ``order`` follow each
    other in any order.
    """
    stored = steps.keep(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        f"sorted-{name}",
    )
    ranges = stored.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = ranges.select(
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_sum").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        stored.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(offsets), F.col("_range") == F.col("_of"))
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop("_range", "_row", "_of", "_offset", "_within")
    )
