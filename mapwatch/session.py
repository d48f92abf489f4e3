"""Session settings, table loading and storage locations shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_SHARE = 16 << 20


def use_utc(spark: SparkSession) -> None:
    """All log times are UTC; pin the session zone so truncation and epochs agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with a partition for every 16 MB stored at ``path`` (or a glob), unless they have more already.

    A fixed number of partitions gives each task a share, and a need for memory, that grows
    with the table. Adaptive execution joins partitions that turn out small, to 16 MB at most
    unless the session has set a size of its own.
    """
    joined = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(joined, None) is None:
        spark.conf.set(joined, f"{TASK_SHARE}b")
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = files.getFileSystem(spark._jsc.hadoopConfiguration())
    stored = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(files) or [])
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if stored > partitions * TASK_SHARE:
        spark.conf.set(setting, str(-(-stored // TASK_SHARE)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one Parquet table ``<root>/<name>.parquet``."""
    use_utc(spark)
    path = os.path.join(root, f"{name}.parquet")
    size_shuffles(spark, path)
    return spark.read.parquet(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan in which fewer tasks than the cluster has cores would find rows over all cores.

    A Parquet row group or gzip file is read by one task, so its parsing would run in one
    task too; the other splits of its file are empty. Inputs with rows in as many splits as there
    are cores are returned as they are: a raw-data shuffle is only paid where cores would idle.
    The rows are spread in shares of 16 MB of what is stored, as far as shuffles are sized for it.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores and df.select(F.spark_partition_id()).distinct().count() >= cores:
        return df
    shares = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return df.repartition(max(cores, int(shares or 0)))


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session without one gets a private temporary folder; a cluster must name a
    shared folder, since a machine-local one would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        return root
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    root = tempfile.mkdtemp(prefix="mapwatch-")
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return os.path.join(storage_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    spark = df.sparkSession
    root = storage_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return df.checkpoint(eager=True)
