"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.weeklens.output.dir"
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Raw export bytes (Parquet) for each shuffle partition: a task then sorts about 200 MB.
BYTES_PER_PARTITION = 4 << 20
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
#: Stored bytes that one task reads: exports and facts take 10 to 20 bytes a row.
BYTES_PER_SPLIT = 16 << 20
MERGED_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Shuffled bytes that adaptive execution gives to one task: a task holds about six times as much when it sorts them.
BYTES_PER_MERGED = 16 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A folder of our own is set only when the session has none and runs in local
    mode, as in tests; a cluster session without the setting is an error, since a
    machine-local folder is not visible to other executors and is lost with them."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="weeklens-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with, before adaptive execution merges small ones."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(PARTITIONS_CONF, None) or 1))


def fit_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with as many partitions as an input of this size needs, and tasks read less at a time.

    With a fixed number, what one task has to sort grows with the input until it no longer
    fits into memory and is spilled. The session's number is raised, never lowered; adaptive
    execution merges partitions that turn out small. Spark's usual 128 MB of stored exports or
    facts are 6 to 12 million rows, more than a task can aggregate in its memory; the 64 MB to
    which it merges partitions are as much too large."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > BYTES_PER_SPLIT:
        spark.conf.set(SPLIT_CONF, BYTES_PER_SPLIT)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(MERGED_CONF)) > BYTES_PER_MERGED:
        spark.conf.set(MERGED_CONF, BYTES_PER_MERGED)
    needed = -(-input_bytes // BYTES_PER_PARTITION)
    if needed > shuffle_partitions(spark):
        spark.conf.set(PARTITIONS_CONF, needed)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or folder on any Hadoop file system, 0 if there is none."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.weeklens.output.dir`` if set, else a
    ``weeklens`` folder inside the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/weeklens"


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the output root for one run of a job."""
    return f"{output_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
