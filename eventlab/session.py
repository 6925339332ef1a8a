"""Session settings and shared work folders.

Jobs that write (appends to the event log, rejects, receipts, marts,
exported documents) need a folder every executor can reach.  They take it
from ``spark.checkpoint.dir``, which a cluster points at shared storage.
Only a local-mode session without that setting gets a fresh private
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every eventlab job relies on: UTC wall clock for parsing naive
#: times, and adaptive execution for skewed joins and partition coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # JSON objects with a repeated key keep the last value, as JSON readers
    # commonly do, instead of making the whole body undecodable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators rely on and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "eventlab", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  When
    neither is set and the session is local, a fresh private folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="eventlab-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job, below the checkpoint
    folder.  Spark's writers make it where the path's file system is."""
    return f"{checkpoint_root(spark)}/eventlab-{name}-{uuid.uuid4().hex[:12]}"


#: Input bytes per task when a heavy per-row job spreads a small input.
SPREAD_BYTES_PER_TASK = 128 * 1024
#: Input bytes that one task of such a job takes at most, however large the input.
MOST_BYTES_PER_TASK = 8 * 1024 * 1024
#: Spark gives inputs of unknown size about the largest long.
UNKNOWN_SIZE = 2 ** 62


def spread(df: DataFrame, bytes_per_task: int = SPREAD_BYTES_PER_TASK) -> DataFrame:
    """``df`` spread over enough tasks for heavy per-row work.

    Few large files (or one file of one row group) are read by few tasks;
    when the work per row is heavy, as for parsing request bodies, a
    round-robin repartition lets more cores take part.  The number of tasks
    follows the input's file size: one per ``bytes_per_task`` up to the
    default parallelism, so a small micro-batch is not cut into thousands of
    empty tasks, and more once tasks would exceed ``MOST_BYTES_PER_TASK``, so
    that no core is left with a long last task and a task's results stay
    small.  Inputs that already have that many partitions, as on a cluster
    reading many files, are returned unchanged and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = max(1, min(cores, -(-size // bytes_per_task)))
    if size < UNKNOWN_SIZE:
        target = max(target, -(-size // MOST_BYTES_PER_TASK))
    return df.repartition(target) if partitions < target else df
