"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session zone for date arithmetic,
# adaptive execution for skewed keys and small shuffles.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedup keys, open windows) lives in RocksDB off the JVM heap and is
    # checkpointed as changelogs, so large state neither fills the heap nor rewrites itself.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aerocast") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting points at storage every executor can reach. Only when it
    is unset (a local run or a test) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="aerocast-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/aerocast/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def spread_by(df, *keys: str, per_core: int = 2):
    """Hash-partition `df` by `keys` into a fixed number of partitions for CPU-heavy grouped
    Python work (model fits, grid tiles).

    Their input is small in bytes, so adaptive execution would merge it into a few tasks;
    an explicit partition count is kept as is, and a grouping on the same keys reuses
    this partitioning without another shuffle.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism) * per_core
    return df.repartition(n, *keys)


def spread_with_input(df, *keys: str, per_split: int = 8):
    """Hash-partition `df`, rows read from files, by `keys` into a number of partitions that grows with
    the files.

    For aggregations that hold nearly every row, such as the removal of copies. Adaptive execution would
    merge their partitions until there is one for each core, and a task's memory would grow with the table.
    """
    return df.repartition(df.rdd.getNumPartitions() * per_split or 1, *keys)
