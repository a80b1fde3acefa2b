"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tickwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC so that every epoch-millisecond
    conversion is exact; AQE re-plans shuffles and splits skewed partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only when neither is set, as in local tests, a fresh folder is
    created and registered as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Queries run or started inside see this session setting; afterwards it is as before."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def rocksdb_state(spark: SparkSession):
    """Streaming queries started inside keep their state in RocksDB: on disk, not on the executors' heap."""
    return setting(spark, "spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def materialize(df, name: str):
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage where one intermediate result feeds several passes
    (a scalar and a main plan, or the iterations of a model fit), on storage
    that survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
