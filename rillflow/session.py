"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage (``checkpoint``) or keep streaming state need a folder
every executor can reach. On a cluster that folder is named by
``spark.checkpoint.dir``; the helpers read it from the session and only fall
back to a private temporary folder when it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "rillflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Times are interpreted in UTC, AQE re-plans shuffles at run time (and
    splits skewed join partitions), streaming state lives in RocksDB (so large
    per-key state spills to local disk instead of the JVM heap) and the web UI
    stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stopGracefullyOnShutdown", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job output.

    Uses ``spark.checkpoint.dir`` (or a checkpoint dir already set on the
    context). When neither is set, a local-mode session gets a private
    temporary folder; any other session must name a shared folder, since a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="rillflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_once(df, label: str):
    """``df``, computed once into a table under the shared root and read from there."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """While it lasts, Spark lists many paths with one task per core, not one per path.

    A stream of small files lists those of every micro-batch, which otherwise takes as long as reading them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """Path form that the file stream source accepts for a file or a folder.

    The file stream source rejects a plain path to a single file, but accepts a
    glob; wrapping the last character in a class matches the same file (or the
    same folder) and nothing else.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
