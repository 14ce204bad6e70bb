"""Where jobs keep intermediate tables, and how they cut lineage.

Jobs that must survive the loss of executors, or that would otherwise build very deep plans,
materialise intermediate results with a reliable checkpoint. Checkpoints and the work tables of
the streaming and incremental jobs live under the cluster's shared ``spark.checkpoint.dir``. On a
local session without that setting a fresh private folder is created; on a cluster the setting is
required, because a machine-local folder would not survive the loss of the machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_PREFIX = "staywalk-checkpoints-"

# Tables written inside each open block of temporary_tables: path, and name in the catalog if any.
_blocks: list[list[tuple[str, str | None]]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage before running"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_LOCAL_PREFIX))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's persistent work tables, below the checkpoint folder."""
    # Spark keeps each context's checkpoints in a fresh sub-folder of the configured folder; work
    # tables go next to them so that they outlive the context.
    base = os.path.dirname(checkpoint_root(spark).rstrip("/"))
    return "/".join([base.rstrip("/"), "staywalk-work", *parts])


def input_tag(spark: SparkSession, folder: str) -> str:
    """A short tag for the tables of a folder as they are now.

    Work folders named by it are used again while the tables stay, and never after one was replaced:
    the tag depends on each table's size, number of files and time of change.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [str(storage.makeQualified(path))]
    for table in storage.listStatus(path):
        held = storage.getContentSummary(table.getPath())
        found.append(f"{table.getPath().getName()} {table.getModificationTime()} {held.getLength()} {held.getFileCount()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


# State of streams on the executors' disks, with a log of changes for each step. In memory, all of it would be copied
# at each step and have to fit.
_STATE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def session_for(spark: SparkSession, path: str, partition_bytes: int = 256 << 20) -> SparkSession:
    """A session with as many shuffle partitions as the size of the input at ``path`` asks for.

    For jobs that run many small steps, or keep state, whose partitions can't be merged while they run: each
    partition costs time at every step. State is kept on disk.
    """
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = name.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(name).getLength()
    own = spark.newSession()
    for setting, value in (("spark.sql.session.timeZone", None), ("spark.sql.shuffle.partitions", 1 + size // partition_bytes)):
        own.conf.set(setting, value or spark.conf.get(setting))
    for setting, value in STATE_ON_DISK.items():
        own.conf.set(setting, value)
    return own


def is_file(spark: SparkSession, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(path) and storage.getFileStatus(path).isFile()


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what ``folder`` holds, sorted; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in storage.listStatus(path)) if storage.exists(path) else []


def _noted(path: str, name: str | None = None) -> None:
    if _blocks:
        _blocks[-1].append((path, name))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the intermediate tables written inside the block when it ends.

    Frames that read them are of no use afterwards, so a job first writes its results elsewhere.
    """
    made: list[tuple[str, str | None]] = []
    _blocks.append(made)
    try:
        yield
    finally:
        _blocks.pop()
        for path, name in made:
            if name:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_steps(start: DataFrame, steps: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Applies the named steps one after the other, and stores the result of each as the input of the next.

    What a step stored on its way is deleted when its result is written, and the result when the next step
    has read it. Only the last one stays.
    """
    spark, before = start.sparkSession, None
    for name, step in steps.items():
        path = work_dir(spark, "tables", f"{name}-{uuid.uuid4().hex}")
        with temporary_tables(spark):
            step(start).write.parquet(path)
        if before:
            _delete(spark, before)
        start, before = spark.read.parquet(path), path
    return start


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Computes ``df`` once into a Parquet table under the checkpoint folder; returns a frame on it.

    This cuts the lineage (a lost executor re-reads the table instead of recomputing it), costs
    one write job, and, unlike a checkpointed RDD, is recognised as the same plan wherever it is
    used, so a table joined many times in one query is broadcast or shuffled once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _noted(path)
    return spark.read.parquet(path)


def materialize_bucketed(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Like :func:`materialize`, but stored in hash buckets of ``keys``.

    A join on the keys then shuffles only its other side. The table gets a name of its own in the
    session's catalog.
    """
    spark = df.sparkSession
    name = f"staywalk_{uuid.uuid4().hex}"
    path = work_dir(spark, "tables", name)
    spread = df.repartition(buckets, *keys)
    spread.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    _noted(path, name)
    return spark.table(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
