"""Session settings and shared-folder lookups.

The caller owns the SparkSession.  ``tune`` applies the settings the jobs rely on
(adaptive execution, skew-join splitting) without overriding what the cluster
already chose, and ``checkpoint_dir`` reads the shared folder that iterative jobs
use to cut lineage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume; applied only when the session has not set them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_CONF`` entries that the session leaves unset."""
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs write there so that a lost executor never forces a
    recomputation of the whole lineage.  The folder must be on storage every
    executor can reach.  Only a session that runs in one process may leave it
    unset; it then gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="checkpoints-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder under the checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/racemart-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Iterative jobs call this once per round: the write runs the plan once, and
    the returned DataFrame starts a fresh lineage at the stored files, so a
    lost executor re-reads files instead of recomputing earlier rounds.
    """
    path = new_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored[id(stored)] = (stored, path)
    return stored


def discard(df: DataFrame) -> None:
    """Delete the files behind a DataFrame that ``materialize`` returned and nothing reads any more."""
    _, path = _stored.pop(id(df), (None, None))
    if path:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


# What ``materialize`` has written in this process: id -> (the DataFrame, its folder).
_stored: dict[int, tuple[DataFrame, str]] = {}
