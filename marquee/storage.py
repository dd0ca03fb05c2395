"""Where jobs put the tables they write.

Every job output, stored model, index and streaming checkpoint lives under
the shared folder the cluster names in ``spark.checkpoint.dir``. That folder
must be visible to every executor (HDFS, S3, a shared mount), so lineage can
be cut by writing there and reading back, and a lost executor never takes a
result with it.

Only a local-mode session (tests, a laptop) may run without the setting; it
then gets a fresh folder of its own, set once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint folder. When neither is set and the session runs in local
    mode, a fresh folder is made and registered as the context's checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of its host.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "jobs write their tables and checkpoints there"
        )
    # a core setting cannot change on a running session; register the folder
    # as the context's checkpoint folder instead, where later calls find it
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Used where a result is reused or handed on: the read-back plan has no
    lineage, so later stages and retries start from the written files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (any Hadoop file system); [] when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system its URI names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def cut(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and return it read back.

    Cuts lineage like ``checkpoint()`` but in a single pass (an eager
    checkpoint evaluates its plan once to count and again to save).
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A small table stored as one file with one row group is read by a single
    task; before CPU-heavy per-row work (tokenizing long texts) it is
    repartitioned. Inputs already split into enough partitions pass unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
