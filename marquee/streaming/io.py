"""Streaming sources and idempotent micro-batch sinks.

Sinks write each micro-batch to its own folder ``batch=<id>``, replacing that
folder when a batch is replayed after a failure, so a restart from the
checkpoint never duplicates rows. Readers then see the union of batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.storage import exists, is_dir, list_dirs


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing at ``path``.

    ``path`` is a folder, or a single Parquet file (then its folder is watched
    for that file name).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root/batch=<id>/attempt=<uuid>``.

    A batch replayed after a restart is skipped when an earlier attempt of it
    completed; otherwise the new attempt goes to a folder of its own, so no
    earlier file is ever replaced. Readers keep one attempt per batch.
    """
    spark = df.sparkSession
    batch_dir = os.path.join(root, f"batch={batch_id:012d}")
    for name in list_dirs(spark, batch_dir):
        if exists(spark, os.path.join(batch_dir, name, "_SUCCESS")):
            return
    df.write.parquet(os.path.join(batch_dir, f"attempt={uuid.uuid4().hex[:12]}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``root`` with their ``batch`` id.

    When two attempts of a batch both completed, only the first (by name) counts.
    """
    full = T.StructType(
        list(schema.fields) + [T.StructField("batch", T.LongType(), True), T.StructField("attempt", T.StringType(), True)]
    )
    if not list_dirs(spark, root):
        return spark.createDataFrame([], full).drop("attempt")
    rows = spark.read.schema(full).option("basePath", root).parquet(root)
    first = rows.select("batch", "attempt").distinct().groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch", "attempt"], "left_semi").drop("attempt")


def run_available(query_builder, checkpoint: str, name: str):
    """Start a stream that processes everything available now, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
