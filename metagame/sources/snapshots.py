"""Tables written as immutable snapshots, so no job ever deletes or overwrites files.

A refresh writes a new ``snapshot=<id>`` folder under the table's folder and the table's current
content is its newest committed snapshot; older snapshots stay until an operator removes them.
Snapshot ids start with the write time in nanoseconds, so they sort by age.

Per-batch outputs of the streams use the same idea: a batch writes ``batch=N/attempt=<id>`` and
then a one-row commit marker; readers keep, per batch, only the newest committed attempt. A
replayed batch therefore replaces its earlier output for every reader without deleting it, and an
attempt that failed before its marker is ignored.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_id() -> str:
    """A fresh id that sorts after every id made before it."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def write_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return the snapshot's folder."""
    path = _join(root, name, f"snapshot={new_id()}")
    writer = df.write.mode("errorifexists").option("compression", "zstd")  # halves columns of hashed handles
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest completely written snapshot of table ``name``, or None when it has none yet."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(_join(root, name, "snapshot=*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        return None
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files at some paths: it changes when a file comes, goes, grows or is written anew."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(conf).listFiles(place, True)
        while found.hasNext():
            file = found.next()
            seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one attempt of batch ``batch_id`` of a per-batch table, then its commit marker."""
    spark = df.sparkSession
    attempt = new_id()
    df.write.mode("errorifexists").parquet(_join(root, table, f"batch={batch_id}", f"attempt={attempt}"))
    marker = spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
    marker.coalesce(1).write.mode("errorifexists").parquet(
        _join(root, "_commits", table, f"batch={batch_id}", f"attempt={attempt}"))


def read_batches(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest committed attempt of every batch (of batches before ``before``)."""
    try:
        commits = (spark.read.parquet(_join(root, "_commits", table))
                   .select(F.col("batch").cast("long").alias("batch"), F.col("attempt").cast("string").alias("attempt")))
        data = spark.read.option("basePath", _join(root, table)).parquet(_join(root, table, "batch=*"))
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    chosen = commits.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    data = data.withColumn("batch", F.col("batch").cast("long")).withColumn(
        "attempt", F.col("attempt").cast("string"))
    # One row per batch: the chosen attempts are few and small.
    return data.join(F.broadcast(chosen), ["batch", "attempt"], "left_semi").drop("attempt")
