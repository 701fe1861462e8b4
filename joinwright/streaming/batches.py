"""Exactly-once micro-batch output: one committed stage per batch id.

A stream whose readers only want the current state of each key would have to read
every batch ever written.  Given a ``keep`` function, the writer therefore stores a
snapshot of what is still current after every ``SNAPSHOT_EVERY`` batches, and readers
start from the last one.  Nothing is overwritten: a snapshot is a stage of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.plans.stages import committed_attempt, staged
from joinwright.session import list_subfolders

SNAPSHOT_EVERY = 20


def batch_writer(
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    schema: str = "",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` once per batch id.

    With a transform, the micro-batch is first written as its own stage and
    the transform reads that table, so the stream's stateful operators run
    once per batch however often the transform refers to its input.  ``keep``
    reduces all rows so far, in ``schema`` and with their ``batch_id``, to those that
    readers still need.
    """
    root = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = f"{root}/batch={batch_id:010d}"
        if transform is None:
            staged(spark, base, lambda: batch)
        else:
            arrived = staged(spark, f"{root}/_input/batch={batch_id:010d}", lambda: batch)
            staged(spark, base, lambda: transform(arrived))
        if keep and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            staged(spark, f"{root}/snapshot={batch_id:010d}", lambda: keep(read_batches(spark, root, schema)))

    return write


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The last snapshot and all batches committed since, with their ``batch_id``."""
    root, full = output_dir.rstrip("/"), f"{schema}, batch_id bigint"
    names = sorted(list_subfolders(spark, root), reverse=True)
    snapshots = ((int(n.split("=")[1]), committed_attempt(spark, f"{root}/{n}")) for n in names if n.startswith("snapshot="))
    last, stored = next(((i, path) for i, path in snapshots if path), (-1, None))
    since = [n for n in names if n.startswith("batch=") and int(n.split("=")[1]) > last]
    paths = [path for path in (committed_attempt(spark, f"{root}/{n}") for n in since) if path]
    kept = spark.read.schema(full).parquet(stored) if stored else spark.createDataFrame([], full)
    if not paths:
        return kept
    # One scan over the committed batches; the batch id comes from the path.
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint")
    rows = spark.read.schema(schema).parquet(*paths).withColumn("batch_id", batch)
    return kept.unionByName(rows) if stored else rows
