"""Streaming similarity join: right-list titles arriving against a static left list.

Right lines stream in as ``(file_name, line_no, line)`` rows.  They are
cleaned like any entry and deduplicated with streaming ``dropDuplicates``
(state: one row per right entry seen), so an entry arriving on several
lines is matched once.  The signatures of the left list are stored once; each
micro-batch of new right entries is matched against them exactly and written once
per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.text import strip_controls
from joinwright.operators.similarity import StaticIndex
from joinwright.plans.stages import staged
from joinwright.streaming.batches import batch_writer, read_batches

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
PAIR_SCHEMA = "x STRING, y STRING, common BIGINT, union_size BIGINT, distance DOUBLE"


def build_left_index(spark: SparkSession, left: DataFrame, index_dir: str, q: int = 2,
                     max_distance=0.15) -> StaticIndex:
    """Stage the left list's index once; later runs reuse the committed tables."""
    lazy = StaticIndex.build(left, q, max_distance)
    parts = {}
    for name in ("entries", "signatures"):
        parts[name] = staged(spark, f"{index_dir.rstrip('/')}/{name}", lambda name=name: getattr(lazy, name))
    return StaticIndex(parts["entries"], parts["signatures"], q, max_distance)


def run_entry_stream(spark: SparkSession, left: DataFrame, source_dir: str, checkpoint_dir: str, output_dir: str,
                     q: int = 2, max_distance=0.15, files_per_trigger: int = 1) -> None:
    """Match every newly arrived right entry against ``left`` (column ``entry``).

    The left list's index is staged beside the checkpoint, so a restarted
    stream and every micro-batch reuse it; a batch costs work proportional
    to its new entries and their candidates.
    """
    index = build_left_index(spark, left, checkpoint_dir.rstrip("/") + "_left_index", q, max_distance)
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    fresh = (
        lines.select(strip_controls(F.col("line")).alias("entry"))
        .where(F.length("entry") >= q)
        .dropDuplicates(["entry"])
    )
    query = (
        fresh.writeStream.outputMode("append")
        .foreachBatch(batch_writer(output_dir, index.match))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_entry_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """All pairs reported so far."""
    return read_batches(spark, output_dir, PAIR_SCHEMA).drop("batch_id")
