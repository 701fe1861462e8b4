"""Streaming jobs over the score revision feed.

The latest revision per id is a streaming aggregate (``max`` of a struct
ordered by event time, then revision id) in update mode: Spark keeps one
row of state per id, so a revision arriving late, even days behind, still
replaces an older one, and a redelivered copy changes nothing.  No
watermark drops late rows; the state holds one small row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.predicates import score_condition, student_condition
from joinwright.operators.updates import SCORES, latest_struct
from joinwright.sources.bucketed import rows_of_keys
from joinwright.streaming.batches import batch_writer, read_batches

UPDATE_SCHEMA = (
    "update_id BIGINT, id BIGINT, s1 INT, s2 INT, s3 INT, "
    "updated_at TIMESTAMP, received_at TIMESTAMP, source STRING"
)
LATEST_SCHEMA = "id BIGINT, update_id BIGINT, s1 INT, s2 INT, s3 INT, updated_at TIMESTAMP"
ANSWER_SCHEMA = "id BIGINT, name STRING, year INT, s1 INT, s2 INT, s3 INT, update_id BIGINT, qualifies BOOLEAN"


def read_update_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The revision feed as a stream of parquet files, oldest files first."""
    return (
        spark.readStream.schema(UPDATE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def latest_stream(updates: DataFrame) -> DataFrame:
    """Latest revision per id, of a stream or a table: ``id, update_id, s1, s2, s3, updated_at``."""
    best = updates.groupBy("id").agg(F.max(latest_struct()).alias("_b"))
    return best.select(
        "id",
        F.col("_b.update_id").alias("update_id"),
        *(F.col(f"_b.{s}").alias(s) for s in SCORES),
        F.col("_b.updated_at").alias("updated_at"),
    )


def _run(stream: DataFrame, checkpoint_dir: str, writer) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_latest_updates(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                       files_per_trigger: int = 1) -> None:
    """Process every revision file now available, then stop.

    Run it again after new files land (or after a stop): the checkpoint
    resumes from the last committed batch.
    """
    stream = latest_stream(read_update_stream(spark, source_dir, files_per_trigger))
    keep = lambda rows: latest_stream(rows).withColumn("batch_id", F.lit(None).cast("bigint"))
    _run(stream, checkpoint_dir, batch_writer(output_dir, keep=keep, schema=LATEST_SCHEMA))


def read_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest revision of every id seen so far."""
    return latest_stream(read_batches(spark, output_dir, LATEST_SCHEMA))


def run_filtered_join(spark: SparkSession, student: DataFrame, source_dir: str, checkpoint_dir: str,
                      output_dir: str, files_per_trigger: int = 1) -> None:
    """Keep the roster question answered as revisions stream in.

    Each micro-batch carries the new latest revision of the ids it touched;
    their student rows are re-judged (year of 1990 or later, all latest
    scores above 80) and written with a ``qualifies`` flag.  An id's answer
    is always the one of the last batch that touched it, so a newer failing
    revision withdraws an older passing one.  A small batch reads only the parts of
    ``student`` that can hold its ids: store it with
    :func:`joinwright.sources.bucketed.bucketed` if it is large.
    """
    stream = latest_stream(read_update_stream(spark, source_dir, files_per_trigger))
    people = student.select("id", "name", "year")

    def answer(batch: DataFrame) -> DataFrame:
        joined = rows_of_keys(people, batch, "id").join(batch, "id", "inner")
        ok = F.coalesce(student_condition() & score_condition(), F.lit(False))
        return joined.select("id", "name", "year", *SCORES, "update_id", ok.alias("qualifies"))

    _run(stream, checkpoint_dir, batch_writer(output_dir, answer, _current_answers, ANSWER_SCHEMA))


def _current_answers(rows: DataFrame) -> DataFrame:
    """Passing rows of the last batch that touched their id."""
    newest = rows.groupBy("id").agg(F.max("batch_id").alias("_newest"))
    current = rows.join(newest, "id").where(F.col("batch_id") == F.col("_newest"))
    return current.where(F.col("qualifies")).drop("_newest")


def read_filtered_join(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current answer: student rows whose id's latest revision passes."""
    rows = read_batches(spark, output_dir, ANSWER_SCHEMA)
    return _current_answers(rows).select("id", "name", "year", *SCORES, "update_id")
