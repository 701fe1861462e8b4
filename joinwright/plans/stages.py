"""Resumable job stages backed by tables in the shared work folder.

A stage is written once per attempt into its own folder
``<stage>/attempt-<id>``; Spark's job commit adds ``_SUCCESS`` when every
task has finished.  A later run of the same job finds a committed attempt
and reads it instead of recomputing, so a job stopped part-way resumes from
its completed stages and produces the same output as a clean run.  Nothing
is ever overwritten or deleted.

Results are written under a hidden name beside their folder and renamed when
complete (:func:`publish`), so a stop while writing leaves no half a result in
the way of the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from joinwright.session import list_subfolders, path_exists, read_marker, rename, write_marker


def committed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Path of a committed attempt of the stage, or None."""
    for name in list_subfolders(spark, stage_dir):
        path = f"{stage_dir.rstrip('/')}/{name}"
        if name.startswith("attempt-") and path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def staged(spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage's table, computed by ``build`` only if no attempt has committed."""
    done = committed_attempt(spark, stage_dir)
    if done is None:
        done = f"{stage_dir.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        build().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if there is something at ``path``."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None], job: str = "") -> None:
    """Let ``write`` fill a new folder, then rename it to ``path``, which must not exist.

    With ``job``, a key of the job and its input, the folder says who wrote it,
    and a rerun of that job keeps it.
    """
    path = path.rstrip("/")
    if job and read_marker(spark, f"{path}/_job") == job:
        return
    refuse_existing(spark, path)
    name = path.rsplit("/", 1)[-1]
    attempt = f"{path[: len(path) - len(name)]}_{name}-{uuid.uuid4().hex[:12]}"
    write(attempt)
    if job:
        write_marker(spark, f"{attempt}/_job", job)
    refuse_existing(spark, path)
    rename(spark, attempt, path)
