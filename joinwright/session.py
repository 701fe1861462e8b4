"""Shared work folders and file-system helpers.

Jobs that materialise intermediate tables, checkpoint DataFrames or keep
streaming state write under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at storage every executor can reach
(HDFS, object store); the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def stable_work_dir(spark: SparkSession, label: str, key: str) -> str:
    """A folder under the work root that is the same for the same key.

    A job that resumes after a stop finds the stages it completed earlier
    here, because the key (for example its output path) does not change.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{label}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the work root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))
    return sc.getCheckpointDir()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` on any Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Base names of the plain files directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if status.isFile():
            names.append(status.getPath().getName())
    return sorted(names)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Base names of the folders directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, replacing any earlier one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def claim_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless there is one; False if another writer has it."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return read_marker(spark, path) == text


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_marker`, or None."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a path the caller created (used to publish staged files)."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of a file or of the files in a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    files = [s for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in files)
