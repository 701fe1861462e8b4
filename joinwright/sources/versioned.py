"""A folder of immutable table versions, each published by one small file.

The rows of a version are written to a folder of their own under ``<root>/_rows``.
When they are complete, the file ``<root>/v=<number>`` is created, which names that
folder; the current version is the highest one.  No folder is renamed, so this also
holds on object stores, where a rename copies file by file.  What a stopped commit
leaves behind has no such file and is never read.  Of two commits at once, one gets the
next number and the other the one after it.  On a store that lets both create the same
file the later one stands, whole.

The file also records an order-independent fingerprint of the rows (row count and
sum of row hashes).  Committing rows equal to the current version's publishes nothing,
so rerunning a job on the same inputs leaves the table as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.session import claim_marker, list_file_names, list_subfolders, read_marker


def fingerprint(df: DataFrame) -> str:
    """Row count and the sum of 64-bit row hashes, independent of row order.

    The hash skips nulls, so each column goes in with its null flag.
    """
    cells = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*cells).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _published(self, version: int) -> tuple[str, str] | None:
        """Folder and fingerprint of a version; None if its file is missing or still empty."""
        text = read_marker(self.spark, self._path(f"v={version:08d}"))
        return tuple(text.split("\n")) if text else None

    def _numbers(self, names: list[str]) -> list[int]:
        return sorted(int(name[2:]) for name in names if name.startswith("v="))

    def versions(self) -> list[int]:
        """Committed versions in ascending order."""
        return [v for v in self._numbers(list_file_names(self.spark, self.root)) if self._published(v)]

    def current_version(self) -> int | None:
        numbers = reversed(self._numbers(list_file_names(self.spark, self.root)))
        return next((v for v in numbers if self._published(v)), None)

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (the current one by default)."""
        version = self.current_version() if version is None else version
        found = None if version is None else self._published(version)
        if found is None:
            raise FileNotFoundError(f"no committed version {version or ''} under {self.root}")
        return self.spark.read.parquet(self._path(found[0]))

    def commit(self, rows: DataFrame) -> int:
        """Publish ``rows`` as a new version unless they equal the current one.

        Returns the version that holds them.
        """
        folder = f"_rows/{uuid.uuid4().hex}"
        rows.write.parquet(self._path(folder))
        new_print = fingerprint(self.spark.read.parquet(self._path(folder)))
        current = self.current_version()
        if current is not None and self._published(current)[1] == new_print:
            self._discard(self._path(folder))
            return current
        names = list_file_names(self.spark, self.root) + list_subfolders(self.spark, self.root)
        target = max(self._numbers(names), default=0) + 1
        while not claim_marker(self.spark, self._path(f"v={target:08d}"), f"{folder}\n{new_print}"):
            target += 1
        return target

    def _discard(self, path: str) -> None:
        """Remove the folder that this commit wrote and found equal to the current version."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
