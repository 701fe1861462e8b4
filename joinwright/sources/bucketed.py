"""Tables stored by the hash of a key, for joins on that key without a shuffle.

Bucketing pays when a table is joined on the same key again and again, as the roster is
by every batch of a stream: the shuffle happens once, while it is stored.  Two tables
with the same number of buckets are joined bucket by bucket, and a lookup of a few
keys reads only the buckets that can hold them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.session import new_work_dir

# Most keys of a lookup that are put into the scan's filter.
PRUNED_KEYS = 10_000


def bucketed(df: DataFrame, key: str, buckets: int, label: str = "table") -> DataFrame:
    """The rows of ``df``, stored under the work root in ``buckets`` files sorted by ``key``.

    Buckets should hold some hundred megabytes each.
    """
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    # Dealt like the buckets, so each is written by one task into one file.
    rows = df.repartition(buckets, key)
    rows.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", new_work_dir(spark, label)).saveAsTable(name)
    return spark.table(name)


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str, most: int = PRUNED_KEYS) -> DataFrame:
    """``df`` without buckets and files that hold no key of ``keys``, if those are few; else all of it.

    Meant to go before an inner join with ``keys``: rows of other keys may remain.
    """
    found = [row[0] for row in keys.select(key).where(F.col(key).isNotNull()).distinct().limit(most + 1).collect()]
    return df if len(found) > most else df.where(F.col(key).isin(found))
