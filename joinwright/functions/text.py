"""String expressions: control-character stripping and record layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end of a line are stripped, the set a
# Java String.trim removes; Spark's trim only removes spaces.
_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def strip_controls(column: str | Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of a string."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(c, _EDGE_CONTROLS, "")


def csv_record(*columns: str | Column) -> Column:
    """Join values with commas, writing a null as an empty field.

    ``concat_ws`` alone would skip nulls and shift the fields after them.
    """
    parts = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws(",", *parts)


def shuffle_layout(prefix: str = "") -> Column:
    """The value the shuffle and Bloom joins write: ``s1,s2,s3,name,year``."""
    return csv_record(*(f"{prefix}{c}" for c in ("s1", "s2", "s3", "name", "year")))


def replicated_layout(prefix: str = "") -> Column:
    """The value the replicated join writes: ``id,name,year,s1,s2,s3``."""
    return csv_record(*(f"{prefix}{c}" for c in ("id", "name", "year", "s1", "s2", "s3")))
