"""Title lists of the similarity join.

Lines of the file named exactly ``s2.txt`` form the right list; every other
file feeds the left one.  An entry is a line with U+0000 to U+0020 stripped
from both ends, kept when it has at least ``q`` code points; nothing else is
normalised, so case, inner blanks and accents count as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwright.functions.text import strip_controls

RIGHT_FILE = "s2.txt"


def side_of(file_name: Column, right_file: str = RIGHT_FILE) -> Column:
    """'right' for the right file (exact, case-sensitive name), else 'left'."""
    return F.when(file_name == F.lit(right_file), F.lit("right")).otherwise(F.lit("left"))


def scan_entries(lines: DataFrame, q: int = 2, right_file: str = RIGHT_FILE) -> DataFrame:
    """Clean entries, one per usable line: ``side, file_name, line_no, entry``."""
    entry = strip_controls(F.col("line"))
    return (
        lines.select(
            side_of(F.col("file_name"), right_file).alias("side"),
            "file_name",
            "line_no",
            entry.alias("entry"),
        )
        .where(F.length("entry") >= q)
    )


def side_entries(lines: DataFrame, q: int = 2, right_file: str = RIGHT_FILE) -> DataFrame:
    """Distinct entries per side: ``side, entry``."""
    return scan_entries(lines, q, right_file).select("side", "entry").distinct()


def pooled_entries(lines: DataFrame, q: int = 2) -> DataFrame:
    """All files as one deduplicated list: ``entry``."""
    return lines.select(strip_controls(F.col("line")).alias("entry")).where(F.length("entry") >= q).distinct()


def route_entry_files(lines: DataFrame, q: int = 2, right_file: str = RIGHT_FILE) -> DataFrame:
    """One row per file: its side, its line count and its usable lines."""
    usable = F.length(strip_controls(F.col("line"))) >= q
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(usable).alias("entries"),
    ).select("file_name", side_of(F.col("file_name"), right_file).alias("side"), "lines", "entries")


def duplicate_entries(lines: DataFrame, q: int = 2, right_file: str = RIGHT_FILE) -> DataFrame:
    """Entries found on two or more lines of one side, with their files."""
    return (
        scan_entries(lines, q, right_file)
        .groupBy("side", "entry")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))
        .where(F.col("occurrences") >= 2)
    )
