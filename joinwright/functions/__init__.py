"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""

from joinwright.functions.predicates import all_above, at_least, strictly
from joinwright.functions.text import csv_record, strip_controls
from joinwright.functions.qgrams import qgram_array, qgram_count

__all__ = [
    "all_above",
    "at_least",
    "strictly",
    "csv_record",
    "strip_controls",
    "qgram_array",
    "qgram_count",
]
