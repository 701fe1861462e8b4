"""Character q-gram expressions.

Lengths and substrings count Unicode code points (Spark's ``length`` and
``substr`` work on code points), so a character outside the Basic
Multilingual Plane is one character and never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qgram_count(column: str | Column, q: int = 2) -> Column:
    """Number of overlapping q-grams of a string (0 if it is shorter than q)."""
    return F.greatest(F.length(_col(column)) - F.lit(q - 1), F.lit(0))


def qgram_array(column: str | Column, q: int = 2) -> Column:
    """All overlapping, unpadded q-grams of a string, in order, repeats kept.

    ``sequence(1, 0)`` counts down rather than being empty, so strings
    shorter than ``q`` get an explicit empty array.
    """
    c = _col(column)
    n = F.length(c) - F.lit(q - 1)
    grams = F.transform(F.sequence(F.lit(1), n), lambda i: F.substr(c, i, F.lit(q)))
    return F.when(n >= 1, grams).otherwise(F.array().cast("array<string>"))


def bag_tokens(column: str | Column, q: int = 2) -> Column:
    """The q-grams of a string as a set: each with the number of its repetition appended.

    A gram has exactly q code points, so no two tokens are confused, and the tokens two
    strings share are as many as the grams they share, counted with repeats.
    """
    # A one-element array binds the sorted grams, which are read once per gram.
    bound = F.array(F.sort_array(qgram_array(column, q)))
    return F.transform(bound, lambda grams: F.transform(grams, lambda g, i: F.concat(g, (i - F.array_position(grams, g)).cast("string"))))[0]
