"""Row predicates of the equi-join question.

A predicate over a null value is null, which ``DataFrame.where`` treats as
false; :func:`strictly` turns that into an explicit ``False`` for use inside
``count_if`` or ``when``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The question the equi-join jobs answer: students of 1990 or later whose
# three scores are all strictly above 80.
MIN_YEAR = 1990
SCORE_THRESHOLD = 80
SCORE_COLUMNS = ("s1", "s2", "s3")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_least(column: str | Column, minimum: int = MIN_YEAR) -> Column:
    """Inclusive lower bound; a null value fails."""
    return _col(column) >= F.lit(minimum)


def all_above(columns: Iterable[str | Column] = SCORE_COLUMNS, threshold: int = SCORE_THRESHOLD) -> Column:
    """Every column strictly above ``threshold``; a null in any column fails.

    Written as an AND of comparisons rather than ``least`` because ``least``
    skips nulls.
    """
    return reduce(lambda a, b: a & b, (_col(c) > F.lit(threshold) for c in columns))


def strictly(condition: Column) -> Column:
    """The condition with null read as false."""
    return F.coalesce(condition, F.lit(False))


def student_condition(year: str = "year", minimum: int = MIN_YEAR) -> Column:
    """The roster side of the question: year of entry at least ``minimum``."""
    return at_least(year, minimum)


def score_condition(columns: Iterable[str] = SCORE_COLUMNS, threshold: int = SCORE_THRESHOLD) -> Column:
    """The score side of the question: all scores above ``threshold``."""
    return all_above(columns, threshold)
