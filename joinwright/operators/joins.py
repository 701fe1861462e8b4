"""Exact equi-joins: shuffle, lookup of the last row per key, key audits.

Predicates are applied to each side before the join, so Catalyst pushes
them into the scans and only qualifying rows are shuffled.  The join
strategy is left to Spark (sort-merge for large sides, broadcast when
adaptive execution measures one side below the broadcast threshold);
:func:`shuffle_join` can pin a sort-merge join with a hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a join that requires one row per key finds a repeat."""


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_where: Column | None = None,
    right_where: Column | None = None,
    validate: bool = False,
    strategy: str | None = None,
) -> DataFrame:
    """Inner equi-join with one predicate per side, bag semantics.

    With ``validate=True`` every key is checked on both sides first and a
    :class:`DuplicateKeyError` is raised if any repeats.  ``strategy`` is an
    optional join hint such as ``"merge"`` or ``"shuffle_hash"``.
    """
    keys = _as_list(on)
    if validate:
        require_unique_keys(left, keys, "left")
        require_unique_keys(right, keys, "right")
    if left_where is not None:
        left = left.where(left_where)
    if right_where is not None:
        right = right.where(right_where)
    if strategy:
        left = left.hint(strategy)
    return left.join(right, keys, "inner")


def require_unique_keys(df: DataFrame, on: str | Sequence[str], side: str = "input") -> None:
    """Raise :class:`DuplicateKeyError` naming a key that occurs twice.

    Runs one aggregate over the keys (partial counts on the map side) and
    stops at the first repeated key found.
    """
    keys = _as_list(on)
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).limit(1).collect()
    if dup:
        row = dup[0]
        shown = ", ".join(f"{k}={row[k]!r}" for k in keys)
        raise DuplicateKeyError(f"{side} has {row['_rows']} rows for {shown}; one row per key is required")


def last_row_per_key(df: DataFrame, on: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key, all columns kept.

    A ``max_by`` aggregate: partial maxima are taken before the shuffle, so a
    key with many rows costs one row per map task, never a large group.
    """
    keys = _as_list(on)
    orders = _as_list(order)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*orders)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *(F.col(f"_best.{c}").alias(c) for c in others))


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    order: str | Sequence[str] | None = None,
    left_where: Column | None = None,
    right_where: Column | None = None,
) -> DataFrame:
    """Many-to-one join against a lookup table whose last row per key wins.

    The last row is chosen before ``right_where`` applies, so an earlier
    passing lookup row never replaces a failing last one.  After the
    reduction the lookup side has one row per key; Spark broadcasts it when
    adaptive execution measures it small and shuffles otherwise.
    """
    keys = _as_list(on)
    if order is not None:
        lookup = last_row_per_key(lookup, keys, order)
    if right_where is not None:
        lookup = lookup.where(right_where)
    if left_where is not None:
        left = left.where(left_where)
    return left.join(lookup, keys, "inner")


def key_match_counts(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Per key: rows on each side and whether it matches once, repeats or lacks a partner."""
    both = left.select(F.col(on), F.lit(True).alias("_left")).unionByName(
        right.select(F.col(on), F.lit(False).alias("_left"))
    )
    counts = both.groupBy(on).agg(
        F.count_if(F.col("_left")).alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    )
    status = (
        F.when((F.col("n_left") > 1) | (F.col("n_right") > 1), F.lit("duplicate"))
        .when((F.col("n_left") == 1) & (F.col("n_right") == 1), F.lit("matched"))
        .when(F.col("n_right") == 0, F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return counts.select(on, "n_left", "n_right", status.alias("status"))
