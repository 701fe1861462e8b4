"""Joins that stay balanced when one key is very hot.

A lookup of one table row per key (:func:`sliced_lookup`) spreads the rows of a hot
key over slices and copies its table row to each of them.  The number of slices
follows from the measured rows of the key, so a slice stays bounded however large
the key grows.  The keys to slice are the most frequent ones, at most ``HOTTEST``,
which bounds the broadcast that tells rows their slices; any other key has less than
one in ``HOTTEST`` of all rows.

A many-to-many join (:func:`chunked_pair_join`) also has to split the pairs.  For each
key, ``k_l = ceil(n_left / chunk_size)`` and ``k_r = ceil(n_right / chunk_size)``.
Left rows of the key are spread over ``k_l`` chunks by a hash of the row and copied
to each of the ``k_r`` right chunks; right rows the other way round.  Joining on
``(key, i, j)`` then meets every left-right pair of the key exactly once, in
``k_l * k_r`` cells of at most about ``chunk_size`` rows per side, which the shuffle
spreads over many tasks.

Only keys above ``chunk_size`` rows on a side are split, at most
``(rows_left + rows_right) / chunk_size`` keys.  Their table is derived from per-key
counts (partial aggregation before the shuffle, so hot keys never collect in one task)
and broadcast if it is short, or else looked up by slices.  The chunk and the slice of a row are hashes of its
contents, so a retried task puts every row in the same place again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.session import ensure_checkpoint_dir

DEFAULT_CHUNK_SIZE = 5000
# Rows of one key that a lookup may send to one task before the key is sliced.
SLICE_ROWS = 100_000
# Most frequent keys whose slice counts are broadcast.
HOTTEST = 1000
# Longest table of split keys that is broadcast.
FEW_KEYS = 10_000


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def key_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of every key on each side: ``on..., _n_l, _n_r``."""
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_n_l"))
    rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_n_r"))
    return lc.join(rc, list(on), "full").fillna(0, subset=["_n_l", "_n_r"])


def hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str], chunk_size: int) -> DataFrame:
    """Keys of both sides with more than ``chunk_size`` rows on either, with chunk counts."""
    return _split_keys(key_counts(left, right, on), chunk_size).where("_k_l > 0 and _k_r > 0").drop("_n_l", "_n_r")


def _split_keys(counts: DataFrame, chunk_size: int) -> DataFrame:
    """Keys above ``chunk_size`` rows on a side, with chunk counts; 0 where a side lacks the key."""
    chunks = {f"_k_{side}": F.ceil(F.col(f"_n_{side}") / F.lit(chunk_size)).cast("int") for side in "lr"}
    return counts.where(F.greatest("_n_l", "_n_r") > chunk_size).withColumns(chunks)


def slice_counts(sizes: DataFrame, slice_rows: int) -> DataFrame:
    """``_slices`` for the most frequent keys of ``sizes``, which has one row per key and its ``_rows``."""
    keys = [c for c in sizes.columns if c != "_rows"]
    hottest = sizes.where(F.col("_rows") > slice_rows).orderBy(F.desc("_rows"), *keys).limit(HOTTEST)
    return hottest.select(*keys, F.ceil(F.col("_rows") / slice_rows).alias("_slices"))


def with_slice(rows: DataFrame, slices: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Add ``_slice``, from 0: which part of its key a row is dealt to.

    Rows with a null in the key match nothing and are dealt freely.
    """
    keys = _as_list(on)
    dealt = F.xxhash64(*rows.columns)
    unmatched = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
    place = F.when(unmatched, dealt).otherwise(F.coalesce(F.pmod(dealt, F.col("_slices")), F.lit(0)))
    return rows.join(F.broadcast(slices), keys, "left").withColumn("_slice", place).drop("_slices")


def sliced_lookup(rows: DataFrame, table: DataFrame, on: str | Sequence[str], sizes: DataFrame | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """All ``rows`` with the columns of ``table``, null where it lacks the key.

    ``table`` has one row per key.  ``sizes`` tells how many rows each key has, as
    ``on..., _rows``; without it they are counted.
    """
    keys = _as_list(on)
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    slices = slice_counts(sizes, slice_rows)
    copies = table.join(F.broadcast(slices), keys, "left")
    copies = copies.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_slices", F.lit(1)) - 1))).drop("_slices")
    return with_slice(rows, slices, keys).join(copies, [*keys, "_slice"], "left").drop("_slice")


def chunked_pair_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``on``, each pair exactly once.

    Non-key column names must differ between the two sides.  The result is
    the same as ``left.join(right, on)`` for any ``chunk_size``.
    """
    keys = _as_list(on)
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides besides the key: {sorted(clash)}")
    # Checkpointed, so that the plans of both sides do not double with every chunked join.
    ensure_checkpoint_dir(left.sparkSession)
    split = _split_keys(key_counts(left, right, keys), chunk_size).checkpoint()
    few = split.count() <= FEW_KEYS
    l_cols = [c for c in left.columns if c not in keys]
    r_cols = [c for c in right.columns if c not in keys]

    def counted(rows: DataFrame, side: str) -> DataFrame:
        """Rows with the chunk counts of their key, one each for keys that are not split."""
        if few:
            found = rows.join(F.broadcast(split.drop("_n_l", "_n_r")), keys, "left")
        else:
            found = sliced_lookup(rows, split.drop("_n_l", "_n_r"), keys, split.select(*keys, F.col(f"_n_{side}").alias("_rows")))
        return found.fillna(1, subset=["_k_l", "_k_r"]).where("_k_l > 0 and _k_r > 0")

    lt = counted(left, "l").select(
        *keys,
        *l_cols,
        F.pmod(F.xxhash64(*keys, *l_cols), F.col("_k_l")).cast("int").alias("_i"),
        F.explode(F.sequence(F.lit(0), F.col("_k_r") - 1)).alias("_j"),
    )
    rt = counted(right, "r").select(
        *keys,
        *r_cols,
        F.explode(F.sequence(F.lit(0), F.col("_k_l") - 1)).alias("_i"),
        F.pmod(F.xxhash64(*keys, *r_cols), F.col("_k_r")).cast("int").alias("_j"),
    )
    # A cell's pairs far outnumber its rows, so cells keep their tasks: a fixed number of partitions
    # is not merged at run time for being small, nor is one side broadcast.
    cell = [*keys, "_i", "_j"]
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = lt.repartition(tasks, *cell).hint("merge").join(rt.repartition(tasks, *cell), cell, "inner")
    return joined.select(*keys, *l_cols, *r_cols)
