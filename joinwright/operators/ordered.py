"""Order-dependent computations without a single-task window.

A window ordered over a whole table, or over one hot group, sends every row
of it to one task.  These helpers cut the order into contiguous cells
instead, work within each cell, and carry totals across cells:

* :func:`running_aggregate` (one global order) range-partitions on the order
  column; per-cell totals, one row per cell, are accumulated and broadcast
  back as carries.
* :func:`rank_within_groups` range-partitions on ``(group, order)`` so a hot
  group spans several partitions, and adds to each local rank the sizes of the
  group's earlier cells.

Both record each row's partition in a checkpoint, so that totals and local
values are computed from the same cells even if a task is retried.

All per-row work is built-in window and aggregate expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinwright.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_cells(df: DataFrame, order_cols: Sequence[Column], partitions: int | None) -> DataFrame:
    """The rows with ``_cell``, the number of their range partition."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order_cols)
    return ranged.withColumn("_cell", F.spark_partition_id()).checkpoint()


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based row rank within each group, following ``order_cols``.

    Rows equal in all order columns get distinct, arbitrary ranks.
    """
    group_cols = list(group_cols)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = _range_cells(df, [*(F.col(c) for c in group_cols), *order_cols], partitions)
    cell = Window.partitionBy(*group_cols, "_cell").orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(cell) - 1)
    sizes = ranged.groupBy(*group_cols, "_cell").agg(F.count(F.lit(1)).alias("_size"))
    # One row per (group, cell): at most groups + partitions rows.
    before = Window.partitionBy(*group_cols).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    ranked = local.join(offsets, [*group_cols, "_cell"], "inner")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_cell", "_local", "_offset")


def running_aggregate(
    df: DataFrame,
    order_col: str,
    value_col: str | Column,
    how: str = "sum",
    inclusive: bool = True,
    out: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add the running ``sum`` or ``max`` of ``value_col`` over a global order.

    ``order_col`` must be unique.  With ``inclusive=False`` a row sees only
    rows strictly before it (null for the first row of the table).
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    celled = _range_cells(df.withColumn("_value", value), [F.col(order_col)], partitions)
    upper = 0 if inclusive else -1
    cell = Window.partitionBy("_cell").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    local = celled.withColumn("_local", agg("_value").over(cell))
    totals = celled.groupBy("_cell").agg(agg("_value").alias("_total"))
    # One row per cell (at most ``partitions``): accumulated in one small task.
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.withColumn("_carry", agg("_total").over(earlier)).drop("_total")
    joined = local.join(F.broadcast(carries), "_cell", "inner")
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
        if not inclusive:
            combined = F.when(F.col("_carry").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_cell", "_local", "_carry", "_value")
