"""One-to-one links between two lists, the most alike pairs first.

Taking pairs from best to worst, a pair is linked if both its ends are still free.
Pairs without a common end, directly or over others, do not affect each other, so
connected components of pairs are dealt to groups, and each group is settled in that order.

A component too large for one task is settled in rounds instead: every round links all
pairs that are the best left for both ends, which under a total order gives the same
links.  A round is two grouped minima and joins, and the pairs left shrink with each.
"""

from __future__ import annotations

from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwright.operators.components import connected_components
from joinwright.session import ensure_checkpoint_dir

# Most pairs of a component that one task settles.
LARGEST_COMPONENT = 200_000
# Average pairs of a group of components, and fewest groups per task.
GROUP_PAIRS, GROUPS_PER_TASK = 50_000, 4


def _vertex(side: str) -> Column:
    """A title of one list; the same title on the other list is another vertex."""
    return F.unhex(F.md5(F.concat(F.lit(side), F.col(side))))


def _settled_in_rounds(rest: DataFrame) -> DataFrame:
    """The linked pairs of large components."""
    rest = rest.withColumn("_rank", F.struct("_differs", "_distance", "x", "y"))
    linked = rest.limit(0)
    while not rest.isEmpty():
        best_x = rest.groupBy("x").agg(F.min("_rank").alias("_best")).select("_best")
        best_y = rest.groupBy("y").agg(F.min("_rank").alias("_best")).select("_best")
        chosen = best_x.join(best_y, "_best").select(F.col("_best.x").alias("x"), F.col("_best.y").alias("y"))
        found = rest.join(chosen, ["x", "y"], "left_semi").checkpoint()
        linked = linked.unionByName(found)
        rest = rest.join(found, "x", "left_anti").join(found, "y", "left_anti").checkpoint()
    return linked.drop("_rank")


def one_to_one(pairs: DataFrame, largest_component: int = LARGEST_COMPONENT) -> DataFrame:
    """The linked rows of ``pairs`` (``x, y, common, union_size`` and more; each pair once).

    Equal strings rank first, then larger ``common / union_size``, then smaller
    ``x`` and ``y`` bytewise.  Ratios of integers below 2**26 differ as doubles
    whenever they differ as fractions.
    """
    def settled(pairs: pd.DataFrame) -> pd.DataFrame:
        """The linked pairs of a group of components.  Local, so that executors need no copy of this package."""
        pairs = pairs.sort_values(["_differs", "_distance", "x", "y"], kind="stable")
        used_x, used_y, links = set(), set(), []
        for x, y in zip(pairs["x"], pairs["y"]):
            free = x not in used_x and y not in used_y
            links.append(free)
            if free:
                used_x.add(x)
                used_y.add(y)
        return pairs[links]

    ensure_checkpoint_dir(pairs.sparkSession)
    ranked = pairs.withColumns({
        "_differs": F.col("x") != F.col("y"),
        "_distance": -F.col("common").cast("double") / F.col("union_size"),
        "_x": _vertex("x"),
    })
    components = connected_components(ranked.select("_x", _vertex("y").alias("_y")), "_x", "_y")
    placed = ranked.join(components.withColumnRenamed("vertex", "_x"), "_x").drop("_x").checkpoint()
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("_pairs"))
    large = placed.join(sizes.where(F.col("_pairs") > largest_component), "component", "left_semi")
    small = placed.join(sizes.where(F.col("_pairs") <= largest_component), "component", "left_semi")
    # A fixed number of partitions, as the pairs are few bytes but take long.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(GROUPS_PER_TASK * tasks, ceil(placed.count() / GROUP_PAIRS))
    small = small.withColumn("_group", F.pmod(F.xxhash64("component"), F.lit(groups))).repartition(tasks, "_group")
    linked = small.groupBy("_group").applyInPandas(settled, small.schema).drop("_group")
    return linked.unionByName(_settled_in_rounds(large)).select(*pairs.columns)
