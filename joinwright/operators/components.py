"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a grouped
minimum and a join, and the number of rounds grows with the logarithm of
the component size rather than its diameter, so long chains of near
duplicates converge quickly.  Vertices are ordered by their natural order
(bytewise for strings), and each component is labelled by its smallest
vertex.

The rounds turn a large component into a star, whose centre has an edge to every
other vertex.  Its edges are spread over slices smaller than an average task's share, and
its smallest neighbour is looked up in each slice, so no task gets all of them.

The edge set is checkpointed to the shared checkpoint folder each round, so
lineage stays short and a lost executor costs one round, not the whole
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.operators.skew import sliced_lookup
from joinwright.session import ensure_checkpoint_dir

# Fewest edges worth a slice of their own.
LEAST_SLICE = 50


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def slice_size(edges: int, tasks: int) -> int:
    """Rows per slice of a vertex: a fraction of a task's share, as slices are dealt unevenly."""
    return max(edges // (2 * tasks), LEAST_SLICE)


def _with_least(edges: DataFrame, slice_rows: int) -> DataFrame:
    """Directed edges ``u, v`` with ``m``, the smallest v that u leads to."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_rows"))
    return sliced_lookup(edges, least.select("u", "m"), "u", least.select("u", "_rows"), slice_rows)


def _large_star(edges: DataFrame, slice_rows: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    out = _with_least(_both_ways(edges), slice_rows).where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame, slice_rows: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    # Orient every edge from the larger to the smaller vertex.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    star = _with_least(oriented, slice_rows)
    # The edge to the smallest neighbour becomes u's own, the others move to their end.
    moved = star.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
    return moved.distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every vertex is either a centre or has one edge to a centre."""
    roles = edges.select(F.explode(F.array(F.struct(F.col("u").alias("x"), F.lit(1).alias("leaf")), F.struct(F.col("v").alias("x"), F.lit(0).alias("leaf")))).alias("r"))
    seen = roles.groupBy("r.x").agg(F.sum("r.leaf").alias("out"), F.min("r.leaf").alias("low"))
    return seen.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("low") == 0))).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex touching an edge.

    ``component`` is the smallest vertex of the component.  The rounds run until
    every component is a star around it.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not _all_stars(current):
        slice_rows = slice_size(current.count(), tasks)
        current = _small_star(_large_star(current, slice_rows), slice_rows).checkpoint()
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
