"""Lookups, joins and components stay balanced when one key holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from joinwright.operators import components, skew
from joinwright.operators.skew import chunked_pair_join, slice_counts, sliced_lookup, with_slice


@pytest.mark.parametrize("rows", [1_000, 30_000])
def test_slices_stay_bounded_as_a_key_grows(spark, rows):
    table = spark.range(rows).select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 97)).alias("key"), "id")
    sizes = table.groupBy("key").agg(F.count(F.lit(1)).alias("_rows"))
    sliced = with_slice(table, slice_counts(sizes, 400), "key").groupBy("key", "_slice").count()
    assert sliced.agg(F.max("count")).first()[0] <= 1.3 * 400
    assert sliced.where("key = 'hot'").count() == rows * 8 // 10 // 400


def test_sliced_lookup_equals_a_left_join(spark):
    rows = spark.createDataFrame([(None if i % 11 == 0 else min(i % 50, 9), i) for i in range(3000)], "key int, a int")
    table = spark.createDataFrame([(k, f"v{k}") for k in range(1, 12)] + [(None, "never")], "key int, v string")
    plain = sorted(map(tuple, rows.join(table, "key", "left").collect()), key=repr)
    for size in (1, 70, 10_000):
        assert sorted(map(tuple, sliced_lookup(rows, table, "key", slice_rows=size).collect()), key=repr) == plain


@pytest.mark.parametrize("few", [0, 10_000])
def test_chunked_join_drops_hot_keys_without_a_partner(spark, monkeypatch, few):
    monkeypatch.setattr(skew, "FEW_KEYS", few)
    left = spark.createDataFrame([(1 if i % 2 else None, i) for i in range(200)] + [(2, 1), (3, 1)], "key int, a int")
    right = spark.createDataFrame([(2, i) for i in range(50)] + [(None, 3), (4, 3)], "key int, b int")
    found = sorted(map(tuple, chunked_pair_join(left, right, "key", 7).collect()))
    assert found == [(2, 1, i) for i in range(50)]


def _smallest(edges: list[tuple[int, int]]) -> dict[int, int]:
    name = {v: v for edge in edges for v in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_stars_chains_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(10_000, i) for i in range(10_001, 13_000)] + [(i + 1, i) for i in range(20_000, 20_060)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(5, 5), (7, 6), (6, 7)]
    got = {r.vertex: r.component for r in components.connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    assert got == _smallest([e for e in edges if e[0] != e[1]])


def test_the_centre_of_a_large_component_is_spread_over_tasks(spark):
    hub = spark.range(1, 20_001).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
    rest = spark.range(30_000, 50_000).select(F.col("id").alias("u"), (F.col("id") + 100_000).alias("v"))
    links = hub.unionByName(rest)
    edges = components._both_ways(links)
    sizes = edges.groupBy("u").agg(F.count(F.lit(1)).alias("_rows"))
    tasks = with_slice(edges, slice_counts(sizes, components.slice_size(links.count(), 200)), "u").repartition(200, "u", "_slice").groupBy(F.spark_partition_id()).count()
    least, most = tasks.agg(F.expr("median(count)"), F.max("count")).first()
    assert most <= 4 * least
