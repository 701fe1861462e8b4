"""One-to-one links against taking pairs one by one."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from joinwright.operators import matching


def _one_by_one(pairs: list[tuple]) -> set[tuple]:
    used_x, used_y, links = set(), set(), set()
    for x, y, common, union in sorted(pairs, key=lambda p: (p[0] != p[1], -Fraction(p[2], p[3]), p[0], p[1])):
        if x not in used_x and y not in used_y:
            used_x.add(x)
            used_y.add(y)
            links.add((x, y, common, union))
    return links


@pytest.mark.parametrize("largest", [0, 9, matching.LARGEST_COMPONENT])
def test_links_equal_those_taken_one_by_one(spark, largest):
    rng = random.Random(9)
    names = [f"t{i}é" if i % 3 else f"t{i}\U0001F600" for i in range(40)]
    pairs = {(rng.choice(names), rng.choice(names)): rng.randint(1, 4) for _ in range(60)}
    rows = [(x, y, common, 5) for (x, y), common in pairs.items()]
    got = matching.one_to_one(spark.createDataFrame(rows, "x string, y string, common long, union_size long"), largest)
    assert {tuple(r) for r in got.collect()} == _one_by_one(rows)


def test_tied_titles_take_no_rounds(spark, monkeypatch):
    rows = [(f"x{i:02}", f"y{j:02}", 9, 10) for i in range(40) for j in range(40)]
    seen = []
    monkeypatch.setattr(matching, "_settled_in_rounds", lambda rest: seen.append(rest.count()) or rest)
    got = matching.one_to_one(spark.createDataFrame(rows, "x string, y string, common long, union_size long"))
    assert {tuple(r) for r in got.collect()} == _one_by_one(rows) and seen == [0]


def test_no_pairs(spark):
    assert matching.one_to_one(spark.createDataFrame([], "x string, y string, common long, union_size long")).count() == 0


def test_components_are_settled_by_several_tasks(spark):
    rows = [(f"x{i}", f"y{i}", 9, 10) for i in range(300)]
    got = matching.one_to_one(spark.createDataFrame(rows, "x string, y string, common long, union_size long"))
    held = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 300 and max(held) < 150
