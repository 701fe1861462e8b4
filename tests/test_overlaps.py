"""Overlaps of all pairs of titles, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import rows_of
from joinwright.operators import similarity as sim


def _titles(n, seed):
    rng = random.Random(seed)
    return {"".join(rng.choice("ab_é𠀡") for _ in range(rng.randint(2, 12))) for _ in range(n)}


def _common(x, y, q):
    bags = (Counter(s[i:i + q] for i in range(len(s) - q + 1)) for s in (x, y))
    return (next(bags) & next(bags)).total()


def _entries(spark, left, right):
    return spark.createDataFrame([("left", x) for x in left] + [("right", y) for y in right], "side string, entry string")


@pytest.mark.parametrize("chunk_size", [2, 5000])
def test_common_grams_split_into_cells_give_each_pair_once(spark, chunk_size):
    left, right = _titles(20, 7), _titles(15, 8)
    want = []
    for x in left:
        for y in right:
            bx, by = (Counter(s[i:i + 2] for i in range(len(s) - 1)) for s in (x, y))
            want += [(x, y, gram, n) for gram, n in (bx & by).items()]
    assert rows_of(sim.candidate_pairs(_entries(spark, left, right), 2, chunk_size)) == sorted(want, key=repr)
