"""Ranks and running aggregates without a single-task window, against brute force."""

from __future__ import annotations

import random

from joinwright.operators.ordered import rank_within_groups, running_aggregate


def test_rank_spans_partitions_for_a_hot_group(spark):
    rng = random.Random(7)
    # One hot group holds most rows, so it spans several range partitions.
    rows = [("hot", f"e{rng.randrange(10**6):07d}") for _ in range(900)]
    rows += [(f"g{i % 7}", f"e{rng.randrange(10**6):07d}") for i in range(100)]
    df = spark.createDataFrame(rows, "grp string, entry string")
    ranked = rank_within_groups(df, ["grp"], ["entry"], out="rank", partitions=6)
    got = [(r["grp"], r["entry"], r["rank"]) for r in ranked.collect()]
    assert sorted((g, e) for g, e, _ in got) == sorted(rows)
    for grp in {g for g, _ in rows}:
        assert sorted(r for g, _, r in got if g == grp) == list(range(sum(1 for g, _ in rows if g == grp)))
    for g, e, r in got:
        smaller = sum(1 for x, y in rows if x == g and y < e)
        equal = sum(1 for x, y in rows if x == g and y == e)
        assert smaller <= r < smaller + equal


def test_running_max_and_sum_match_a_scan(spark):
    rng = random.Random(3)
    values = [(i, rng.randint(-50, 50)) for i in range(1, 400)]
    rng.shuffle(values)
    df = spark.createDataFrame(values, "k bigint, v int")
    ordered = sorted(values)
    best, total, want_max, want_sum = None, 0, {}, {}
    for k, v in ordered:
        want_max[k] = best
        best = v if best is None else max(best, v)
        total += v
        want_sum[k] = total
    got_max = {r["k"]: r["m"] for r in running_aggregate(df, "k", "v", "max", inclusive=False, out="m", partitions=5).collect()}
    got_sum = {r["k"]: r["s"] for r in running_aggregate(df, "k", "v", "sum", out="s", partitions=5).collect()}
    assert got_max == want_max
    assert got_sum == want_sum
