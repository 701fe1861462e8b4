"""Bloom filter building and probing on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from joinwright.operators import bloom


def test_v1_bits_and_false_positives(spark):
    keys = spark.createDataFrame([(1,), (2000,)], "id bigint")
    filt = bloom.build(keys, "id", "v1")
    assert sorted(r["slot"] for r in filt.set_slots().collect()) == [1, 211, 228, 547, 627]
    probes = spark.range(0, 2001).withColumnRenamed("id", "id")
    passing = sorted(r["id"] for r in bloom.probe(probes, "id", filt).collect())
    assert passing == [1, 211, 228, 2000]


def test_negative_keys_use_the_non_negative_remainder(spark):
    keys = spark.createDataFrame([(-5,)], "id bigint")
    filt = bloom.build(keys, "id", (7, 11))
    assert sorted(r["slot"] for r in filt.set_slots().collect()) == [2, 6]
    probes = spark.createDataFrame([(-5,), (6,), (5,)], "id bigint")
    # 6 is a false positive: 6 mod 7 and 6 mod 11 are both set by -5.
    assert sorted(r["id"] for r in bloom.probe(probes, "id", filt).collect()) == [-5, 6]


def test_probe_never_loses_a_member(spark):
    members = spark.range(0, 5000).select((F.col("id") * 7919 - 3).alias("id"))
    filt = bloom.build(members, "id", "v3")
    assert bloom.probe(members, "id", filt).count() == 5000


def test_join_is_exact_whatever_the_preset(spark):
    left = spark.createDataFrame([(i, f"n{i}", 1990 + i % 3) for i in range(-20, 200)], "id bigint, name string, year int")
    right = spark.createDataFrame([(i, 81 + i % 5, 90, 85) for i in range(0, 300, 2)], "id bigint, s1 int, s2 int, s3 int")
    exact = left.join(right, "id").count()
    for preset in bloom.PRESETS:
        result = bloom.bloom_join(left, right, "id", preset, two_sided=preset != "v1")
        assert result.rows.count() == exact


@pytest.mark.parametrize("keys,target", [(0, 0.01), (50, 0.1), (20_000, 0.01), (20_000, 0.0005)])
def test_blocked_filters_meet_their_target(spark, keys, target):
    design = bloom.design_blocks(keys, target)
    assert design.expected_fp <= target
    members = spark.range(keys).select(F.concat(F.lit("k"), "id").alias("key")).unionByName(spark.createDataFrame([(None,)], "key string"))
    held = bloom.BlockedBloom.build(members, "key", design)
    assert held.semi_join(members, "key").count() == keys
    others = spark.range(100_000).select(F.concat(F.lit("other "), "id").alias("key"))
    assert held.semi_join(others, "key").count() <= 100_000 * target * 1.3 + 10


def test_a_blocked_filter_is_probed_with_one_join(spark):
    design = bloom.design_blocks(1000, 0.01)
    rows = bloom.BlockedBloom.build(spark.range(1000), "id", design).semi_join(spark.range(5000), "id")
    assert rows.columns == ["id"]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_sizing_report_reaches_its_target(spark):
    from conftest import data
    from joinwright.plans import students

    rows = {r["side"]: r for r in students.bloom_preset_sizing(spark, data("sf0.01"), 0.01).collect()}
    assert set(rows) == {"student", "score"}
    for r in rows.values():
        assert r["broadcastable"] and r["measured_fp"] is not None
        assert r["measured_fp"] <= 0.02


def test_filters_above_the_broadcast_limit_give_the_same_rows(spark, monkeypatch):
    rows, keys = spark.range(200), spark.range(0, 400, 7)
    filters = bloom.build(keys, "id", bloom.PRESETS["v3"])
    want = sorted(r.id for r in bloom.semi_join(rows, "id", filters).collect())
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 0)
    assert sorted(r.id for r in bloom.semi_join(rows, "id", filters).collect()) == want
    assert all(r.measured_fp is not None and not r.broadcastable for r in bloom.sizing_report(rows, keys).collect())


def test_false_positives_read_each_table_once_per_side(spark):
    student = spark.range(0, 6000, 3).withColumn("year", F.lit(1980) + F.col("id") % 20)
    score = spark.range(0, 6000, 2).withColumns({s: F.lit(75) + F.col("id") % 20 for s in ("s1", "s2", "s3")})
    found = bloom.false_positives(student, score)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 4
    students, scores = ([r.asDict() for r in rows.collect()] for rows in (student, score))
    want = set()
    for preset, (mode, qualifying) in bloom.PRESET_MODES.items():
        good = {r["id"] for r in scores if not qualifying or r["s1"] > 80}, {r["id"] for r in students if not qualifying or r["year"] >= 1990}
        for side, probed, built in (("student", students, good[0]), ("score", scores, good[1]))[:1 if mode == "one_sided" else 2]:
            slots = {key % p for key in built for p in bloom.PRESETS[preset]}
            want |= {(preset, side, r["id"], 1) for r in probed if r["id"] not in built and all(r["id"] % p in slots for p in bloom.PRESETS[preset])}
    assert want and {tuple(r) for r in found.collect()} == want
