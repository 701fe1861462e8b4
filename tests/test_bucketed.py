"""Tables stored by key: joins without a shuffle, lookups that read few buckets."""

from __future__ import annotations

from conftest import data, rows_of
from joinwright.functions.predicates import score_condition, student_condition
from joinwright.operators.joins import shuffle_join
from joinwright.operators.updates import latest_per_id
from joinwright.sources.bucketed import bucketed, rows_of_keys
from joinwright.streaming import updates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_a_shuffle(spark):
    folder = data("odd")
    student = spark.read.parquet(f"{folder}/student.parquet").select("id", "name", "year")
    score = spark.read.parquet(f"{folder}/score.parquet").select("id", "s1", "s2", "s3")
    where = student_condition(), score_condition()
    stored = shuffle_join(bucketed(student, "id", 4), bucketed(score, "id", 4), "id", *where, strategy="merge")
    assert "Exchange" not in _plan(stored) and "SortMergeJoin" in _plan(stored)
    assert rows_of(stored) == rows_of(shuffle_join(student, score, "id", *where))


def test_a_lookup_reads_only_the_buckets_of_its_keys(spark):
    table = bucketed(spark.range(1000), "id", 16)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small enough that every file is read by a task of its own.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        few = rows_of_keys(table, spark.createDataFrame([(3,), (3,), (None,)], "id long"), "id")
        files = lambda df: df.rdd.getNumPartitions()
        assert files(few) < files(table) // 8
        assert [r.id for r in few.collect()] == [3]
        assert rows_of_keys(table, spark.range(50), "id", most=10).count() == 1000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_live_join_takes_a_bucketed_roster(spark, scratch):
    folder = data("sf0.001")
    feed = spark.read.parquet(f"{folder}/score_updates.parquet")
    student = spark.read.parquet(f"{folder}/student.parquet").select("id", "name", "year")
    feed.coalesce(1).write.parquet(f"{scratch}/src")
    updates.run_filtered_join(spark, bucketed(student, "id", 8), f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out")
    found = updates.read_filtered_join(spark, f"{scratch}/out")
    want = student.join(latest_per_id(feed), "id").where(student_condition() & score_condition())
    assert rows_of(found) == rows_of(want.select(found.columns))
