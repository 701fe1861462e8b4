"""Streaming jobs: results equal the batch answer, also across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data, rows_of
from joinwright.operators import updates as upd
from joinwright.operators.similarity import StaticIndex, jaccard_join
from joinwright.sources import entries
from joinwright.streaming import batches, titles, updates


def _arrive(feed, folder, pieces):
    for i in range(pieces):
        feed.where(F.pmod(F.col("update_id"), F.lit(pieces)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_latest_updates_survive_a_restart(spark, scratch):
    feed = spark.read.parquet(f"{data('sf0.001')}/score_updates.parquet")
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    first = feed.where(F.col("update_id") <= 1500)
    first.coalesce(1).write.parquet(source)
    updates.run_latest_updates(spark, source, ck, out)
    feed.where(F.col("update_id") > 1500).coalesce(1).write.mode("append").parquet(source)
    updates.run_latest_updates(spark, source, ck, out)
    assert rows_of(updates.read_latest(spark, out)) == rows_of(upd.latest_per_id(feed))


def test_filtered_join_withdraws_answers(spark, scratch):
    folder = data("odd")
    feed = spark.read.parquet(f"{folder}/score_updates.parquet")
    student = spark.read.parquet(f"{folder}/student.parquet")
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _arrive(feed, source, 3)
    updates.run_filtered_join(spark, student, source, ck, out)
    latest = upd.latest_per_id(feed)
    want = (
        student.join(latest, "id")
        .where((F.col("year") >= 1990) & (F.col("s1") > 80) & (F.col("s2") > 80) & (F.col("s3") > 80))
        .select("id", "name", "year", "s1", "s2", "s3", "update_id")
    )
    assert rows_of(updates.read_filtered_join(spark, out)) == rows_of(want)


def test_entry_stream_matches_batch_join(spark, scratch):
    lines = spark.read.parquet(f"{data('sf0.01')}/entry_lines.parquet")
    right = lines.where(F.col("file_name") == "s2.txt")
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    for i in range(2):
        right.where(F.pmod("line_no", F.lit(2)) == i).coalesce(1).write.mode("append").parquet(source)
    left = entries.side_entries(lines).where(F.col("side") == "left").select("entry")
    titles.run_entry_stream(spark, left, source, ck, out)
    batch = jaccard_join(left, entries.side_entries(lines).where(F.col("side") == "right").select("entry"))
    assert rows_of(titles.read_entry_matches(spark, out)) == rows_of(batch)


def test_newer_failing_revision_withdraws_and_late_older_one_does_not_restore(spark, scratch):
    import datetime as dt

    schema = "update_id bigint, id bigint, s1 int, s2 int, s3 int, updated_at timestamp, received_at timestamp, source string"
    t = dt.datetime(2026, 10, 1, 12)
    # Made up for the test: three revisions of one student arriving in three files.
    arrivals = [
        [(1, 5, 90, 90, 90, t, t, "portal")],
        [(2, 5, 70, 90, 90, t + dt.timedelta(hours=2), t + dt.timedelta(hours=2), "regrade")],
        [(3, 5, 95, 95, 95, t + dt.timedelta(hours=1), t + dt.timedelta(days=3), "batch")],
    ]
    student = spark.createDataFrame([(5, "Ann", 1995), (5, "Ann", 1995), (6, "Bo", 1996)], "id bigint, name string, year int")
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    spark.createDataFrame(arrivals[0], schema).coalesce(1).write.parquet(source)
    updates.run_filtered_join(spark, student, source, ck, out)
    assert len(updates.read_filtered_join(spark, out).collect()) == 2
    for rows in arrivals[1:]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        updates.run_filtered_join(spark, student, source, ck, out)
    assert updates.read_filtered_join(spark, out).collect() == []


def test_readers_start_from_the_last_snapshot(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 3)
    folder = data("odd")
    feed = spark.read.parquet(f"{folder}/score_updates.parquet")
    student = spark.read.parquet(f"{folder}/student.parquet")
    _arrive(feed, f"{scratch}/src", 8)
    updates.run_latest_updates(spark, f"{scratch}/src", f"{scratch}/ck1", f"{scratch}/latest")
    updates.run_filtered_join(spark, student, f"{scratch}/src", f"{scratch}/ck2", f"{scratch}/answer")
    latest, answer = updates.read_latest(spark, f"{scratch}/latest"), updates.read_filtered_join(spark, f"{scratch}/answer")
    passing = (F.col("year") >= 1990) & (F.col("s1") > 80) & (F.col("s2") > 80) & (F.col("s3") > 80)
    assert rows_of(latest) == rows_of(upd.latest_per_id(feed))
    assert rows_of(answer) == rows_of(student.join(upd.latest_per_id(feed), "id").where(passing).select(answer.columns))
    for rows in (latest, answer):
        read = {part for file in rows.inputFiles() for part in file.split("/") if part.startswith(("batch=", "snapshot="))}
        assert read == {"snapshot=0000000005", "batch=0000000006", "batch=0000000007"}


def test_title_stream_resumes_and_replays(spark, scratch):
    lines = spark.read.parquet(f"{data('sf0.001')}/entry_lines.parquet")
    right = lines.where(F.col("file_name") == "s2.txt")
    left = entries.side_entries(lines).where(F.col("side") == "left").select("entry")
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    for i in range(2):
        right.where(F.pmod("line_no", F.lit(2)) == i).coalesce(1).write.mode("append").parquet(source)
        titles.run_entry_stream(spark, left, source, ck, out)
    once = rows_of(titles.read_entry_matches(spark, out))
    assert once == rows_of(jaccard_join(left, entries.side_entries(right).select("entry")))
    # A batch that comes again after a stop is not written twice.
    again = spark.createDataFrame([("never matched",)], "entry string")
    batches.batch_writer(out, lambda rows: rows)(again, 1)
    assert rows_of(titles.read_entry_matches(spark, out)) == once


def test_left_index_is_made_by_several_tasks(spark):
    left = spark.createDataFrame([(f"Title_{i}",) for i in range(200)], "entry string")
    index = StaticIndex.build(left)
    assert index.signatures.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert index.entries.count() == 200
