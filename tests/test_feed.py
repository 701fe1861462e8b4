"""Score revision feed queries and the versioned score table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same, data
from joinwright.operators import updates as upd
from joinwright.plans import feed as M
from joinwright.sources.versioned import VersionedTable

TABLES = ["student", "score", "score_updates"]
CASES = [
    ("score_update_validation", M.SCORE_UPDATE_VALIDATION_SQL),
    ("late_score_updates", M.LATE_SCORE_UPDATES_SQL),
    ("watermark_impact_report", M.WATERMARK_IMPACT_REPORT_SQL),
    ("student_update_history_join", M.STUDENT_UPDATE_HISTORY_JOIN_SQL),
    ("score_revision_history", M.SCORE_REVISION_HISTORY_SQL),
    ("qualification_periods", M.QUALIFICATION_PERIODS_SQL),
    ("score_revision_job", M.SCORE_REVISION_JOB_SQL),
    ("month_close", M.MONTH_CLOSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(M, name)(spark, data(folder)), sql, data(folder), TABLES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_sql_and_reruns_leave_the_table(spark, scratch, folder):
    root = f"{scratch}/scores"
    first = M.publish_merged_scores(spark, data(folder), root)
    second = M.publish_merged_scores(spark, data(folder), root)
    assert first == second == 1
    assert VersionedTable(spark, root).versions() == [1]
    assert_same(VersionedTable(spark, root).read(), M.SCORE_UPSERT_MERGE_SQL, data(folder), TABLES)


def test_new_rows_publish_a_new_version(spark, scratch):
    root = f"{scratch}/t"
    table = VersionedTable(spark, root)
    assert table.commit(spark.createDataFrame([(1, "a")], "k int, v string")) == 1
    assert table.commit(spark.createDataFrame([(1, "b")], "k int, v string")) == 2
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]


def _ts(h, m=0):
    return dt.datetime(2026, 9, 1, h, m)


def test_late_revision_never_replaces_a_newer_one(spark):
    # Made up for the test: a late revision, its redelivered copy and a null score.
    rows = [
        (1, 7, 90, 90, 90, _ts(10), _ts(10), "portal"),
        (2, 7, 50, 50, 50, _ts(8), _ts(12), "batch"),
        (2, 7, 50, 50, 50, _ts(8), _ts(12), "batch"),
        (3, 8, None, 70, 70, _ts(9), _ts(9), None),
    ]
    feed = spark.createDataFrame(rows, "update_id bigint, id bigint, s1 int, s2 int, s3 int, updated_at timestamp, received_at timestamp, source string")
    latest = {r["id"]: (r["update_id"], r["s1"]) for r in upd.latest_per_id(feed).collect()}
    assert latest == {7: (1, 90), 8: (3, None)}
    late = [(r["update_id"], r["watermark"]) for r in upd.late_updates(feed).collect()]
    assert late == [(2, _ts(9))]


def test_hot_id_is_split_and_history_is_unchanged(spark):
    from pyspark.sql import functions as F

    from joinwright.operators.skew import hot_keys

    folder = data("sf0.01")
    student = spark.read.parquet(f"{folder}/student.parquet").select("id", "name", "year")
    feed = spark.read.parquet(f"{folder}/score_updates.parquet")
    revisions = upd.distinct_updates(feed).select("id", "update_id", "s1", "s2", "s3", "updated_at")
    top = revisions.groupBy("id").count().orderBy(F.desc("count")).first()
    hot = {r["id"]: (r["_k_l"], r["_k_r"]) for r in hot_keys(student, revisions, ["id"], 500).collect()}
    assert hot[top["id"]][1] == -(-top["count"] // 500) > 1
    assert_same(upd.history_join(student, feed, chunk_size=500), M.STUDENT_UPDATE_HISTORY_JOIN_SQL, folder, TABLES)


def test_a_null_that_moves_between_columns_is_a_change(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/nulls")
    schema = "id long, s1 int, s2 int"
    assert table.commit(spark.createDataFrame([(1, None, 5)], schema)) == 1
    assert table.commit(spark.createDataFrame([(1, 5, None)], schema)) == 2
    assert tuple(table.read().first()) == (1, 5, None)


def test_a_half_written_version_blocks_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/stopped")
    rows = spark.range(3)
    assert table.commit(rows) == 1
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/v=00000002")
    assert table.current_version() == 1
    assert table.commit(spark.range(4)) == 3
    assert table.read().count() == 4 and table.commit(spark.range(4)) == 3


def test_rows_without_their_file_are_no_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/pointers")
    assert table.commit(spark.range(3)) == 1
    # What commits leave that stop before, and while, they create the file.
    spark.range(9).write.parquet(f"{table.root}/_rows/stopped")
    open(f"{table.root}/v=00000002", "w").close()
    assert table.versions() == [1] and table.read().count() == 3
    assert table.commit(spark.range(4)) == 3
    assert table.versions() == [1, 3] and table.read(1).count() == 3


def test_commits_at_once_each_give_a_whole_version(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    table = VersionedTable(spark, f"{scratch}/shared")
    with ThreadPoolExecutor(4) as pool:
        made = dict(zip(pool.map(lambda n: table.commit(spark.range(n)), range(1, 9)), range(1, 9)))
    assert table.versions() == sorted(made) == list(range(1, 9))
    assert {v: table.read(v).count() for v in made} == made


def test_periods_join_successive_good_revisions(spark):
    from joinwright.functions.predicates import score_condition

    # Made up for the test: good, good, bad, good, then two of the same time of which the later id fails.
    rows = [(1, 7, 90, _ts(1)), (2, 7, 95, _ts(2)), (3, 7, 70, _ts(3)), (4, 7, 99, _ts(4)), (5, 7, 99, _ts(5)), (6, 7, None, _ts(5)),
            (7, 8, 81, _ts(1)), (7, 8, 81, _ts(1)), (8, 9, 80, _ts(1))]
    feed = spark.createDataFrame([(u, i, s, s, s, t) for u, i, s, t in rows], "update_id long, id long, s1 int, s2 int, s3 int, updated_at timestamp")
    got = {tuple(r) for r in upd.qualification_periods(feed, score_condition()).collect()}
    assert got == {(7, _ts(1), _ts(3), 2), (7, _ts(4), _ts(5), 1), (8, _ts(1), None, 1)}


def test_revision_job_keeps_what_it_set_aside_and_reruns_change_nothing(spark, scratch):
    folder = data("sf0.001")
    first = M.score_revision_job(spark, folder, f"{scratch}/job").count()
    assert M.score_revision_job(spark, folder, f"{scratch}/job").count() == first
    aside = VersionedTable(spark, f"{scratch}/job/set_aside")
    assert aside.versions() == VersionedTable(spark, f"{scratch}/job/scores").versions() == [1]
    assert aside.read().count() == M.score_update_validation(spark, folder).count() > 0


def test_closed_months_stay_when_later_revisions_arrive(spark, scratch):
    # Made up for the test: one score line; a revision of September known in October, then another known in November.
    def on(month, day):
        return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)

    schema = "update_id long, id long, s1 int, s2 int, s3 int, updated_at timestamp, received_at timestamp, source string"
    early = [(1, 7, 60, 60, 60, on(9, 1), on(9, 1), None), (2, 7, 70, None, 70, on(9, 30), on(10, 1), None), (3, 8, 50, 50, 50, on(10, 2), on(10, 2), None)]
    later = [(4, 9, 90, 90, 90, on(9, 5), on(11, 3), None), (5, 8, 50, 50, 50, on(10, 5), on(11, 3), None)]
    for name, rows in (("first", early), ("second", early + later)):
        spark.createDataFrame([(9, 80, 80, 80, 1), (9, 81, 81, 81, 2)], "id long, s1 int, s2 int, s3 int, line_no long").write.parquet(f"{scratch}/{name}/score.parquet")
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/score_updates.parquet")
    root = f"{scratch}/books"
    september = (dt.date(2026, 9, 1), 7, 60, 60, 60, 70, None, 70, 2)
    assert {tuple(r) for r in M.month_close(spark, f"{scratch}/first", root).collect()} == {september}
    written = sorted(os.listdir(f"{root}/month=2026-09"))
    restated = {(month, 9, 81, 81, 81, 90, 90, 90, 4) for month in (dt.date(2026, 9, 1), dt.date(2026, 10, 1))}
    for _ in range(2):
        assert {tuple(r) for r in M.month_close(spark, f"{scratch}/second", root).collect()} == {september} | restated
        assert sorted(os.listdir(f"{root}/month=2026-09")) == written
    closed = spark.read.parquet(f"{root}/month=2026-10/*").select("id", "s1", "s2", "update_id")
    assert {tuple(r) for r in closed.collect()} == {(7, 70, None, 2), (8, 50, 50, 3), (9, 81, 81, None)}
