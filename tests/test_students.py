"""Roster and score queries against SQL statements of their results, on clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, data
from joinwright.operators.joins import DuplicateKeyError
from joinwright.plans import students as S

TABLES = ["student", "score"]
CASES = [
    ("students_from_year", S.STUDENTS_FROM_YEAR_SQL),
    ("scores_all_above", S.SCORES_ALL_ABOVE_SQL),
    ("filtered_equi_join", S.FILTERED_EQUI_JOIN_SQL),
    ("joined_record_text", S.JOINED_RECORD_TEXT_SQL),
    ("last_score_per_student", S.LAST_SCORE_PER_STUDENT_SQL),
    ("last_score_lookup_join", S.LAST_SCORE_LOOKUP_JOIN_SQL),
    ("key_match_audit", S.KEY_MATCH_AUDIT_SQL),
    ("bloom_join_one_sided", S.FILTERED_EQUI_JOIN_SQL),
    ("bloom_join_two_sided", S.FILTERED_EQUI_JOIN_SQL),
    ("bloom_join_filtered", S.FILTERED_EQUI_JOIN_SQL),
    ("bloom_semi_join", S.BLOOM_SEMI_JOIN_SQL),
    ("bloom_filter_bits", S.BLOOM_FILTER_BITS_SQL),
    ("bloom_pass_counts", S.BLOOM_PASS_COUNTS_SQL),
    ("bloom_false_positives", S.BLOOM_FALSE_POSITIVES_SQL),
    ("bloom_fill_report", S.BLOOM_FILL_REPORT_SQL),
    ("cohort_exam_report", S.COHORT_EXAM_REPORT_SQL),
    ("duplicate_student_candidates", S.DUPLICATE_STUDENT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(S, name)(spark, data(folder)), sql, data(folder), TABLES)


@pytest.mark.parametrize("preset", ["v3", "v4", "v7"])
def test_every_preset_gives_the_same_rows(spark, preset):
    folder = data("sf0.001")
    two_sided = S.bloom_join_result(spark, folder, preset, two_sided=True, qualifying=preset == "v7")
    assert_same(two_sided.rows, S.FILTERED_EQUI_JOIN_SQL, folder, TABLES)


def test_pass_counts_are_reported_and_cover_true_matches(spark):
    folder = data("sf0.01")
    result = S.bloom_join_result(spark, folder, "v6", two_sided=True, qualifying=True)
    result.rows.count()
    counts = result.pass_counts()
    truth = {r["side"]: r for r in S.bloom_pass_counts(spark, folder).where("preset = 'v6'").collect()}
    assert counts["student"] == truth["student"]["rows_passing"]
    assert counts["score"] == truth["score"]["rows_passing"]
    assert truth["student"]["rows_passing"] >= truth["student"]["rows_matching"]


def test_strict_join_refuses_repeated_ids(spark):
    with pytest.raises(DuplicateKeyError):
        S.strict_equi_join(spark, data("sf0.001"))


def test_strict_join_runs_on_unique_ids(spark, scratch):
    folder = data("sf0.001")
    student = spark.read.parquet(f"{folder}/student.parquet").dropDuplicates(["id"])
    score = spark.read.parquet(f"{folder}/score.parquet").dropDuplicates(["id"])
    student.write.parquet(f"{scratch}/student.parquet")
    score.write.parquet(f"{scratch}/score.parquet")
    assert_same(S.strict_equi_join(spark, scratch), S.FILTERED_EQUI_JOIN_SQL, scratch, TABLES)


def test_bloom_joins_log_how_many_rows_pass(spark, caplog):
    folder = data("sf0.001")
    with caplog.at_level("INFO", logger=S.log.name):
        S.bloom_join_filtered(spark, folder)
    counts = S.bloom_join_result(spark, folder, "v6", two_sided=True, qualifying=True).pass_counts()
    assert [r.args[1:] for r in caplog.records] == [(counts["student"], "student"), (counts["score"], "score")]
