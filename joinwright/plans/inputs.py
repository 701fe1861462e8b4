"""Queries over the raw lines of the equi-join input folder.

``csv_lines`` holds one row per text line (``file_name, line_no, line``).
These queries show how the folder is routed and parsed, and which lines
the jobs set aside.  Parsing is per line, so these queries are scans with
no shuffle except the per-file counts of the routing report.  Two jobs follow
the lines further: one accounts for each line's part in the answer of the
equi-join, one repairs malformed lines and reports what the answer gains.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.predicates import score_condition, strictly, student_condition
from joinwright.operators.skew import chunked_pair_join, sliced_lookup
from joinwright.session import ensure_checkpoint_dir, new_work_dir, stable_work_dir
from joinwright.sources import csv_input, read_table
from joinwright.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines").select("file_name", "line_no", "line")


CSV_FILE_ROUTING_SQL = """
SELECT file_name,
       CASE WHEN file_name = 'student.csv' THEN 'student' WHEN file_name = 'score.csv' THEN 'score' END AS relation,
       count(*)::BIGINT AS lines
FROM csv_lines GROUP BY file_name
"""


def csv_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the relation it feeds (null when ignored) and its line count."""
    return csv_input.route_files(_lines(spark, folder))


_PARSED_CTE = r"""
WITH l AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f,
         CASE WHEN file_name = 'student.csv' THEN 3 ELSE 4 END AS want
  FROM csv_lines WHERE file_name IN ('student.csv', 'score.csv') AND line <> ''
), judged AS (
  SELECT *, CASE
    WHEN len(f) <> want THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL THEN 'bad_key'
    WHEN file_name = 'student.csv' AND f[3] <> ''
         AND (NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL) THEN 'bad_number'
    WHEN file_name = 'score.csv' AND (
         (f[2] <> '' AND (NOT regexp_full_match(f[2], '-?[0-9]+') OR try_cast(f[2] AS INTEGER) IS NULL)) OR
         (f[3] <> '' AND (NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL)) OR
         (f[4] <> '' AND (NOT regexp_full_match(f[4], '-?[0-9]+') OR try_cast(f[4] AS INTEGER) IS NULL))) THEN 'bad_number'
  END AS reason
  FROM l
)
"""

INPUT_CSV_VALIDATION_SQL = _PARSED_CTE + "SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"


def input_csv_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line of student.csv and score.csv, with its reason."""
    return csv_input.quarantine(_lines(spark, folder))


STUDENT_CSV_SCAN_SQL = _PARSED_CTE + """
SELECT try_cast(f[1] AS BIGINT) AS id, nullif(f[2], '') AS name, try_cast(nullif(f[3], '') AS INTEGER) AS year, line_no
FROM judged WHERE reason IS NULL AND file_name = 'student.csv'
"""


def _set_aside(spark: SparkSession, lines: DataFrame, layout: csv_input.Layout, quarantine_dir: str | None) -> None:
    """Write the malformed lines of one file with number and reason, and log where."""
    path = quarantine_dir or new_work_dir(spark, f"{layout.relation}-quarantine")
    csv_input.malformed_lines(lines, layout).write.parquet(path)
    log.info("malformed lines of %s are in %s", layout.file_name, path)


def student_csv_scan(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Well-formed student.csv lines as typed rows: ``id, name, year, line_no``.

    Malformed lines are written to ``quarantine_dir``, by default a new folder
    in the shared work folder.
    """
    lines = _lines(spark, folder)
    _set_aside(spark, lines, csv_input.STUDENT_LAYOUT, quarantine_dir)
    return csv_input.student_rows(lines)


SCORE_CSV_SCAN_SQL = _PARSED_CTE + """
SELECT try_cast(f[1] AS BIGINT) AS id, try_cast(nullif(f[2], '') AS INTEGER) AS s1,
       try_cast(nullif(f[3], '') AS INTEGER) AS s2, try_cast(nullif(f[4], '') AS INTEGER) AS s3, line_no
FROM judged WHERE reason IS NULL AND file_name = 'score.csv'
"""


def score_csv_scan(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Well-formed score.csv lines as typed rows in file order.

    Malformed lines are set aside as in :func:`student_csv_scan`.
    """
    lines = _lines(spark, folder)
    _set_aside(spark, lines, csv_input.SCORE_LAYOUT, quarantine_dir)
    return csv_input.score_rows(lines)


INPUT_RECONCILIATION_SQL = _PARSED_CTE + """
, good AS (
  SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS id, coalesce(CASE WHEN file_name = 'student.csv' THEN try_cast(f[3] AS INTEGER) >= 1990
    ELSE try_cast(f[2] AS INTEGER) > 80 AND try_cast(f[3] AS INTEGER) > 80 AND try_cast(f[4] AS INTEGER) > 80 END, false) AS ok
  FROM judged WHERE reason IS NULL
), n AS (SELECT file_name, id, count(*) FILTER (WHERE ok) AS passing FROM good GROUP BY ALL)
SELECT l.file_name, l.line_no, CASE
    WHEN l.file_name NOT IN ('student.csv', 'score.csv') THEN 'ignored_file' WHEN l.line = '' THEN 'empty' WHEN g.id IS NULL THEN 'malformed'
    WHEN NOT g.ok THEN 'fails_condition' WHEN n.id IS NULL THEN 'no_partner' WHEN n.passing = 0 THEN 'partner_fails' ELSE 'answered' END AS outcome,
  g.id, CASE WHEN g.ok THEN coalesce(n.passing, 0) ELSE 0 END AS answer_rows
FROM csv_lines l LEFT JOIN good g ON g.file_name = l.file_name AND g.line_no = l.line_no
LEFT JOIN n ON n.id = g.id AND n.file_name <> g.file_name
"""


def input_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every line of the input folder: ``file_name, line_no, outcome, id, answer_rows``.

    ``outcome`` is the first that applies of ``ignored_file``, ``empty``, ``malformed``,
    ``fails_condition`` (its own year or scores), ``no_partner`` (the other file lacks
    its id), ``partner_fails`` and ``answered``.  ``answer_rows`` counts the rows of the
    equi-join's answer that the line is part of.  Lines are judged once and matched with
    counts per id, so a frequent id costs no more than its lines.
    """
    lines = _lines(spark, folder)
    of_student = F.col("file_name") == csv_input.STUDENT_FILE
    meets = strictly(F.when(of_student, student_condition()).otherwise(score_condition()))
    ensure_checkpoint_dir(spark)
    judged = csv_input.all_rows(lines).select("file_name", "line_no", "reason", "id", meets.alias("meets")).checkpoint()
    good = judged.where(F.col("reason").isNull()).drop("reason")
    per_id = good.groupBy("id").agg(
        *(F.count_if(own).alias(f"{side}_lines") for side, own in (("student", of_student), ("score", ~of_student))),
        *(F.count_if(own & F.col("meets")).alias(f"{side}_meeting") for side, own in (("student", of_student), ("score", ~of_student))),
    )
    found = sliced_lookup(good, per_id, "id", per_id.select("id", (F.col("student_lines") + F.col("score_lines")).alias("_rows")))
    partners = F.when(of_student, F.col("score_lines")).otherwise(F.col("student_lines"))
    meeting = F.when(of_student, F.col("score_meeting")).otherwise(F.col("student_meeting"))
    outcome = (
        F.when(~F.col("meets"), "fails_condition")
        .when(partners == 0, "no_partner")
        .when(meeting == 0, "partner_fails")
        .otherwise("answered")
    )
    followed = found.select(
        "file_name", "line_no", outcome.alias("outcome"), "id", F.when(F.col("meets"), meeting).otherwise(0).cast("bigint").alias("answer_rows")
    )

    def stopped(rows: DataFrame, outcome) -> DataFrame:
        return rows.select("file_name", "line_no", outcome.alias("outcome"), F.lit(None).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("answer_rows"))

    read = F.col("file_name").isin(csv_input.STUDENT_FILE, csv_input.SCORE_FILE)
    unread = stopped(lines.where(~read | (F.col("line") == "")), F.when(read, "empty").otherwise("ignored_file"))
    return unread.unionByName(stopped(judged.where(F.col("reason").isNotNull()), F.lit("malformed"))).unionByName(followed)


CSV_RECOVERY_SQL = _PARSED_CTE + r"""
, again AS (
  SELECT *, list_transform(f, lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t FROM judged
), placed AS (
  SELECT *, CASE WHEN reason IS NULL THEN 3 ELSE
    list_max(list_filter(range(3, len(f) + 1), lambda i: regexp_full_match(t[i], '-?[0-9]+') AND try_cast(t[i] AS INTEGER) IS NOT NULL)) END AS y
  FROM again WHERE reason IS NULL OR (regexp_full_match(t[1], '-?[0-9]+') AND try_cast(t[1] AS BIGINT) IS NOT NULL)
), st AS (
  SELECT line_no, reason IS NOT NULL AS repaired, t[1]::BIGINT AS id, nullif(array_to_string(f[2:y - 1], ','), '') AS name, try_cast(t[y] AS INTEGER) AS year
  FROM placed WHERE file_name = 'student.csv' AND y IS NOT NULL
), sc AS (
  SELECT line_no, reason IS NOT NULL AS repaired, t[1]::BIGINT AS id, try_cast(t[2] AS INTEGER) AS s1, try_cast(t[3] AS INTEGER) AS s2, try_cast(t[4] AS INTEGER) AS s3
  FROM placed WHERE file_name = 'score.csv' AND len(f) >= 4 AND len(list_filter(t[2:4], lambda v: v <> '' AND (NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS INTEGER) IS NULL))) = 0
)
SELECT st.line_no AS student_line, sc.line_no AS score_line, st.id, s1, s2, s3, name, year,
       CASE WHEN st.repaired AND sc.repaired THEN 'both' WHEN st.repaired THEN 'student' ELSE 'score' END AS repaired
FROM st JOIN sc ON st.id = sc.id WHERE (st.repaired OR sc.repaired) AND year >= 1990 AND s1 > 80 AND s2 > 80 AND s3 > 80
"""


def csv_recovery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair malformed lines that can still be read, and return the answer rows gained by them.

    Under ``root`` (by default a folder fixed by the input) two versioned tables are
    kept: ``repaired``, the repaired lines as typed rows, and ``quarantine``, the lines
    that stay malformed with their reason.  The result has a row per pair of student
    and score line that meets the equi-join's conditions, at least one of them repaired:
    ``student_line, score_line, id, s1, s2, s3, name, year, repaired``.
    """
    root = root or stable_work_dir(spark, "recovered-lines", folder)
    lines = _lines(spark, folder)
    ensure_checkpoint_dir(spark)
    reread = csv_input.reread_lines(lines).checkpoint()
    VersionedTable(spark, f"{root}/quarantine").commit(
        reread.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    )
    table = VersionedTable(spark, f"{root}/repaired")
    repaired = table.read(table.commit(reread.where(F.col("reason").isNull()).drop("reason")))

    people = ["id", "name", "year", F.col("line_no").alias("student_line")]
    marks = ["id", "s1", "s2", "s3", F.col("line_no").alias("score_line")]
    new_students = repaired.where(F.col("file_name") == csv_input.STUDENT_FILE).where(student_condition()).select(*people)
    new_scores = repaired.where(F.col("file_name") == csv_input.SCORE_FILE).where(score_condition()).select(*marks)
    students = csv_input.student_rows(lines).where(student_condition()).select(*people)
    scores = csv_input.score_rows(lines).where(score_condition()).select(*marks)
    # Two sound lines never meet, so the answer that was there before is not computed again.
    gained = [(new_students, scores, "student"), (students, new_scores, "score"), (new_students, new_scores, "both")]
    pairs = [chunked_pair_join(a, b, "id").withColumn("repaired", F.lit(which)) for a, b, which in gained]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).select(
        "student_line", "score_line", "id", "s1", "s2", "s3", "name", "year", "repaired"
    )
