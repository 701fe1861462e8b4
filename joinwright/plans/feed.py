"""Queries over the score revision feed (``score_updates``).

Revisions arrive out of event-time order, some late, some twice, and one
student id carries a large share of them.  These batch queries validate
the feed, merge it into the score table, find the rows a streaming job
would call late, and join the full revision history to the roster.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.predicates import score_condition, student_condition
from joinwright.operators import updates as upd
from joinwright.operators.joins import last_row_per_key
from joinwright.plans.stages import staged
from joinwright.session import ensure_checkpoint_dir, file_stamps, stable_work_dir
from joinwright.sources import read_table
from joinwright.sources.versioned import VersionedTable


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_updates").select(
        "update_id", "id", "s1", "s2", "s3", "updated_at", "received_at", "source"
    )


def _student(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student").select("id", "name", "year")


def _score(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score").select("id", "s1", "s2", "s3", "line_no")


SCORE_UPDATE_VALIDATION_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM score_updates),
k AS (SELECT DISTINCT id FROM student),
j AS (
  SELECT u.update_id, u.id, list_filter([
    CASE WHEN k.id IS NULL THEN 'unknown_student' END,
    CASE WHEN s1 IS NULL OR s2 IS NULL OR s3 IS NULL THEN 'missing_score' END,
    CASE WHEN coalesce(s1 < 0 OR s1 > 100, false) OR coalesce(s2 < 0 OR s2 > 100, false)
           OR coalesce(s3 < 0 OR s3 > 100, false) THEN 'score_out_of_range' END,
    CASE WHEN received_at < updated_at THEN 'clock_skew' END], lambda p: p IS NOT NULL) AS problems
  FROM u LEFT JOIN k ON u.id = k.id
)
SELECT update_id, id, problems FROM j WHERE len(problems) > 0
"""


def score_update_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions with problems: unknown student, missing or out-of-range score, clock skew."""
    return upd.validate_updates(_updates(spark, folder), _student(spark, folder))


LATE_SCORE_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) update_id, id, updated_at, received_at FROM score_updates),
w AS (
  SELECT *, max(updated_at) OVER (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS watermark
  FROM u
)
SELECT update_id, id, updated_at, received_at, watermark FROM w WHERE updated_at < watermark
"""


def late_score_updates(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """Revisions whose event time is behind the watermark of those that arrived before."""
    return upd.late_updates(_updates(spark, folder), delay)


WATERMARK_DELAYS = (1, 6, 24, 72, 240)

WATERMARK_IMPACT_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM score_updates),
w AS (
  SELECT *, coalesce(s1 > 80 AND s2 > 80 AND s3 > 80, false) AS ok,
         max(updated_at) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS seen
  FROM u
),
d AS (SELECT unnest([1, 6, 24, 72, 240])::INTEGER AS delay_hours),
r AS (SELECT d.delay_hours, w.*, coalesce(updated_at < seen - to_hours(delay_hours), false) AS is_late FROM w, d),
k AS (
  SELECT delay_hours, id, count(*) FILTER (WHERE is_late) AS late,
         arg_max(is_late, (updated_at, update_id)) AS last_is_late, arg_max(ok, (updated_at, update_id)) AS last_ok,
         coalesce(arg_max(ok, (updated_at, update_id)) FILTER (WHERE NOT is_late), false) AS kept_ok
  FROM r GROUP BY ALL
)
SELECT delay_hours, coalesce(sum(late), 0)::BIGINT AS late, count(*) FILTER (WHERE last_is_late)::BIGINT AS wrong_latest,
       count(*) FILTER (WHERE last_ok <> kept_ok AND id IN (SELECT id FROM student WHERE year >= 1990))::BIGINT AS wrong_answer
FROM d LEFT JOIN k USING (delay_hours) GROUP BY delay_hours
"""


def watermark_impact_report(spark: SparkSession, folder: str, delays: tuple[int, ...] = WATERMARK_DELAYS) -> DataFrame:
    """Per watermark delay: revisions dropped as late and students then misjudged."""
    eligible = _student(spark, folder).where(student_condition())
    return upd.watermark_impact(_updates(spark, folder), eligible, score_condition(), delays)


STUDENT_UPDATE_HISTORY_JOIN_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM score_updates)
SELECT st.id, st.name, st.year, u.update_id, u.s1, u.s2, u.s3, u.updated_at
FROM student st JOIN u ON st.id = u.id
"""


def student_update_history_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every student row with every distinct revision of its id (hot id split over tasks)."""
    return upd.history_join(_student(spark, folder), _updates(spark, folder))


SCORE_UPSERT_MERGE_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM score_updates),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1),
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM score) WHERE rn = 1)
SELECT coalesce(lu.id, lf.id) AS id,
       CASE WHEN lu.id IS NOT NULL THEN lu.s1 ELSE lf.s1 END AS s1,
       CASE WHEN lu.id IS NOT NULL THEN lu.s2 ELSE lf.s2 END AS s2,
       CASE WHEN lu.id IS NOT NULL THEN lu.s3 ELSE lf.s3 END AS s3,
       CASE WHEN lu.id IS NOT NULL THEN 'update' ELSE 'file' END AS origin,
       lu.update_id,
       CASE WHEN lu.id IS NOT NULL THEN NULL ELSE lf.line_no END AS line_no
FROM lf FULL OUTER JOIN lu ON lf.id = lu.id
"""


def merged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score table with the feed applied (not yet published)."""
    return upd.upsert_scores(_score(spark, folder), _updates(spark, folder))


def publish_merged_scores(spark: SparkSession, folder: str, table_root: str) -> int:
    """Publish the merged scores as a new version of the table at ``table_root``.

    Returns the current version; a rerun on the same inputs leaves it as it was.
    """
    return VersionedTable(spark, table_root).commit(merged_scores(spark, folder))


def score_upsert_merge(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the feed into the score table, publish it, and return the published rows.

    Without ``table_root`` the table lives under the shared work folder, at
    a location fixed by the input folder, so reruns find the earlier version.
    """
    root = table_root or stable_work_dir(spark, "merged-scores", folder)
    version = publish_merged_scores(spark, folder, root)
    return VersionedTable(spark, root).read(version)


SCORE_REVISION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM score_updates),
h AS (
  SELECT id, update_id, updated_at, s1, s2, s3,
         lag(update_id) OVER w AS previous_update_id,
         lag(s1) OVER w AS p1, lag(s2) OVER w AS p2, lag(s3) OVER w AS p3
  FROM u WINDOW w AS (PARTITION BY id ORDER BY updated_at, update_id)
)
SELECT id, update_id, updated_at, s1, s2, s3, previous_update_id, s1 - p1 AS d1, s2 - p2 AS d2, s3 - p3 AS d3 FROM h
"""


def score_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct revision with its id's previous revision and the score changes."""
    return upd.revision_history(_updates(spark, folder))


QUALIFICATION_PERIODS_SQL = """
WITH h AS (
  SELECT id, updated_at, coalesce(s1 > 80 AND s2 > 80 AND s3 > 80, false) AS ok
  FROM (SELECT DISTINCT ON (id, updated_at) * FROM score_updates ORDER BY id, updated_at, update_id DESC)
  WHERE id IN (SELECT id FROM student WHERE year >= 1990)
), c AS (SELECT *, count(*) FILTER (WHERE NOT ok) OVER (PARTITION BY id ORDER BY updated_at) AS failed FROM h)
SELECT g.id, min(g.updated_at) AS valid_from, f.updated_at AS valid_to, count(*) AS revisions
FROM c g LEFT JOIN c f ON f.id = g.id AND NOT f.ok AND f.failed = g.failed + 1
WHERE g.ok GROUP BY g.id, g.failed, f.updated_at
"""


def qualification_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each student of 1990 or later had revised scores that all exceed 80."""
    entrants = _student(spark, folder).where(student_condition()).select("id")
    revisions = _updates(spark, folder).join(entrants, "id", "left_semi")
    return upd.qualification_periods(revisions, score_condition())


SCORE_REVISION_JOB_SQL = """
WITH u AS (
  SELECT DISTINCT ON (update_id) * FROM score_updates
  WHERE id IN (SELECT id FROM student) AND s1 BETWEEN 0 AND 100 AND s2 BETWEEN 0 AND 100 AND s3 BETWEEN 0 AND 100
    AND NOT coalesce(received_at < updated_at, false)
), n AS (SELECT DISTINCT ON (id) * FROM u ORDER BY id, updated_at DESC, update_id DESC),
o AS (SELECT DISTINCT ON (id) * FROM score ORDER BY id, line_no DESC),
j AS (
  SELECT n.id, n.update_id, o.s1 AS o1, o.s2 AS o2, o.s3 AS o3, n.s1, n.s2, n.s3,
         coalesce(o.s1 > 80 AND o.s2 > 80 AND o.s3 > 80, false) AS was, n.s1 > 80 AND n.s2 > 80 AND n.s3 > 80 AS now
  FROM n LEFT JOIN o ON n.id = o.id WHERE n.id IN (SELECT id FROM student WHERE year >= 1990)
)
SELECT id, CASE WHEN now THEN 'entered' ELSE 'left' END AS change, o1, o2, o3, s1, s2, s3, update_id FROM j WHERE was <> now
"""


def score_revision_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the sound revisions and return who thereby enters or leaves the answer.

    Under ``root`` (by default a folder fixed by the input) two versioned tables are
    kept: ``set_aside``, the revisions not applied with their problems, and
    ``scores``, the new scores of all ids.  Each changes in one commit, and a rerun
    on the same input changes neither.
    """
    root = root or stable_work_dir(spark, "revised-scores", folder)
    judged = upd.judged_updates(_updates(spark, folder), _student(spark, folder))
    VersionedTable(spark, f"{root}/set_aside").commit(judged.where(F.size("problems") > 0))
    table = VersionedTable(spark, f"{root}/scores")
    version = table.commit(upd.upsert_scores(_score(spark, folder), judged.where(F.size("problems") == 0)))

    above = F.coalesce(score_condition(), F.lit(False))
    old = last_row_per_key(_score(spark, folder), "id", "line_no")
    old = old.select("id", above.alias("_was"), *(F.col(s).alias(f"old_{s}") for s in upd.SCORES))
    new = table.read(version).where(F.col("update_id").isNotNull())
    new = new.select("id", above.alias("_now"), *(F.col(s).alias(f"new_{s}") for s in upd.SCORES), "update_id")
    changed = new.join(old, "id", "left").where(F.col("_now") != F.coalesce("_was", F.lit(False)))
    entrants = _student(spark, folder).where(student_condition()).select("id")
    return changed.join(entrants, "id", "left_semi").select(
        "id",
        F.when(F.col("_now"), "entered").otherwise("left").alias("change"),
        *(f"old_{s}" for s in upd.SCORES),
        *(f"new_{s}" for s in upd.SCORES),
        "update_id",
    )


MONTH_CLOSE_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) *, updated_at AT TIME ZONE 'UTC' AS made, received_at AT TIME ZONE 'UTC' AS received FROM score_updates),
m AS (SELECT DISTINCT date_trunc('month', made)::DATE AS month FROM u),
c AS (SELECT DISTINCT ON (month, id) * FROM u JOIN m ON made < month + INTERVAL 1 MONTH AND received < month + INTERVAL 1 MONTH
      ORDER BY month, id, updated_at DESC, update_id DESC),
r AS (SELECT DISTINCT ON (month, id) * FROM u JOIN m ON made < month + INTERVAL 1 MONTH ORDER BY month, id, updated_at DESC, update_id DESC),
f AS (SELECT DISTINCT ON (id) * FROM score ORDER BY id, line_no DESC),
j AS (
  SELECT r.month, r.id, CASE WHEN c.id IS NULL THEN f.s1 ELSE c.s1 END AS closed_s1, CASE WHEN c.id IS NULL THEN f.s2 ELSE c.s2 END AS closed_s2,
         CASE WHEN c.id IS NULL THEN f.s3 ELSE c.s3 END AS closed_s3, r.s1 AS restated_s1, r.s2 AS restated_s2, r.s3 AS restated_s3, r.update_id
  FROM r LEFT JOIN c ON c.month = r.month AND c.id = r.id LEFT JOIN f ON f.id = r.id
)
SELECT * FROM j WHERE closed_s1 IS DISTINCT FROM restated_s1 OR closed_s2 IS DISTINCT FROM restated_s2 OR closed_s3 IS DISTINCT FROM restated_s3
"""


def month_close(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Close each month's scores as known at its end, and return those restated since.

    A month is closed once a revision has arrived after its end.  Its scores are then
    written to ``<root>/month=<year>-<month>`` and stay as they are when later revisions
    are processed; a rerun after a stop closes what is missing.  A month that still runs
    is kept as a versioned table under ``<root>/running``.  ``root`` is by default a
    folder fixed by the input folder and its score table.
    """
    root = root or stable_work_dir(spark, "closed-months", f"{folder} {file_stamps(spark, f'{folder}/score.parquet')}")
    updates, score = _updates(spark, folder), _score(spark, folder)
    ensure_checkpoint_dir(spark)
    monthly = upd.monthly_revisions(updates).checkpoint()
    months = sorted(row["made"] for row in monthly.select("made").distinct().collect())
    reached = updates.agg(F.max(upd.utc_month("received_at"))).first()[0]
    over = [month for month in months if month < reached]
    for month in months[len(over):]:
        VersionedTable(spark, f"{root}/running/month={month:%Y-%m}").commit(upd.scores_at_close(score, monthly, month))
    closed = [staged(spark, f"{root}/month={month:%Y-%m}", lambda: upd.scores_at_close(score, monthly, month)) for month in over]
    if not closed:
        closed = [upd.scores_at_close(score, monthly, dt.date(1970, 1, 1)).limit(0)]
    return upd.restated_scores(monthly, reduce(DataFrame.unionByName, closed), over)
