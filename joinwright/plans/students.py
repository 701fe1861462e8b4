"""Queries over the typed roster and score tables.

Each public function takes a SparkSession and the folder holding the
tables (``student.parquet``, ``score.parquet``, ``score_updates.parquet``)
and returns a DataFrame; those with checkpoints or counts run jobs at once.  The ``*_SQL``
constants state the same results in plain SQL over tables of those names,
for cross-checking against another engine.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.predicates import score_condition, student_condition
from joinwright.functions.text import replicated_layout, shuffle_layout, strip_controls
from joinwright.operators import bloom
from joinwright.operators.joins import key_match_counts, last_row_per_key, lookup_join, require_unique_keys, shuffle_join
from joinwright.operators.similarity import self_jaccard_join
from joinwright.operators.skew import chunked_pair_join
from joinwright.session import ensure_checkpoint_dir
from joinwright.sources import read_table

log = logging.getLogger(__name__)

JOINED_COLUMNS = ("id", "name", "year", "s1", "s2", "s3")


def _student(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student").select("id", "name", "year")


def _score(spark: SparkSession, folder: str, with_line: bool = False) -> DataFrame:
    cols = ["id", "s1", "s2", "s3"] + (["line_no"] if with_line else [])
    return read_table(spark, folder, "score").select(*cols)


def _question_join(student: DataFrame, score: DataFrame) -> DataFrame:
    return shuffle_join(student, score, "id", student_condition(), score_condition()).select(*JOINED_COLUMNS)


# ----------------------------------------------------------------- filters

STUDENTS_FROM_YEAR_SQL = "SELECT id, name, year FROM student WHERE year >= 1990"


def students_from_year(spark: SparkSession, folder: str, minimum: int = 1990) -> DataFrame:
    """Student rows with year at least ``minimum`` (pushed into the scan)."""
    return _student(spark, folder).where(student_condition(minimum=minimum))


SCORES_ALL_ABOVE_SQL = "SELECT id, s1, s2, s3, line_no FROM score WHERE s1 > 80 AND s2 > 80 AND s3 > 80"


def scores_all_above(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Score rows whose three scores all exceed ``threshold``."""
    return _score(spark, folder, with_line=True).where(score_condition(threshold=threshold))


# ----------------------------------------------------------------- joins

FILTERED_EQUI_JOIN_SQL = """
SELECT st.id, st.name, st.year, sc.s1, sc.s2, sc.s3
FROM student st JOIN score sc ON st.id = sc.id
WHERE st.year >= 1990 AND sc.s1 > 80 AND sc.s2 > 80 AND sc.s3 > 80
"""


def filtered_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Students of 1990 or later joined to their score rows above 80 (bag semantics)."""
    return _question_join(_student(spark, folder), _score(spark, folder))


JOINED_RECORD_TEXT_SQL = """
SELECT st.id,
       concat_ws(',', sc.s1::VARCHAR, sc.s2::VARCHAR, sc.s3::VARCHAR, coalesce(st.name, ''), coalesce(st.year::VARCHAR, '')) AS shuffle_value,
       concat_ws(',', st.id::VARCHAR, coalesce(st.name, ''), coalesce(st.year::VARCHAR, ''), sc.s1::VARCHAR, sc.s2::VARCHAR, sc.s3::VARCHAR) AS replicated_value
FROM student st JOIN score sc ON st.id = sc.id
WHERE st.year >= 1990 AND sc.s1 > 80 AND sc.s2 > 80 AND sc.s3 > 80
"""


def joined_record_text(spark: SparkSession, folder: str) -> DataFrame:
    """The filtered join rendered in both text layouts the jobs write."""
    joined = filtered_equi_join(spark, folder)
    return joined.select("id", shuffle_layout().alias("shuffle_value"), replicated_layout().alias("replicated_value"))


LAST_SCORE_PER_STUDENT_SQL = """
SELECT id, s1, s2, s3, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM score
) WHERE rn = 1
"""


def last_score_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """The score row with the greatest line_no for each id."""
    return last_row_per_key(_score(spark, folder, with_line=True), "id", "line_no").select(
        "id", "s1", "s2", "s3", "line_no"
    )


LAST_SCORE_LOOKUP_JOIN_SQL = """
WITH last AS (
  SELECT id, s1, s2, s3, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM score
  ) WHERE rn = 1
)
SELECT st.id, st.name, st.year, l.s1, l.s2, l.s3, l.line_no
FROM student st JOIN last l ON st.id = l.id
WHERE st.year >= 1990 AND l.s1 > 80 AND l.s2 > 80 AND l.s3 > 80
"""


def last_score_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each student row against its id's last score row, then the question's filters."""
    joined = lookup_join(
        _student(spark, folder),
        _score(spark, folder, with_line=True),
        "id",
        order="line_no",
        left_where=student_condition(),
        right_where=score_condition(),
    )
    return joined.select(*JOINED_COLUMNS, "line_no")


KEY_MATCH_AUDIT_SQL = """
WITH ids AS (
  SELECT id, 1 AS l, 0 AS r FROM student UNION ALL SELECT id, 0, 1 FROM score
), c AS (SELECT id, sum(l)::BIGINT AS n_left, sum(r)::BIGINT AS n_right FROM ids GROUP BY id)
SELECT id, n_left, n_right,
  CASE WHEN n_left > 1 OR n_right > 1 THEN 'duplicate'
       WHEN n_left = 1 AND n_right = 1 THEN 'matched'
       WHEN n_right = 0 THEN 'left_only' ELSE 'right_only' END AS status
FROM c
"""


def key_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: student rows, score rows and a match status."""
    return key_match_counts(_student(spark, folder), _score(spark, folder), "id")


def strict_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """The filtered join, refusing to run when an id repeats on either side.

    Every id of both tables is checked before the join is planned; a
    repeat raises :class:`joinwright.operators.joins.DuplicateKeyError`.
    """
    student = _student(spark, folder)
    score = _score(spark, folder)
    require_unique_keys(student, "id", "student")
    require_unique_keys(score, "id", "score")
    return _question_join(student, score)


# ----------------------------------------------------------------- reports

COHORT_EXAM_REPORT_SQL = """
WITH p AS (SELECT DISTINCT id, year FROM student WHERE year IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM score) WHERE rn = 1),
e AS (
  SELECT year, 's1' AS exam, s1 AS s, s2 AS a, s3 AS b FROM p JOIN l USING (id) UNION ALL
  SELECT year, 's2', s2, s1, s3 FROM p JOIN l USING (id) UNION ALL
  SELECT year, 's3', s3, s1, s2 FROM p JOIN l USING (id)
)
SELECT year, exam, count(*), count(s), avg(s), median(s)::DOUBLE, count(*) FILTER (WHERE s > 80),
       count(*) FILTER (WHERE coalesce(s, 0) <= 80 AND a > 80 AND b > 80)
FROM e GROUP BY year, exam
"""


def cohort_exam_report(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Per entry year and exam: how high last scores run and whom the exam alone keeps out.

    ``year, exam, students, scored, mean, median, above, only_barrier``.  The exact
    median counts distinct scores, so a year of any size needs little memory.
    """
    people = _student(spark, folder).where(F.col("year").isNotNull()).select("id", "year").distinct()
    rows = people.join(last_row_per_key(_score(spark, folder, with_line=True), "id", "line_no"), "id")
    exams = ("s1", "s2", "s3")
    above = {e: F.coalesce(F.col(e) > threshold, F.lit(False)) for e in exams}

    def exam_row(exam: str) -> Column:
        first, second = (above[e] for e in exams if e != exam)
        barrier = ~above[exam] & first & second
        return F.struct(F.lit(exam).alias("exam"), F.col(exam).alias("s"), above[exam].alias("above"), barrier.alias("barrier"))

    return (
        rows.select("year", F.explode(F.array(*map(exam_row, exams))).alias("e"))
        .groupBy("year", F.col("e.exam").alias("exam"))
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.count("e.s").alias("scored"),
            F.avg("e.s").alias("mean"),
            F.median("e.s").alias("median"),
            F.count_if("e.above").alias("above"),
            F.count_if("e.barrier").alias("only_barrier"),
        )
    )


DUPLICATE_STUDENT_CANDIDATES_SQL = r"""
WITH p AS (
  SELECT DISTINCT id, year, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM student WHERE year IS NOT NULL
), n AS (SELECT DISTINCT name, year FROM p WHERE length(name) >= 2),
g AS (
  SELECT name, year, substring(name, i, 2) AS gram, count(*) AS n
  FROM (SELECT name, year, unnest(range(1, length(name))) AS i FROM n) GROUP BY ALL
), c AS (
  SELECT a.name AS x, b.name AS y, year, sum(least(a.n, b.n)) AS common FROM g a JOIN g b USING (year, gram) GROUP BY ALL
), d AS (SELECT *, length(x) + length(y) - 2 - common AS u FROM c)
SELECT a.id, a.name, b.id, b.name, d.year, 1 - common / u
FROM d JOIN p a ON a.name = x AND a.year = d.year JOIN p b ON b.name = y AND b.year = d.year
WHERE a.id < b.id AND 20 * common >= 17 * u
"""


def duplicate_student_candidates(spark: SparkSession, folder: str, max_distance=0.15) -> DataFrame:
    """Different ids of one year whose names are spelled almost alike.

    ``id_a, name_a, id_b, name_b, year, distance`` with ``id_a < id_b``.  The distinct
    names of a year are compared once, then replaced by the ids that carry them.
    """
    rows = _student(spark, folder).select("id", strip_controls("name").alias("name"), "year")
    people = rows.where(F.col("year").isNotNull() & (F.length("name") >= 2)).distinct()
    # Checkpoints keep each chunked join, which reads its sides twice, from repeating the joins before it.
    ensure_checkpoint_dir(spark)
    alike = self_jaccard_join(people, 2, max_distance, keep_zero=True, column="name", within="year").select("x", "y", "year", "distance")
    repeated = people.groupBy("name", "year").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)
    equal = repeated.select(F.col("name").alias("x"), F.col("name").alias("y"), "year", F.lit(0.0).alias("distance"))
    links = alike.unionByName(equal).checkpoint()
    links = chunked_pair_join(links, people.select(F.col("name").alias("x"), "year", F.col("id").alias("id_x")), ["x", "year"]).checkpoint()
    links = chunked_pair_join(links, people.select(F.col("name").alias("y"), "year", F.col("id").alias("id_y")), ["y", "year"])
    # Equal names meet in both orders, others in one.
    links = links.where((F.col("id_x") < F.col("id_y")) | ((F.col("id_x") > F.col("id_y")) & (F.col("x") != F.col("y"))))
    in_order = F.col("id_x") < F.col("id_y")
    return links.select(
        F.least("id_x", "id_y").alias("id_a"),
        F.when(in_order, F.col("x")).otherwise(F.col("y")).alias("name_a"),
        F.greatest("id_x", "id_y").alias("id_b"),
        F.when(in_order, F.col("y")).otherwise(F.col("x")).alias("name_b"),
        "year",
        "distance",
    )


# ----------------------------------------------------------------- Bloom

def _reported(result: bloom.BloomJoinResult, preset: str) -> DataFrame:
    """The joined rows, after logging how many rows of each probed side pass."""
    for side, n in result.pass_counts().items():
        log.info("bloom %s: %d %s rows pass the other side's filter", preset, n, side)
    return result.rows


def bloom_join_one_sided(spark: SparkSession, folder: str, preset: str = "v1") -> DataFrame:
    """The filtered join with students pruned by a filter of all score ids.

    Like the other two, it logs how many rows pass; :func:`bloom_join_result`
    returns these counts.
    """
    return _reported(bloom_join_result(spark, folder, preset, two_sided=False, qualifying=False), preset)


def bloom_join_two_sided(spark: SparkSession, folder: str, preset: str = "v2") -> DataFrame:
    """The filtered join with each side pruned by a filter of the other's ids."""
    return _reported(bloom_join_result(spark, folder, preset, two_sided=True, qualifying=False), preset)


def bloom_join_filtered(spark: SparkSession, folder: str, preset: str = "v6") -> DataFrame:
    """The filtered join pruned by filters of the other side's qualifying ids."""
    return _reported(bloom_join_result(spark, folder, preset, two_sided=True, qualifying=True), preset)


def bloom_join_result(spark: SparkSession, folder: str, preset: str, two_sided: bool, qualifying: bool) -> bloom.BloomJoinResult:
    """Rows and pass counts of a Bloom-pruned student-score join."""
    result = bloom.bloom_join(
        _student(spark, folder),
        _score(spark, folder),
        "id",
        preset,
        left_where=student_condition(),
        right_where=score_condition(),
        two_sided=two_sided,
        filter_qualifying=qualifying,
        left_name="student",
        right_name="score",
    )
    return bloom.BloomJoinResult(result.rows.select(*JOINED_COLUMNS), result.probed)


def _bloom_slots_sql(preset: str, side: str, table: str, where: str) -> str:
    primes = bloom.PRESETS[preset]
    parts = " UNION ".join(f"SELECT ((b.id % {p}) + {p}) % {p} AS slot FROM {table} b{where}" for p in primes)
    return f"SELECT '{preset}' AS preset, '{side}' AS side, slot::BIGINT AS slot FROM ({parts})"


def _bloom_builds() -> list[tuple[str, str, str, str, str, str]]:
    """(preset, probed side, probed table, building side, building table, building filter)."""
    out = []
    for preset, (mode, qualifying) in bloom.PRESET_MODES.items():
        score_where = " WHERE b.s1 > 80 AND b.s2 > 80 AND b.s3 > 80" if qualifying else ""
        student_where = " WHERE b.year >= 1990" if qualifying else ""
        out.append((preset, "student", "student", "score", "score", score_where))
        if mode == "two_sided":
            out.append((preset, "score", "score", "student", "student", student_where))
    return out


BLOOM_FILTER_BITS_SQL = " UNION ALL ".join(
    _bloom_slots_sql(preset, built, table, where) for preset, _, _, built, table, where in _bloom_builds()
)


def _passes_sql(preset: str, probed: str, building: str, where: str) -> str:
    """Every slot of the probed id is among the slots set by any prime (one shared array)."""
    all_slots = " UNION ".join(f"SELECT ((b.id % {p}) + {p}) % {p} FROM {building} b{where}" for p in bloom.PRESETS[preset])
    return " AND ".join(f"(((p.id % {p}) + {p}) % {p}) IN ({all_slots})" for p in bloom.PRESETS[preset])


BLOOM_PASS_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{preset}' AS preset, '{side}' AS side, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE {_passes_sql(preset, table, btable, where)})::BIGINT AS rows_passing,
       count(*) FILTER (WHERE p.id IN (SELECT b.id FROM {btable} b{where}))::BIGINT AS rows_matching,
       (count(*) FILTER (WHERE {_passes_sql(preset, table, btable, where)})
        - count(*) FILTER (WHERE p.id IN (SELECT b.id FROM {btable} b{where})))::BIGINT AS false_positives,
       (SELECT count(*) FROM ({_bloom_slots_sql(preset, built, btable, where)}))::BIGINT AS slots_set
    FROM {table} p"""
    for preset, side, table, built, btable, where in _bloom_builds()
)

BLOOM_FALSE_POSITIVES_SQL = " UNION ALL ".join(
    f"""SELECT '{preset}' AS preset, '{side}' AS side, p.id, count(*)::BIGINT AS rows FROM {table} p
    WHERE {_passes_sql(preset, table, btable, where)}
      AND NOT EXISTS (SELECT 1 FROM {btable} b{where.replace(' WHERE ', ' WHERE b.id = p.id AND ') or ' WHERE b.id = p.id'})
    GROUP BY p.id"""
    for preset, side, table, built, btable, where in _bloom_builds()
)


def bloom_filter_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Set slots of every preset's filters: ``preset, side, slot``."""
    return bloom.filter_bits(_student(spark, folder), _score(spark, folder))


def bloom_pass_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows probed, passing and truly matching, per preset and probed side."""
    return bloom.pass_counts(_student(spark, folder), _score(spark, folder))


def bloom_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Probed ids that pass a filter without a building row, per preset and side."""
    return bloom.false_positives(_student(spark, folder), _score(spark, folder))


BLOOM_SEMI_JOIN_SQL = "SELECT p.id, p.name, p.year FROM student p WHERE " + _passes_sql(
    "v6", "student", "score", " WHERE b.s1 > 80 AND b.s2 > 80 AND b.s3 > 80"
)


def bloom_semi_join(spark: SparkSession, folder: str, preset: str = "v6") -> DataFrame:
    """Student rows whose id passes a filter of qualifying score ids."""
    score = _score(spark, folder)
    bits = bloom.build(score, "id", preset, score_condition())
    return bloom.semi_join(_student(spark, folder), "id", bits)


def _preset_shapes_sql() -> str:
    return ", ".join(f"('{name}', {max(primes)}, {len(primes)})" for name, primes in bloom.PRESETS.items())


BLOOM_FILL_REPORT_SQL = f"""
WITH pc AS ({BLOOM_PASS_COUNTS_SQL}),
shape(preset, slots, hashes) AS (VALUES {_preset_shapes_sql()})
SELECT pc.preset, pc.side, shape.slots::BIGINT AS slots, shape.hashes::INTEGER AS hashes, pc.slots_set,
       pc.slots_set / shape.slots AS fill,
       pow(pc.slots_set / shape.slots, shape.hashes) AS expected_fp_rate,
       CASE WHEN pc.rows_in > pc.rows_matching
            THEN pc.false_positives / (pc.rows_in - pc.rows_matching) END AS measured_fp_rate
FROM pc JOIN shape USING (preset)
"""


def bloom_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How full each preset's filters are and the false-positive rate that implies.

    ``expected_fp_rate = fill ** hashes`` is the chance that every slot of a
    key absent from the building side is set, treating slots as independent;
    ``measured_fp_rate`` is the share of probed rows without a partner that
    still passed.  A preset whose filters are nearly full prunes nothing.
    """
    return bloom.fill_report(_student(spark, folder), _score(spark, folder))


def bloom_preset_sizing(spark: SparkSession, folder: str, target_fp: float = 0.01) -> DataFrame:
    """Bloom filters sized for a target false-positive rate, and the rate they reach.

    For each probed side the design follows from the distinct keys of the
    other side; the designed filter is then built and probed on the tables,
    so ``measured_fp`` shows whether the design holds on this data.
    """
    return bloom.sizing_report(_student(spark, folder), _score(spark, folder), target_fp)
