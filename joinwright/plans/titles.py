"""Queries over the title lists of the similarity join.

``entry_lines`` holds one row per text line (``file_name, line_no, line``).
Lines of ``s2.txt`` are the right list, all other files the left.  The
queries go from raw lines to clean entries, q-gram profiles, postings and
candidate pairs, to the exact and approximate similarity joins, clusters of
near duplicates and a learned distance cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.functions.distance import jaccard_distance
from joinwright.functions.qgrams import qgram_count
from joinwright.operators import similarity as sim
from joinwright.operators.components import connected_components
from joinwright.operators.learning import pair_distance_of, score_pairs, train_match_classifier, tune_threshold
from joinwright.operators.overlaps import bag_overlaps
from joinwright.operators.skew import DEFAULT_CHUNK_SIZE
from joinwright.session import ensure_checkpoint_dir
from joinwright.sources import entries as ent
from joinwright.sources import read_table
from joinwright.sources.versioned import VersionedTable

MAX_DISTANCE = 0.15


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_lines").select("file_name", "line_no", "line")


def _sides(spark: SparkSession, folder: str, q: int = 2) -> tuple[DataFrame, DataFrame]:
    entries = ent.side_entries(_lines(spark, folder), q)
    left = entries.where(F.col("side") == "left").select("entry")
    right = entries.where(F.col("side") == "right").select("entry")
    return left, right


def _profile(spark: SparkSession, folder: str, q: int = 2) -> DataFrame:
    return sim.qgram_profile(ent.side_entries(_lines(spark, folder), q), q)


# Cross-check SQL pieces: clean entries per side, their q-gram profiles and pair overlaps.
def _entries_cte(q: int) -> str:
    return rf"""
WITH cleaned AS (
  SELECT CASE WHEN file_name = 's2.txt' THEN 'right' ELSE 'left' END AS side, file_name, line_no,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry
  FROM entry_lines
), ent AS (SELECT DISTINCT side, entry FROM cleaned WHERE length(entry) >= {q}),
pos AS (SELECT side, entry, unnest(range(1, length(entry) - {q - 2})) AS i FROM ent),
prof AS (SELECT side, entry, substring(entry, i, {q}) AS gram, count(*)::BIGINT AS n FROM pos GROUP BY ALL),
pairs AS (
  SELECT l.entry AS x, r.entry AS y, sum(least(l.n, r.n))::BIGINT AS common
  FROM prof l JOIN prof r ON l.gram = r.gram AND l.side = 'left' AND r.side = 'right' GROUP BY ALL
), dist AS (
  SELECT x, y, common, ((length(x) - {q - 1}) + (length(y) - {q - 1}) - common)::BIGINT AS union_size FROM pairs
)
"""


# ----------------------------------------------------------------- entries

ENTRY_SCAN_SQL = _entries_cte(2) + "SELECT side, file_name, line_no, entry FROM cleaned WHERE length(entry) >= 2"


def entry_scan(spark: SparkSession, folder: str, q: int = 2) -> DataFrame:
    """Clean entries tagged with their side, one per usable line."""
    return ent.scan_entries(_lines(spark, folder), q)


ENTRY_FILE_ROUTING_SQL = _entries_cte(2) + """
SELECT file_name, CASE WHEN file_name = 's2.txt' THEN 'right' ELSE 'left' END AS side,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE length(entry) >= 2)::BIGINT AS entries
FROM cleaned GROUP BY file_name
"""


def entry_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the side it feeds, its lines and its usable entries."""
    return ent.route_entry_files(_lines(spark, folder))


DUPLICATE_ENTRY_REPORT_SQL = _entries_cte(2) + """
SELECT side, entry, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM cleaned WHERE length(entry) >= 2 GROUP BY side, entry HAVING count(*) >= 2
"""


def duplicate_entry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entries repeated on two or more lines of one side."""
    return ent.duplicate_entries(_lines(spark, folder))


# ----------------------------------------------------------------- q-grams

QGRAM_PROFILE_SQL = _entries_cte(2) + "SELECT side, entry, gram, n FROM prof"


def qgram_profile(spark: SparkSession, folder: str, q: int = 2) -> DataFrame:
    """Each clean entry's q-gram counts, per side."""
    return _profile(spark, folder, q).select("side", "entry", "gram", F.col("n").cast("bigint").alias("n"))


QGRAM_POSTINGS_SQL = _entries_cte(2) + """
SELECT side, gram, (rk // 5000)::INTEGER AS chunk, list({'entry': entry, 'n': n} ORDER BY entry) AS postings
FROM (SELECT *, row_number() OVER (PARTITION BY side, gram ORDER BY entry) - 1 AS rk FROM prof)
GROUP BY side, gram, chunk
"""


def qgram_postings(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Inverted index from each gram to its entries, per side, in bounded chunks."""
    return sim.qgram_postings(_profile(spark, folder), chunk_size)


QGRAM_CANDIDATE_PAIRS_SQL = _entries_cte(2) + """
SELECT l.entry AS x, r.entry AS y, l.gram, least(l.n, r.n)::BIGINT AS shared
FROM prof l JOIN prof r ON l.gram = r.gram AND l.side = 'left' AND r.side = 'right'
"""


def _side_entries(spark: SparkSession, folder: str, q: int = 2) -> DataFrame:
    return ent.side_entries(_lines(spark, folder), q)


def qgram_candidate_pairs(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every left-right pair through every shared gram, with the shared count."""
    return sim.candidate_pairs(_side_entries(spark, folder), 2, chunk_size)


SKEWED_CANDIDATE_PAIRS_SQL = QGRAM_CANDIDATE_PAIRS_SQL


def skewed_candidate_pairs(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """The candidate pairing with hot grams split into cells of ``chunk_size`` entries per side."""
    return sim.candidate_pairs(_side_entries(spark, folder), 2, chunk_size)


GRAM_FREQUENCY_SQL = _entries_cte(2) + """
SELECT gram, count(*) FILTER (WHERE side = 'left')::BIGINT AS left_entries,
       count(*) FILTER (WHERE side = 'right')::BIGINT AS right_entries,
       (count(*) FILTER (WHERE side = 'left') * count(*) FILTER (WHERE side = 'right'))::BIGINT AS candidate_pairs
FROM prof GROUP BY gram
"""


def gram_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per gram: entries on each side and the candidate pairs it produces."""
    return sim.gram_frequency(_profile(spark, folder))


PAIR_OVERLAP_SQL = _entries_cte(2) + "SELECT x, y, common FROM pairs"


def pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Bag intersection size of every left-right pair sharing a gram."""
    return bag_overlaps(_side_entries(spark, folder))


PAIR_JACCARD_DISTANCE_SQL = _entries_cte(2) + "SELECT x, y, common, union_size, 1 - common / union_size AS distance FROM dist"


def pair_jaccard_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every left-right pair sharing a gram, unfiltered."""
    return sim.with_distance(bag_overlaps(_side_entries(spark, folder)))


# ----------------------------------------------------------------- joins

SIMILARITY_JOIN_SQL = _entries_cte(2) + """
SELECT x, y, common, union_size, 1 - common / union_size AS distance
FROM dist WHERE common < union_size AND 20 * common >= 17 * union_size
"""


def similarity_join(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE, q: int = 2) -> DataFrame:
    """All left-right pairs with ``0 < distance <= max_distance`` (exact)."""
    left, right = _sides(spark, folder, q)
    return sim.jaccard_join(left, right, q, max_distance)


SIMILARITY_JOIN_TRIGRAM_SQL = _entries_cte(3) + """
SELECT x, y, common, union_size, 1 - common / union_size AS distance
FROM dist WHERE common < union_size AND 20 * common >= 17 * union_size
"""


def similarity_join_trigram(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """The similarity join on bags of character trigrams."""
    return similarity_join(spark, folder, max_distance, q=3)


EQUAL_BAG_PAIRS_SQL = _entries_cte(2) + """
SELECT x, y, common, x = y AS equal_text FROM pairs
WHERE length(x) = length(y) AND common = length(x) - 1
"""


def equal_bag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Left-right pairs with identical bigram bags."""
    left, right = _sides(spark, folder)
    return sim.equal_bag_pairs(left, right)


NEAREST_RIGHT_ENTRY_SQL = _entries_cte(2) + """
, band AS (
  SELECT x, y, common, union_size, 1 - common / union_size AS distance, common / union_size AS ratio
  FROM dist WHERE common < union_size AND 20 * common >= 17 * union_size
)
SELECT x, y, common, union_size, distance FROM (
  SELECT *, max(ratio) OVER (PARTITION BY x) AS best FROM band
) WHERE ratio = best
"""


def nearest_right_entry(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """For each left entry with near matches, its closest right entries (ties kept)."""
    return sim.nearest_pairs(similarity_join(spark, folder, max_distance))


UNMATCHED_TITLE_SUGGESTIONS_SQL = _entries_cte(2) + """
, ranked AS (
  SELECT *, 1 - common / union_size AS distance, row_number() OVER (PARTITION BY y ORDER BY common / union_size DESC, x) AS rk,
         bool_or(20 * common >= 17 * union_size) OVER (PARTITION BY y) AS matched
  FROM dist
)
SELECT e.entry AS y, coalesce(rk, 1)::INTEGER AS rank, x, distance
FROM (SELECT entry FROM ent WHERE side = 'right') e LEFT JOIN ranked ON y = e.entry
WHERE NOT coalesce(matched, false) AND coalesce(rk, 1) <= 3
"""


def unmatched_title_suggestions(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """For each right title without a near match, the three closest left titles to review."""
    return sim.suggestions_for_unmatched(_side_entries(spark, folder), max_distance)


def similarity_join_approximate(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """Banded-MinHash similarity join: only true pairs, almost all of them."""
    left, right = _sides(spark, folder)
    return sim.approximate_jaccard_join(left, right, 2, max_distance)


def similar_entry_clusters(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """Clusters of near-duplicate titles over all files: ``entry, cluster, size``.

    Links are pairs of different entries within the distance band, equal
    bags included; clusters are their connected components, named by the
    bytewise smallest member.
    """
    pooled = ent.pooled_entries(_lines(spark, folder))
    links = sim.self_jaccard_join(pooled, 2, max_distance, keep_zero=True)
    comps = connected_components(links, "x", "y")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("entry"), F.col("component").alias("cluster"), F.col("size").cast("bigint").alias("size")
    )


# ----------------------------------------------------------------- learning

def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_labels").select("pair_id", "x", "y", "same")


DISTANCE_THRESHOLD_TUNING_SQL = r"""
WITH lab AS (SELECT pair_id, x, y, same FROM pair_labels),
gx AS (SELECT pair_id, substring(x, i, 2) AS gram, count(*) AS n FROM (SELECT pair_id, x, unnest(range(1, length(x))) AS i FROM lab) GROUP BY ALL),
gy AS (SELECT pair_id, substring(y, i, 2) AS gram, count(*) AS n FROM (SELECT pair_id, y, unnest(range(1, length(y))) AS i FROM lab) GROUP BY ALL),
c AS (SELECT gx.pair_id, sum(least(gx.n, gy.n)) AS common FROM gx JOIN gy USING (pair_id, gram) GROUP BY ALL),
d AS (
  SELECT lab.*, (length(x) - 1) + (length(y) - 1) - coalesce(c.common, 0) AS u, coalesce(c.common, 0) AS common
  FROM lab LEFT JOIN c USING (pair_id)
), dd AS (
  SELECT same, CASE WHEN u = 0 THEN CASE WHEN x = y THEN 0.0 ELSE 1.0 END ELSE 1 - common / u END AS distance FROM d
), per AS (
  SELECT distance AS threshold, count(*) FILTER (WHERE same) AS pos, count(*) FILTER (WHERE NOT same) AS neg FROM dd GROUP BY 1
), cum AS (
  SELECT threshold, sum(pos) OVER (ORDER BY threshold) AS tp, sum(neg) OVER (ORDER BY threshold) AS fp FROM per
), tot AS (SELECT count(*) AS pairs, count(*) FILTER (WHERE same) AS positives FROM dd)
SELECT threshold, (2 * tp / (tp + fp + positives))::DOUBLE AS f1, (tp / (tp + fp))::DOUBLE AS precision,
       (tp / positives)::DOUBLE AS recall, pairs::BIGINT AS pairs, positives::BIGINT AS positives
FROM cum, tot ORDER BY f1 DESC, threshold ASC LIMIT 1
"""


def distance_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """The bigram distance cutoff that best separates judged same-work pairs (by F1)."""
    labelled = pair_distance_of(_labelled(spark, folder), ["pair_id"], 2)
    return tune_threshold(labelled)


def match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on judged pairs, then score every candidate pair of left and right titles.

    Candidates are all pairs that share a bigram; each gets the model's
    probability that both titles name the same work.  The overlaps in bigrams and in
    trigrams are counted together, so no pair is taken apart or joined again.
    """
    model = train_match_classifier(_labelled(spark, folder))
    pairs = sim.with_distance(bag_overlaps(ent.side_entries(_lines(spark, folder)), 2, more=[3]))
    # Without a common trigram two titles are at distance 1, or 0 if both are the same two characters.
    none_shared = F.when(F.col("x") == F.col("y"), F.lit(0.0)).otherwise(F.lit(1.0))
    union = qgram_count("x", 3) + qgram_count("y", 3) - F.col("common_3")
    d3 = F.when(F.col("common_3") == 0, none_shared).otherwise(jaccard_distance(F.col("common_3"), union))
    scored = pairs.select("x", "y", F.col("distance").alias("d2"), d3.alias("d3"))
    return score_pairs(model, scored)


def title_family_report(spark: SparkSession, folder: str, max_distance=MAX_DISTANCE) -> DataFrame:
    """Per cluster of near-duplicate titles: its size, members per side and source files.

    ``cluster, size, left_entries, right_entries, files, lines``: members on
    the left and right lists (an entry on both counts on each), the distinct
    files holding a member line, and the number of member lines.
    """
    clusters = similar_entry_clusters(spark, folder, max_distance)
    scanned = ent.scan_entries(_lines(spark, folder))
    members = scanned.join(clusters.select("entry", "cluster", "size"), "entry", "inner")
    return members.groupBy("cluster", "size").agg(
        F.countDistinct(F.when(F.col("side") == "left", F.col("entry"))).alias("left_entries"),
        F.countDistinct(F.when(F.col("side") == "right", F.col("entry"))).alias("right_entries"),
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_title_pairs(spark: SparkSession, lines: DataFrame, root: str, max_distance=MAX_DISTANCE) -> int:
    """Store the similarity join of title lines in the versioned table at ``root``; returns its version."""
    entries = ent.side_entries(lines)
    left, right = (entries.where(F.col("side") == side).select("entry") for side in ("left", "right"))
    return VersionedTable(spark, root).commit(sim.jaccard_join(left, right, 2, max_distance))


def update_title_pairs(spark: SparkSession, old_lines: DataFrame, new_lines: DataFrame, root: str, version: int, max_distance=MAX_DISTANCE) -> DataFrame:
    """Bring stored pairs up to date with a changed left list, and return the pairs that changed.

    ``version`` of the table at ``root`` holds the pairs of ``old_lines``; the right list
    is the same in both.  Only titles new to the left list are matched.  Pairs of titles
    gone from it are dropped, the rest is kept, and the new pairs replace the old ones in
    one commit.  Starting again from the same version gives the same result.  Returns
    ``x, y, change, common, union_size, distance``, ``change`` being ``entered`` or ``left``.
    """
    old, new = (ent.side_entries(lines) for lines in (old_lines, new_lines))
    old_left, new_left = (entries.where(F.col("side") == "left").select("entry") for entries in (old, new))
    right = new.where(F.col("side") == "right").select("entry")
    gone = old_left.join(new_left, "entry", "left_anti").withColumnRenamed("entry", "x")
    table = VersionedTable(spark, root)
    stored = table.read(version)
    ensure_checkpoint_dir(spark)
    entered = sim.jaccard_join(new_left.join(old_left, "entry", "left_anti"), right, 2, max_distance).checkpoint()
    table.commit(stored.join(gone, "x", "left_anti").unionByName(entered))
    left = stored.join(gone, "x", "left_semi").withColumn("change", F.lit("left"))
    return entered.withColumn("change", F.lit("entered")).unionByName(left).select("x", "y", "change", "common", "union_size", "distance")
