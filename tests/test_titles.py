"""Similarity-join queries: SQL statements of the results, brute force and edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data, rows_of
from joinwright.operators import similarity as sim
from joinwright.operators.skew import chunked_pair_join
from joinwright.plans import titles as T
from joinwright.sources.versioned import VersionedTable

CASES = [
    ("entry_scan", T.ENTRY_SCAN_SQL),
    ("entry_file_routing", T.ENTRY_FILE_ROUTING_SQL),
    ("duplicate_entry_report", T.DUPLICATE_ENTRY_REPORT_SQL),
    ("qgram_profile", T.QGRAM_PROFILE_SQL),
    ("qgram_postings", T.QGRAM_POSTINGS_SQL),
    ("qgram_candidate_pairs", T.QGRAM_CANDIDATE_PAIRS_SQL),
    ("gram_frequency", T.GRAM_FREQUENCY_SQL),
    ("pair_overlap", T.PAIR_OVERLAP_SQL),
    ("pair_jaccard_distance", T.PAIR_JACCARD_DISTANCE_SQL),
    ("similarity_join", T.SIMILARITY_JOIN_SQL),
    ("similarity_join_trigram", T.SIMILARITY_JOIN_TRIGRAM_SQL),
    ("equal_bag_pairs", T.EQUAL_BAG_PAIRS_SQL),
    ("nearest_right_entry", T.NEAREST_RIGHT_ENTRY_SQL),
    ("unmatched_title_suggestions", T.UNMATCHED_TITLE_SUGGESTIONS_SQL),
    ("distance_threshold_tuning", T.DISTANCE_THRESHOLD_TUNING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(T, name)(spark, data(folder)), sql, data(folder), ["entry_lines", "pair_labels"])


def _bag(s, q):
    return Counter(s[i:i + q] for i in range(len(s) - q + 1))


def brute_force(left, right, q, a=17, b=20, keep_zero=False):
    out = set()
    for x in set(left):
        for y in set(right):
            if len(x) < q or len(y) < q:
                continue
            bx, by = _bag(x, q), _bag(y, q)
            common = sum((bx & by).values())
            if common == 0:
                continue
            union = sum(bx.values()) + sum(by.values()) - common
            if a * union <= b * common and (keep_zero or common < union):
                out.add((x, y, common, union))
    return out


def _entries(spark, values):
    return spark.createDataFrame([(v,) for v in values], "entry string")


@pytest.mark.parametrize("q", [1, 2, 3])
def test_exact_join_equals_brute_force(spark, q):
    rng = random.Random(q)
    base = ["".join(rng.choice("abcab_") for _ in range(rng.randint(1, 14))) for _ in range(60)]
    left = base + ["".join(rng.choice("xyz") for _ in range(rng.randint(3, 9))) for _ in range(10)]
    right = [s[:-1] if rng.random() < 0.5 else s + "a" for s in base[:40]] + ["aba", "bab"]
    got = {(r["x"], r["y"], r["common"], r["union_size"]) for r in
           sim.jaccard_join(_entries(spark, left), _entries(spark, right), q, 0.15).collect()}
    assert got == brute_force(left, right, q)
    loose = {(r["x"], r["y"], r["common"], r["union_size"]) for r in
             sim.jaccard_join(_entries(spark, left), _entries(spark, right), q, 0.5, keep_zero=True).collect()}
    assert loose == brute_force(left, right, q, 1, 2, keep_zero=True)


def test_long_entries_equal_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh_") for _ in range(rng.choice([60, 130, 420, 900]))) for _ in range(30)]
    changed = []
    for text in base:
        letters = list(text)
        for _ in range(rng.randint(0, len(text) // 18)):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        changed.append("".join(letters) + "a" * rng.randint(0, len(text) // 20))
    got = {tuple(r)[:4] for r in sim.jaccard_join(_entries(spark, base), _entries(spark, changed)).collect()}
    assert got == brute_force(base, changed, 2) and len(got) > 5


def test_pairs_met_grow_with_the_entries_though_all_grams_are_common(spark, monkeypatch):
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "tu", "vel", "bro", "si", "dun", "fa"]
    names = ["".join(rng.choice(syllables) for _ in range(4)) + "_" + "".join(rng.choice(syllables) for _ in range(5)) for _ in range(4000)]
    met = []
    join = sim.chunked_pair_join

    def counted(*args):
        pairs = join(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(sim, "chunked_pair_join", counted)
    sim.self_jaccard_join(_entries(spark, names)).collect()
    assert met[0] < 60 * len(names)


def test_fixture_pairs_and_band_edges(spark):
    pairs = [
        ("ABCDEFGHIJKLMNOPQR", "ABCDEFGHIJKLMNOPQRSTU"),
        ("aaaaaaaa", "aaaaaaaaa"),
        ("abcdefg", "abcdefgh"),
        ("012345", "0123456"),
        ("abcdefg", "abcdwxyz"),
        ("Helsinki", "Helsinki"),
        ("aba", "bab"),
        ("Helsinki", "helsinki"),
        ("New York City", "New York Citys"),
        ("a\U0001F600b", "a\U0001F600bc"),
    ]
    left = _entries(spark, [x for x, _ in pairs])
    right = _entries(spark, [y for _, y in pairs])
    got = {(r["x"], r["y"]): (r["common"], r["union_size"]) for r in sim.jaccard_join(left, right).collect()}
    assert got[("ABCDEFGHIJKLMNOPQR", "ABCDEFGHIJKLMNOPQRSTU")] == (17, 20)
    assert got[("aaaaaaaa", "aaaaaaaaa")] == (7, 8)
    assert got[("abcdefg", "abcdefgh")] == (6, 7)
    assert got[("New York City", "New York Citys")] == (12, 13)
    assert ("012345", "0123456") not in got
    assert ("Helsinki", "Helsinki") not in got and ("aba", "bab") not in got
    assert ("Helsinki", "helsinki") not in got
    equal = {(r["x"], r["y"]) for r in sim.equal_bag_pairs(left, right).collect()}
    assert ("Helsinki", "Helsinki") in equal and ("aba", "bab") in equal


def test_supplementary_character_is_one_code_point(spark):
    profile = sim.qgram_profile(spark.createDataFrame([("l", "a\U0001F600b")], "side string, entry string"))
    assert sorted(r["gram"] for r in profile.collect()) == ["a\U0001F600", "\U0001F600b"]


@pytest.mark.parametrize("chunk", [1, 3, 16])
def test_chunked_join_equals_plain_join(spark, chunk):
    left = spark.createDataFrame([(k % 4, i) for i, k in enumerate(range(90))], "key int, a int")
    right = spark.createDataFrame([(k % 5, i) for i, k in enumerate(range(70))], "key int, b int")
    plain = sorted(tuple(r) for r in left.join(right, "key").collect())
    chunked = sorted(tuple(r) for r in chunked_pair_join(left, right, "key", chunk).collect())
    assert chunked == plain


def test_small_chunks_keep_every_candidate_and_posting(spark):
    folder = data("sf0.001")
    assert rows_of(T.skewed_candidate_pairs(spark, folder, chunk_size=2)) == rows_of(T.qgram_candidate_pairs(spark, folder))
    postings = T.qgram_postings(spark, folder, chunk_size=3)
    assert postings.where(F.size("postings") > 3).count() == 0
    flat = postings.select("side", "gram", F.explode("postings").alias("p")).select("side", "p.entry", "gram", "p.n")
    assert rows_of(flat) == rows_of(T.qgram_profile(spark, folder))


def test_approximate_join_is_a_large_subset(spark):
    folder = data("sf0.01")
    exact = set(rows_of(T.similarity_join(spark, folder)))
    approx = rows_of(T.similarity_join_approximate(spark, folder))
    assert len(approx) == len(set(approx))
    assert set(approx) <= exact
    assert len(approx) >= 0.95 * len(exact)


def test_clusters_are_connected_components(spark):
    folder = data("sf0.001")
    lines = [r["line"] for r in spark.read.parquet(f"{folder}/entry_lines.parquet").collect()]
    entries = sorted({e for e in (l.strip("".join(chr(c) for c in range(33))) for l in lines) if len(e) >= 2})
    links = brute_force(entries, entries, 2, keep_zero=True)
    parent = {e: e for e in entries}

    def find(e):
        while parent[e] != e:
            parent[e] = parent[parent[e]]
            e = parent[e]
        return e

    for x, y, _, _ in links:
        if x != y:
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
    groups = {}
    for e in entries:
        groups.setdefault(find(e), []).append(e)
    want = set()
    for members in groups.values():
        if len(members) > 1:
            first = min(members, key=lambda s: s.encode("utf-8"))
            want |= {(m, first, len(members)) for m in members}
    got = {tuple(r) for r in T.similar_entry_clusters(spark, folder).collect()}
    assert got == want


def test_family_report_agrees_with_clusters(spark):
    folder = data("sf0.001")
    clusters = T.similar_entry_clusters(spark, folder)
    report = T.title_family_report(spark, folder).collect()
    sizes = {r["cluster"]: r["size"] for r in clusters.select("cluster", "size").distinct().collect()}
    assert {r["cluster"]: r["size"] for r in report} == sizes
    for r in report:
        assert r["left_entries"] + r["right_entries"] >= r["size"]
        assert r["lines"] >= r["size"] and r["files"] >= 1


def test_entry_ids_are_unique_and_stable(spark):
    values = ["ab", "abc", "ab", "a\U0001F600b", "zz"]
    rows = spark.createDataFrame([("left", v) for v in values] + [("right", "ab")], "side string, entry string")
    dense = sim.index_entries(rows)
    ids = {(r["entry"], r["eid"]) for r in dense.collect()}
    assert len({e for e, _ in ids}) == len(ids) == 4
    assert dense.count() == rows.count()
    assert sorted(tuple(r) for r in dense.collect()) == sorted(tuple(r) for r in dense.collect())


def test_matches_beyond_half_the_distance_are_found(spark):
    far = T.match_classifier(spark, data("sf0.01")).where(F.col("same") & (F.col("d2") > 0.5))
    assert not far.isEmpty()


def test_positions_leave_fewer_pairs_to_verify_and_lose_none(spark, monkeypatch):
    seen = []
    verify = sim._verify

    def counted(cand, *rest):
        seen.append(cand.count())
        return verify(cand, *rest)

    monkeypatch.setattr(sim, "_verify", counted)
    found = rows_of(T.similarity_join(spark, data("sf0.01")))
    candidates = sim._candidates

    def without_positions(left, right, *rest):
        # Parities that are equal for all entries rule no pair out.
        return candidates(left.withColumn("px", F.lit(0)), right.withColumn("py", F.lit(0)), *rest)

    monkeypatch.setattr(sim, "_candidates", without_positions)
    assert rows_of(T.similarity_join(spark, data("sf0.01"))) == found
    assert len(found) <= seen[0] < seen[1]


def test_updated_pairs_equal_a_new_join(spark, scratch):
    lines = spark.read.parquet(f"{data('sf0.01')}/entry_lines.parquet")
    old, new = lines.where("file_name <> 's1_extra.txt'"), lines.where("file_name <> 'archive_2019.txt'")
    version = T.store_title_pairs(spark, old, f"{scratch}/pairs")
    changed = T.update_title_pairs(spark, old, new, f"{scratch}/pairs", version)
    table = VersionedTable(spark, f"{scratch}/pairs")
    T.store_title_pairs(spark, new, f"{scratch}/anew")
    want = rows_of(VersionedTable(spark, f"{scratch}/anew").read())
    assert rows_of(table.read()) == want and rows_of(table.read(version)) != want
    assert {r["change"] for r in changed.select("change").distinct().collect()} == {"entered", "left"}
    # A rerun from the same stored pairs changes nothing.
    assert rows_of(T.update_title_pairs(spark, old, new, f"{scratch}/pairs", version)) == rows_of(changed)
    assert table.versions() == [1, 2]
