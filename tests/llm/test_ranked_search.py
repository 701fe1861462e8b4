"""Ranked search against a brute-force version, on small texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from joinwright.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _brute_force(docs: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    terms = {i: _terms(text) for i, (_, text) in enumerate(docs)}
    terms = {i: t for i, t in terms.items() if t}
    total, length = len(terms), sum(map(len, terms.values()))
    df = Counter(t for words in terms.values() for t in set(words))
    rows = []
    for item, text in items:
        scored = []
        for i, words in terms.items():
            tf, m = Counter(words), 100 - 25 + (25 * len(words) * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((1000000000 * tf[t]) // (1000 * tf[t] + 12 * m)) for t in _terms(text)
            )
            if score > 0:
                scored.append((-score, docs[i][0]))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def _made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    words = ["The", "of", "Straße", "ÉTÉ", "naïve", "x1", "漢字", "don't", "a_b", "été", *("w%d" % i for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 3, 20, 400])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, "\x00\x7f - !")]
    items = [(i, ", ".join(rng.choices(words, weights, k=12))) for i in range(25)]
    items += [(100, None), (101, "!?"), (102, "unseen term"), (103, "w3 w3 W3"), (104, "the OF the of"), items[0]]
    return docs, items


def test_ranks_match_brute_force(spark):
    docs, items = _made_up(1)
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7)
    found = ranked_search.ranked_documents(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, sorted(set(items), key=str))


def test_blocks_and_text_ids(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 10)
    docs, items = _made_up(2)
    docs = [(f"doc {i:05}", t) for i, t in docs]
    rows = spark.createDataFrame(docs, "name string, text string").repartition(3)
    found = ranked_search.ranked_documents(rows, spark.createDataFrame(items, "item_id long, text string"), "name", top=5)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, sorted(set(items), key=str), 5)


def test_shared_sums_make_up_each_query():
    _, items = _made_up(3)
    queries = [ranked_search.terms((text or "").encode()) for _, text in items]
    graph = ranked_search.shared_sums(queries)
    held = [Counter({name: times}) for name, times in graph.units]
    for a, b in graph.parts:
        assert not held[a] & held[b]
        held.append(held[a] + held[b])
    assert [sum((held[node] for node in nodes), Counter()) for nodes in graph.queries] == [Counter(q) for q in queries]
    # Fewer additions than one by one.
    alone = sum(max(len(set(q)) - 1, 0) for q in queries)
    assert len(graph.parts) + sum(max(len(nodes) - 1, 0) for nodes in graph.queries) < alone


def test_slices_do_not_change_scores(monkeypatch):
    docs, items = _made_up(4)
    texts = [(t or "").encode() for _, t in docs]
    graph = ranked_search.shared_sums([ranked_search.terms((t or "").encode()) for _, t in items if t])
    names = list(dict.fromkeys(name for name, _ in graph.units))
    scorer = ranked_search.Scorer(graph, ranked_search.Statistics(300, 9000, np.arange(len(names))))
    assert np.array_equal(scorer.scores(texts), np.concatenate([scorer.scores([t]) for t in texts], axis=1))


def test_empty_tables(spark):
    docs, items = _made_up(5)
    full = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.ranked_documents(full[0].limit(0), full[1]).count() == 0
    assert ranked_search.ranked_documents(full[0], full[1].limit(0)).count() == 0
