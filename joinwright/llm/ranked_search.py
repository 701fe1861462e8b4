"""Rank all documents for many queries at once, adding up shared terms only once.

A document's score for a query is the sum of what each of the query's terms adds.
Queries share terms, so their common parts are mined first: terms that always occur
together become one sum, then the pair of sums that most queries share is added up
once, again and again.  The result is a graph in which every sum is made of two
others and queries are made of the sums that remain.  For each slice of documents
the sums are filled in that order, every shared one once, and then combined into the
scores of all queries.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are
lower-cased.  A first pass over all documents counts terms, a second one scores, and
each task passes on no more than the best documents per query, so no text is
shuffled.  Queries are taken in blocks of bounded size, one pair of passes each.

Null and empty texts have no terms and match nothing.  Rows with equal query id and
text are one query.  Repeated documents are ranked each on its own; equal scores rank
by document id, nulls first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwright.llm.batches import text_slices, texts_of

BLOCK_QUERIES = 1000
BLOCK_TERMS = 8_000
CELLS = 1 << 22
TOP = 20
#: Parts in which the best documents of the tasks are first merged.
MERGE_PARTS = 64

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class SumGraph:
    """Which sums make up which queries.

    Sum i below ``len(units)`` is what the term ``units[i][0]`` adds, times
    ``units[i][1]``.  Every later sum adds the two that ``parts`` names.  ``queries``
    has the sums of each query.
    """

    units: list[tuple[bytes, int]]
    parts: list[tuple[int, int]]
    queries: list[list[int]]


def shared_sums(queries: list[list[bytes]]) -> SumGraph:
    """Mine the term sets that queries share, most shared first."""
    units: dict[tuple[bytes, int], int] = {}
    sets = [{units.setdefault(unit, len(units)) for unit in Counter(query).items()} for query in queries]
    holders: dict[int, set[int]] = {i: set() for i in range(len(units))}
    for query, nodes in enumerate(sets):
        for node in nodes:
            holders[node].add(query)
    parts: list[tuple[int, int]] = []

    def merge(a: int, b: int) -> None:
        node, both = len(units) + len(parts), holders[a] & holders[b]
        parts.append((a, b))
        holders[node] = both
        for old in (a, b):
            holders[old] -= both
        for query in both:
            sets[query] -= {a, b}
            sets[query].add(node)

    # Terms that occur in exactly the same queries.
    together: dict[frozenset[int], list[int]] = {}
    for node, found in list(holders.items()):
        together.setdefault(frozenset(found), []).append(node)
    for alike in together.values():
        while len(alike) > 1:
            merge(alike.pop(), alike.pop())
            alike.insert(0, len(units) + len(parts) - 1)
    # Then the pairs that most queries share, the disjoint ones of each turn together.
    while True:
        live = [node for node, found in holders.items() if len(found) > 1]
        place = {node: i for i, node in enumerate(live)}
        held = np.zeros((len(live), len(queries)), np.float32)
        for node in live:
            held[place[node], list(holders[node])] = 1
        common = np.triu(held @ held.T, 1)
        best = np.argsort(-common, axis=None, kind="stable")[: len(live)]
        used: set[int] = set()
        for a, b in zip(*np.unravel_index(best, common.shape)):
            if common[a, b] < 2 or 2 * common[a, b] < common.max():
                break
            if a not in used and b not in used:
                used |= {a, b}
                merge(live[a], live[b])
        if not used:
            return SumGraph(list(units), parts, [sorted(nodes) for nodes in sets])


@dataclass
class Statistics:
    """Counts over all documents: those with a term, their terms with repeats, and those with each query term."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        """The whole weight of each query term, larger for rarer ones."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.frequency], np.int64)


def _counted(texts: list[bytes], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and for each query term in a text its number, text and occurrences."""
    lists = [terms(t) for t in texts]
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    ids = np.fromiter((i for words in lists for i in map(known.get, words, repeat(-1))), np.int64, int(lengths.sum()))
    text = np.repeat(np.arange(len(texts)), lengths)
    cells = np.bincount((ids * len(texts) + text)[ids >= 0], minlength=1)
    at = np.flatnonzero(cells)
    return lengths, at // max(len(texts), 1), at % max(len(texts), 1), cells[at]


def _parts(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Slices of documents for which a table of ``width`` numbers each stays small."""
    rows = max(CELLS // max(width, 1), 1)
    for part in text_slices(batches):
        for at in range(0, len(part), rows):
            yield part.slice(at, rows)


def count_terms(docs: DataFrame, names: list[bytes], text: str = "text") -> Statistics:
    """Count over all documents; ``names`` are the terms that queries use."""
    shared = docs.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known) + 2, np.int64)
        for part in _parts(batches, len(known)):
            lengths, term, _, _ = _counted(texts_of(part), known)
            totals[:-2] += np.bincount(term, minlength=len(known))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "n"])

    partial = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "term long, n long")
    totals = np.zeros(len(names) + 2, np.int64)
    # One row per query term of the block, at most.
    for row in partial.groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row.term] = row.n
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


class Scorer:
    """Scores slices of documents for all queries of a block."""

    def __init__(self, graph: SumGraph, statistics: Statistics):
        names = list(dict.fromkeys(name for name, _ in graph.units))
        self.known = {name: i for i, name in enumerate(names)}
        self.graph, self.statistics, self.weights = graph, statistics, statistics.weights()
        self.unit_term = np.array([self.known[name] for name, _ in graph.units], np.int64)
        self.unit_times = np.array([times for _, times in graph.units], np.int64)
        self.width = len(graph.units) + len(graph.parts) + len(graph.queries)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One row of scores per query."""
        lengths, term, text, times = _counted(texts, self.known)
        size = 75 + 25 * lengths[text] * self.statistics.documents // max(self.statistics.length, 1)
        added = np.zeros((len(self.known), len(texts)), np.int64)
        added[term, text] = self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size))
        sums = np.empty((len(self.graph.units) + len(self.graph.parts), len(texts)), np.int64)
        sums[: len(self.graph.units)] = added[self.unit_term] * self.unit_times[:, None]
        for i, (a, b) in enumerate(self.graph.parts, len(self.graph.units)):
            np.add(sums[a], sums[b], out=sums[i])
        return np.array([sums[nodes].sum(axis=0) for nodes in self.graph.queries]).reshape(len(self.graph.queries), len(texts))


def _best(rows: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _ranked_block(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """``query, rank, id, score`` for a block of queries, numbered from 0; ``docs`` has ``id`` and ``text``."""
    graph = shared_sums(queries)
    names = list(dict.fromkeys(name for name, _ in graph.units))
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(graph, count_terms(docs, names)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        best: list[list[tuple]] = [[] for _ in scorer.graph.queries]
        kind = None
        for part in _parts(batches, scorer.width):
            kind = part.schema.field("id").type
            # By id, so that a stable sort by score ranks equal scores by id.
            part = part.take(pc.sort_indices(part.column("id"), null_placement="at_start"))
            ids = part.column("id").to_pylist()
            scores = scorer.scores(texts_of(part))
            for query in np.flatnonzero((scores > [[x[-1][0] - 1 if len(x) == top else 0] for x in best]).any(axis=1)).tolist():
                found = np.flatnonzero(scores[query] > 0)
                first = found[np.argsort(-scores[query, found], kind="stable")[:top]]
                new = [(int(scores[query, i]), ids[i]) for i in first.tolist()]
                best[query] = sorted(best[query] + new, key=lambda x: (-x[0], x[1] is not None, x[1]))[:top]
        if kind is not None:
            flat = [(query, doc, value) for query, found in enumerate(best) for value, doc in found]
            query, doc, value = zip(*flat) if flat else ((), (), ())
            slot = [TaskContext.get().partitionId() % MERGE_PARTS] * len(flat)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, kind), pa.array(value, pa.int64()), pa.array(slot, pa.int32())], ["query", "id", "score", "part"])

    rows = docs.mapInArrow(score, f"query int, id {docs.schema['id'].dataType.simpleString()}, score long, part int")
    return _best(_best(rows, ["query", "part"], top).drop("rank"), ["query"], top).select("query", "rank", "id", "score")


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries and their terms in blocks of bounded size; those without a term match nothing and are left out."""
    block, size = [], 0
    for key, text in queries.toLocalIterator():
        words = terms(bytes(text or b""))
        if not words:
            continue
        if block and (len(block) == BLOCK_QUERIES or size + len(words) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((key, words))
        size += len(words)
    if block:
        yield block


def ranked_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text", top: int = TOP) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``top`` highest-scoring documents of every query.

    Documents that score 0 are left out.  The term counts are taken when this is called.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id), F.col(text).cast("binary")).distinct()
    kind = asked.schema[0].dataType.simpleString()
    ranked = None
    for block in _blocks(asked):
        # One row per query of the block.
        keys = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"query int, key {kind}")
        found = _ranked_block(rows, [words for _, words in block], top).join(F.broadcast(keys), "query")
        found = found.select(F.col("key").alias(query_id), "rank", F.col("id").alias(doc_id), "score")
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return spark.createDataFrame([], f"{query_id} {kind}, rank int, {doc_id} {rows.schema['id'].dataType.simpleString()}, score long")
    return ranked
