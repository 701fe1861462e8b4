"""Align the tokens of two tokenizers over the same bytes.

One tokenizer merges bytes, the other is a SentencePiece model.  Both split a text,
with one blank put before it, into tokens that cover the same bytes.  Where a token
of each ends at the same byte, a group of tokens ends; tokens of one group stand for
the same piece of text.

The tokens' bytes are incidence matrices in compressed sparse rows: one row per
token, one column per byte.  The product of the first with the transposed second,
row by row after Gustavson, gives each pair of overlapping tokens with the bytes they
share.  A group begins where both tokens of a pair are new.  The product of the
matrices of tokens by groups gives all pairs of tokens that share a group.

No token reaches across a blank between two words, so a text is cut there, and the
alignment of each distinct word is kept.  Null and empty texts, and texts that the
tokens do not spell exactly (those with U+2581, which the pieces read as a blank),
have no tokens.  Every row counts as one document, repeated rows too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import text_slices
from joinwright.llm.byte_tokens import ByteTokens
from joinwright.session import new_work_dir

#: A cut before a single blank, or the last of several, that a visible character follows.
_CUT = re.compile(r"(?<! )(?= [^\s\x1c-\x1f])")
KEPT_WORDS = 150_000
PRODUCT_CELLS = 1 << 21
SLICE_BYTES = 1 << 21
ROWS_AT_ONCE = 1000
#: Links whose counts every task holds in memory; the counts of all others are joined.
FREQUENT_LINKS = 1 << 21


@dataclass
class Rows:
    """A sparse matrix in compressed rows: ``columns`` and ``values`` of row i lie in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gustavson's product of two sparse matrices, as row, column and value of its cells in order.

    Each row of the result is the sum of the rows of ``right`` that the row of
    ``left`` selects, weighted by its values.
    """
    row = np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds))
    first, sizes = right.bounds[left.columns], np.diff(right.bounds)[left.columns]
    source = np.repeat(np.arange(len(row)), sizes)
    place = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[source]
    row, column, value = row[source], right.columns[place], left.values[source] * right.values[place]
    ordered = (np.diff(row) > 0) | (np.diff(column) >= 0)
    if not ordered.all():
        order = np.lexsort((column, row))
        row, column, value = row[order], column[order], value[order]
    new = np.flatnonzero(np.r_[True, (np.diff(row) > 0) | (np.diff(column) > 0)][: len(row)])
    return row[new], column[new], np.add.reduceat(value, new) if len(new) else value


def transposed(rows: Rows, columns: int) -> Rows:
    """The matrix with rows and columns swapped."""
    row = np.repeat(np.arange(len(rows.bounds) - 1), np.diff(rows.bounds))
    order = np.argsort(rows.columns, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(rows.columns, minlength=columns))]
    return Rows(bounds, row[order], rows.values[order])


def incidence(ends: np.ndarray) -> Rows:
    """Tokens by bytes, from the byte at which each token ends."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.r_[0, ends], np.arange(total), np.ones(total, np.int32))


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, from their overlaps."""
    total = int(a_ends[-1]) if len(a_ends) else 0
    a, b, _ = product(incidence(a_ends), transposed(incidence(b_ends), total))
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    a_group, b_group = np.zeros(len(a_ends), np.int64), np.zeros(len(b_ends), np.int64)
    a_group[a], b_group[b] = group, group
    return a_group, b_group


class Pair:
    """A byte-level vocabulary and a SentencePiece model whose tokens are aligned."""

    def __init__(self, tokens: ByteTokens, model: bytes):
        self.tokens, self.model = tokens, model

    def __reduce__(self):
        return Pair, (self.tokens, self.model)

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def piece_texts(self) -> list[bytes]:
        """The bytes that each piece stands for."""
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece holds a blank after another character, so texts cannot be cut into words")
        return [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def link(self, a: np.ndarray | Column, b: np.ndarray | Column) -> np.ndarray | Column:
        """One number for a token id of each side."""
        return a * self.pieces.vocab_size() + b


class Words:
    """Alignments of the words seen so far, as flat arrays with the bounds of each word."""

    def __init__(self, pair: Pair):
        self.pair = pair
        self.a_sizes = np.array([*map(len, pair.tokens.texts)])
        self.b_sizes = np.array([*map(len, pair.piece_texts)])
        # The text of a token in a list of groups, first of its side in a group or not.
        self.a_names = np.array([f"{mark}{i}" for mark in ",;" for i in range(len(self.a_sizes))], dtype=object)
        self.b_names = np.array([f"{mark}{i}" for mark in ",|" for i in range(len(self.b_sizes))], dtype=object)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 4), np.int64)
        self.spelt = np.empty(0, bool)
        self.bounds, self.links, self.times = np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word is kept, after aligning those that are new."""
        at = [*map(self.known.get, words)]
        if None in at:
            new = list(dict.fromkeys(w for w, i in zip(words, at) if i is None))
            if len(self.known) + len(new) > KEPT_WORDS and self.known:
                self.clear()
                new = list(dict.fromkeys(words))
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new))))
            self._align(new)
            at = [*map(self.known.__getitem__, words)]
        return np.array(at, np.int64)

    def _align(self, words: list[str]) -> None:
        a_lists = [self.pair.tokens.ids(w) for w in words]
        b_lists = self.pair.pieces.encode([w[1:] for w in words], num_threads=1)
        spelt = np.ones(len(words), bool)
        for i, word in enumerate(words):
            raw = word.encode()
            a, b = b"".join(map(self.pair.tokens.texts.__getitem__, a_lists[i])), b"".join(map(self.pair.piece_texts.__getitem__, b_lists[i]))
            if a != raw or b != raw:
                spelt[i], a_lists[i], b_lists[i] = False, [], []
        a_counts, b_counts = np.array([*map(len, a_lists)]), np.array([*map(len, b_lists)])
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a_lists, b_lists))
        a_group, b_group = groups_of(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        groups = int(a_group[-1]) + 1 if len(a) else 0
        owner = np.repeat(np.arange(len(words)), a_counts)
        group_owner = np.zeros(groups, np.int64)
        group_owner[a_group] = owner
        link_owner, links, times = self._links(a, b, a_group, b_group, groups, group_owner)
        ends = np.cumsum(np.bincount(link_owner, minlength=len(words)))
        totals = np.bincount(link_owner, weights=times, minlength=len(words)).astype(np.int64)
        counts = np.stack([a_counts, b_counts, np.bincount(group_owner, minlength=len(words)), totals], axis=1)
        self.groups += self._texts(a, b, a_group, b_group, a_counts + b_counts)
        self.counts, self.spelt = np.concatenate([self.counts, counts]), np.concatenate([self.spelt, spelt])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])

    def _links(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, link and how often it occurs there, by the product of tokens by groups; a slice of tokens at a time."""
        by_group = transposed(Rows(np.arange(len(b) + 1), b_group, np.ones(len(b), np.int64)), groups)
        cells = np.cumsum(np.diff(by_group.bounds)[a_group]) if len(a) else np.empty(0, np.int64)
        cuts = np.flatnonzero(np.diff(cells // PRODUCT_CELLS, prepend=-1))
        found = []
        for start, end in zip(cuts, [*cuts[1:], len(a)]):
            some = Rows(np.arange(end - start + 1), a_group[start:end], np.ones(end - start, np.int64))
            i, j, value = product(some, by_group)
            found.append(summed(owner[a_group[start + i]], self.pair.link(a[start + i], b[j]), value))
        if not found:
            return (np.empty(0, np.int64),) * 3
        return found[0] if len(found) == 1 else summed(*map(np.concatenate, zip(*found)))

    def _texts(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each word, as text that begins with a separator."""
        names = np.concatenate([self.a_names[a + len(self.a_sizes) * (np.diff(a_group, prepend=-1) > 0)], self.b_names[b + len(self.b_sizes) * (np.diff(b_group, prepend=-1) > 0)]])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        names = names[order].tolist()
        ends = np.cumsum(sizes).tolist()
        return ["".join(names[start:end]) for start, end in zip([0, *ends], ends)]


def summed(owner: np.ndarray, link: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners and links in order, each pair once with the sum of its times."""
    order = np.argsort((owner << 32) | link)
    owner, link, times = owner[order], link[order], times[order]
    new = np.flatnonzero(np.r_[True, (np.diff(owner) > 0) | (np.diff(link) > 0)][: len(owner)])
    return owner[new], link[new], np.add.reduceat(times, new) if len(new) else times


@lru_cache(maxsize=1)
def _words(pair: Pair) -> Words:
    """One store of words for all tasks of a worker."""
    return Words(pair)


def load_pair(rules_file: str | None = None, model_file: str | None = None) -> Pair:
    """The tokenizers to align.

    By default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Pair(ByteTokens.load(rules_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), file.read())


def _aligned_slice(words: Words, texts: list[str]) -> list[pa.Array]:
    """The columns of ``aligned_documents`` for some texts."""
    lists = [_CUT.split(f" {text}") if text else [] for text in texts]
    lists = [x[1:] if x and not x[0] else x for x in lists]
    at = words.places([*chain.from_iterable(lists)])
    ends = np.cumsum([*map(len, lists)])
    doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    spelt = np.bincount(doc[~words.spelt[at]], minlength=len(texts)) == 0
    at, doc = at[spelt[doc]], doc[spelt[doc]]
    counts = [np.bincount(doc, weights=words.counts[at, i], minlength=len(texts)).astype(np.int64) for i in range(4)]
    names, stops = [words.groups[i] for i in at.tolist()], np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
    groups = ["".join(names[a:b])[1:] for a, b in zip(stops, stops[1:])]
    first, sizes = words.bounds[at], np.diff(words.bounds)[at]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
    owner, links, times = summed(np.repeat(doc, sizes), words.links[place], words.times[place])
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (links, times)]
    return [*map(pa.array, counts), pa.array(groups, pa.string()), *lists]


_COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "links": "array<int>", "times": "array<int>"}


def aligned_documents(docs: DataFrame, pair: Pair, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of every document.

    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, ids of
    the second, group by group.  ``links`` has each pair of ids that share a group
    once, as the number that ``Pair.link`` gives, and ``times`` how often it occurs.
    """
    if len(pair.tokens.texts) * len(pair.piece_texts) >= 1 << 31:
        raise ValueError("the two vocabularies have too many pairs of tokens")
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared.value)
        for part in text_slices(batches, limit=SLICE_BYTES):
            texts = [(t or b"").decode() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), *_aligned_slice(words, texts)], ["id", *_COLUMNS])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} {t}' for c, t in _COLUMNS.items())}"
    return rows.mapInArrow(align, schema).withColumnRenamed("id", doc_id)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, documents`` for every pair of ids that some document links."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents"))


def with_best(counts: DataFrame, pair: Pair) -> DataFrame:
    """Link counts with ``best``: no other link of the same first id is in more documents."""
    first = F.floor(F.col("link") / pair.pieces.vocab_size())
    # One row per id of the first vocabulary.
    most = counts.groupBy(first.alias("_first")).agg(F.max("documents").alias("_most"))
    return counts.join(F.broadcast(most), first == F.col("_first")).select("link", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> Column:
    """The condition on ``documents`` that holds for at most ``limit`` of the most frequent links."""
    step = F.floor(F.log2("documents") * 16).cast("int")
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, 1 << 30
    for size in sizes:
        total += size["count"]
        if total > limit:
            break
        least = size["step"]
    return step >= least


def with_link_counts(aligned: DataFrame, pair: Pair, frequent_links: int = FREQUENT_LINKS) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` in place of ``links`` and ``times``.

    ``count_sum`` adds, over the links of a document, the number of documents that
    have the link; ``n_best`` counts the links that are the best of their first id.
    Both need the links of all documents, so the rows are written to the checkpoint
    folder first.  The counts of the most frequent links go to every task, a
    bounded number; documents' other links are joined with theirs.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents", compression="zstd")
    stored = spark.read.parquet(f"{folder}/documents")
    link_counts(stored).write.parquet(f"{folder}/links")
    counts = with_best(spark.read.parquet(f"{folder}/links"), pair)
    often = _frequent(counts, frequent_links)
    table = counts.where(often).toArrow()
    order = np.argsort(table["link"].to_numpy())
    shared = spark.sparkContext.broadcast([table[c].to_numpy()[order] for c in ("link", "documents", "best")])
    keep = [c for c in stored.columns if c not in ("links", "times")]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for part in chain.from_iterable((b.slice(i, ROWS_AT_ONCE) for i in range(0, len(b), ROWS_AT_ONCE)) for b in batches):
            links, times = part.column("links"), part.column("times").flatten().to_numpy()
            ends, link = np.r_[0, np.cumsum(links.value_lengths().to_numpy())], links.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, link), max(len(known) - 1, 0))
            found = known[at] == link if len(known) else np.zeros(len(link), bool)
            sums = []
            for value in (best, documents):
                added = np.zeros(len(link), np.int64)
                added[found] = times[found] * value[at[found]]
                sums.append(np.diff(np.r_[0, np.cumsum(added)][ends]))
            bounds = pa.array(np.r_[0, np.cumsum(~found)][ends].astype(np.int32))
            rare = [pa.ListArray.from_arrays(bounds, pa.array(x[~found])) for x in (link, times)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *map(pa.array, sums), *rare], [*keep, "n_best", "count_sum", "links", "times"])

    schema = ", ".join(f"`{c}` {stored.schema[c].dataType.simpleString()}" for c in keep)
    stored.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, links array<int>, times array<int>").write.parquet(f"{folder}/looked_up")
    rows = spark.read.parquet(f"{folder}/looked_up")
    rare = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_link")).select("_row", "_link.links", "_link.times")
    rare = rare.join(counts.where(~often), F.col("links") == F.col("link")).groupBy("_row").agg(
        F.sum(F.col("times") * F.col("best").cast("int")).alias("_best"), F.sum(F.col("times") * F.col("documents")).alias("_sum")
    )
    total = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return rows.drop("links", "times").join(rare, "_row", "left").withColumns(total).drop("_row", "_best", "_sum")


def alignment_report(docs: DataFrame, pair: Pair, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each document align, with a digest of its groups in place of their list."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned_documents(docs, pair, doc_id, text).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(aligned, pair).select(doc_id, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
