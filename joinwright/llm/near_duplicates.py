"""Near-duplicate groups by improved consistent weighted sampling.

1. Document frequencies of all five-word shingles are counted in a hashed
   table of fixed size and turned into weights.
2. Each distinct text draws consistent weighted samples of its TF-IDF shingles
   (Ioffe 2010): two texts draw the same sample with the probability of their
   weighted Jaccard similarity.  Samples are joined into bands.
3. Texts that share a band are candidates.  Up to ``SMALL`` texts in a bucket are
   all compared with each other.  A larger bucket never expands into all its
   pairs: its texts are ordered by their other bands, which puts the most alike
   side by side, and each is compared with the next ``NEXT`` and with the hub, the
   text that meets most others over all bands: an original is closer to its
   edited copies than these are to each other.  Every band has its own order.
4. A candidate pair is a link if the weighted Jaccard similarity of the whole
   texts is ``SIMILARITY`` or more; linked texts form groups.
5. Where a larger bucket still holds several groups, each text outside its largest
   group is compared with all texts of the bucket, block by block, so no link
   within a bucket is missed.

Exact copies are one text from the start, so thousands of copies cost one row.
A text of fewer than five words is one shingle; texts without words (null and
empty ones too) are alike only if they are equal, null counting as empty.  Null
ids come first.  Repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwright.llm import sketches
from joinwright.llm.batches import NO_ID, Words, mix, order_key, rolling, text_slices, texts_of
from joinwright.operators.components import connected_components
from joinwright.session import new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 9
BAND_SAMPLES = 3
SMALL = 16
NEXT = 4
#: Texts and bytes in a block of a large bucket.
BLOCK = 512
BLOCK_BYTES = 1 << 23
TOKENS_AT_ONCE = 4096
FREQUENCY_CELLS = 1 << 20
#: Weight of a shingle in every document; one in up to a hundredth of all documents weighs 1.
LEAST_WEIGHT = 0.9
_LEVELS = 1 << 16


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so lost executors cost no earlier step."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as text position, hash and count, sorted by text and hash."""
    words = Words(texts)
    hashes, owners = words.hashes(), words.owners()
    starts = words.window_starts(SHINGLE)
    owner, shingle = owners[starts], rolling(hashes, SHINGLE)[starts] if len(starts) else np.empty(0, np.uint64)
    few = np.flatnonzero((words.counts < SHINGLE) & (words.counts > 0))
    if len(few):
        whole = [mix(np.bitwise_xor.reduce(mix(hashes[words.starts[i] : words.ends[i]] + np.arange(words.counts[i], dtype=np.uint64)))[None])[0] for i in few]
        owner, shingle = np.concatenate([owner, few]), np.concatenate([shingle, np.array(whole, np.uint64)])
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    heads = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(shingle, prepend=np.uint64(0)) != 0))
    return owner[heads], shingle[heads], np.diff(np.append(heads, len(owner)))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The weight of each cell of hashed shingles, falling with its document frequency."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FREQUENCY_CELLS, np.int64)
        for part in text_slices(batches):
            seen += np.bincount(_cells(_shingles(texts_of(part))[1]), minlength=FREQUENCY_CELLS)
        yield from sketches.emit(seen)

    total = max(texts.count(), 1)
    parts = texts.select("text").mapInArrow(count, sketches.BLOCK_SCHEMA)
    frequency = sketches.merged(parts, (FREQUENCY_CELLS,), np.int64, np.add)
    rarity = np.log(total / np.clip(frequency, 1, total)) / np.log(100)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.clip(rarity, 0, 1)).astype(np.float32)


def _gamma_levels() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, whose distribution function is 1 - (1 + x) exp(-x)."""
    grid = np.concatenate([np.geomspace(1e-5, 0.1, 20000), np.linspace(0.1, 20, 200000)[1:]])
    below = -np.expm1(-grid) - grid * np.exp(-grid)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, below, grid).astype(np.float32)


def band_keys(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Per text one key for each band; texts without shingles keep zeros."""
    keys = np.zeros((texts, BANDS), np.uint64)
    if not len(owner):
        return keys
    gamma = _gamma_levels()
    inverse, log_gamma = 1 / gamma, np.log(gamma)
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    lengths = np.diff(np.append(heads, len(owner)))
    log_weight, low = np.log(weight).astype(np.float32), np.uint64(_LEVELS - 1)
    for sample in range(BANDS * BAND_SAMPLES):
        bits = mix(shingle + np.uint64((sample + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        rate, cost = (bits & low).astype(np.int32), (bits >> np.uint64(16) & low).astype(np.int32)
        shift = (bits >> np.uint64(48)).astype(np.float32) / np.float32(_LEVELS)
        level = np.floor(log_weight * inverse[rate] + shift)
        value = log_gamma[cost] - gamma[rate] * (level - shift + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, heads), lengths))
        chosen = least[np.flatnonzero(np.diff(owner[least], prepend=-1))]
        drawn = mix(shingle[chosen] ^ level[chosen].astype(np.int64).view(np.uint64))
        at = owner[heads]
        keys[at, sample // BAND_SAMPLES] = mix(keys[at, sample // BAND_SAMPLES] * np.uint64(31) + drawn + np.uint64(sample))
    return keys


def weighted_jaccard(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Shared weight over joint weight of the counted shingles of two texts."""
    owner, shingle, count = _shingles([a, b])
    values, at = np.unique(shingle, return_inverse=True)
    counts = np.zeros((2, len(values)))
    counts[owner, at] = count
    each = weights[_cells(values)]
    joint = (counts.max(0) * each).sum()
    return float((counts.min(0) * each).sum() / joint) if joint else 0.0


def _signatures(texts: DataFrame, weights) -> DataFrame:
    """``doc, digest, size, bands`` of every row."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = texts_of(part)
            owner, shingle, count = _shingles(texts)
            keys = band_keys(owner, shingle, weights.value[_cells(shingle)] * count.astype(np.float32), len(texts))
            bands = [k.view(np.int64) if k.any() else [] for k in keys]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("digest"), sizes, pa.array(bands, pa.list_(pa.int64()))], ["doc", "digest", "size", "bands"])

    return texts.mapInArrow(sign, "doc long, digest binary, size long, bands array<long>")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts to compare, a number in proportion to the texts."""
    place = F.pmod(F.col("band") + 1, F.lit(BANDS))
    buckets = texts.select("digest", "bands", F.posexplode("bands").alias("band", "key"))
    buckets = buckets.select("digest", "band", "key", F.element_at("bands", place + 1).alias("next"), F.element_at("bands", F.pmod(place + 1, F.lit(BANDS)) + 1).alias("after"))
    sizes = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = buckets.join(sizes, ["band", "key"])
    met = rows.groupBy("digest").agg(F.sum("n").alias("met"))
    hubs = rows.where(F.col("n") > SMALL).join(met, "digest").groupBy("band", "key").agg(F.max(F.struct("met", "digest"))["digest"].alias("hub"))
    # Above some hundred texts a bucket is ordered in parts, by the next band, which its hub holds together.
    part = F.pmod(F.xxhash64("next"), F.ceil(F.col("n") / 256))
    order = Window.partitionBy("band", "key", part).orderBy("next", "after", "digest")
    rows = rows.join(hubs, ["band", "key"], "left").withColumn("near", F.array(*(F.lead("digest", i).over(order) for i in range(1, SMALL))))
    others = F.when(F.col("n") <= SMALL, F.col("near")).otherwise(F.concat(F.slice("near", 1, NEXT), F.array("hub")))
    pairs = rows.select(F.col("digest").alias("a"), F.explode(others).alias("b")).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, bodies: DataFrame, weights, similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a"):
            left, right = texts_of(part, "text_a"), texts_of(part, "text_b")
            alike = [weighted_jaccard(a, b, weights.value) >= similarity for a, b in zip(left, right)]
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(bodies.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(bodies.select(F.col("digest").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a binary, b binary")


def _unsettled(texts: DataFrame) -> DataFrame:
    """``cell, digest`` for the texts of large buckets that hold several groups.

    The largest group of a bucket and the texts outside it are dealt to blocks.  A cell
    holds two blocks, at least one of them from outside, so each text outside the
    largest group shares a cell with every text of its bucket.
    """
    rows = texts.select("digest", "component", "size", F.posexplode("bands").alias("band", "key"))
    load = F.sum(F.lit(1 / BLOCK) + F.col("size") / BLOCK_BYTES).alias("load")
    groups = rows.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("n"), load)
    buckets = groups.groupBy("band", "key").agg(F.sum("n").alias("n"), F.sum("load").alias("load"), F.max(F.struct("n", "load", "component")).alias("main"))
    buckets = buckets.where((F.col("n") > SMALL) & (F.col("main.n") < F.col("n")))
    outside = F.greatest(F.ceil(F.col("load") - F.col("main.load")), F.lit(1))
    buckets = buckets.select("band", "key", F.col("main.component").alias("main"), outside.alias("outside"), F.ceil("main.load").alias("inside"))
    dealt, settled = F.xxhash64("digest"), F.col("component") == F.col("main")
    block = F.when(settled, F.col("outside") + F.pmod(dealt, "inside")).otherwise(F.pmod(dealt, "outside"))
    last = F.when(settled, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    placed = rows.join(buckets, ["band", "key"]).withColumn("block", block)
    placed = placed.select("digest", "band", "key", "block", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")).where("block <> other")
    return placed.select(F.xxhash64("band", "key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "digest")


def first_linked(texts: list[bytes], weights: np.ndarray, similarity: float) -> np.ndarray:
    """For each text the position of the first one it is linked with, directly or over others."""
    owner, shingle, count = _shingles(texts)
    each = weights[_cells(shingle)].astype(np.float64)
    total = np.bincount(owner, each * count, len(texts))
    # Every further occurrence of a shingle is a token of its own, so shared tokens add up to the lesser count.
    at = np.repeat(np.arange(len(owner)), count)
    turn = (np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint64)
    _, token, holders = np.unique(mix(shingle[at] + turn), return_inverse=True, return_counts=True)
    at, token = at[holders[token] > 1], token[holders[token] > 1]
    order = np.argsort(token, kind="stable")
    at, token = at[order], np.cumsum(np.diff(token[order], prepend=-1) != 0) - 1
    common = np.zeros((len(texts), len(texts)))
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, TOKENS_AT_ONCE):
        now = slice(*np.searchsorted(token, [start, start + TOKENS_AT_ONCE]))
        held, weighted = np.zeros((2, len(texts), int(token[now][-1]) - start + 1))
        held[owner[at[now]], token[now] - start] = 1
        weighted[owner[at[now]], token[now] - start] = each[at[now]]
        common += weighted @ held.T
    joint = total[:, None] + total - common
    alike = (common >= similarity * joint) & (joint > 0)
    np.fill_diagonal(alike, True)
    first = np.arange(len(texts))
    while True:
        nearer = np.where(alike, first, len(texts)).min(1)
        nearer = nearer[nearer]
        if np.array_equal(nearer, first):
            return first
        first = nearer


def _block_links(cells: DataFrame, bodies: DataFrame, weights, similarity: float) -> DataFrame:
    """Pairs ``a, b`` that hold together all linked texts of each cell."""

    def links(digests: list[bytes], texts: list[bytes]) -> pa.RecordBatch:
        first = first_linked(texts, weights.value, similarity)
        found = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array([digests[i] for i in at], pa.binary()) for at in (found, first[found])], ["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digests, texts = None, [], []
        for part in batches:
            for cell, digest, text in zip(*(part.column(c).to_pylist() for c in ("cell", "digest", "text"))):
                if cell != held and texts:
                    yield links(digests, texts)
                    digests, texts = [], []
                held = cell
                digests.append(digest)
                texts.append(text)
        if texts:
            yield links(digests, texts)

    rows = cells.join(bodies, "digest").select("cell", "digest", "text").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInArrow(compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id, digest`` for every row of ``docs``; a group is named by its smallest id."""
    spark = docs.sparkSession
    raw = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(order_key(doc_id).alias("doc"), F.substring(F.unhex(F.sha2(raw, 256)), 1, 16).alias("digest"), raw.cast("binary").alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(texts))
    signed = staged(_signatures(texts, weights), "signatures")
    distinct = staged(signed.groupBy("digest").agg(F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("bands").alias("bands")), "texts")
    pairs = staged(_candidates(distinct), "pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    wanted = distinct.join(members, "digest").select("digest", "doc")
    bodies = staged(texts.join(wanted, ["digest", "doc"], "left_semi").dropDuplicates(["digest"]).select("digest", "text"), "bodies")
    grouped = connected_components(_verified(pairs, bodies, weights, similarity), "a", "b")
    in_groups = lambda groups: distinct.join(groups.withColumnRenamed("vertex", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    cells = staged(_unsettled(in_groups(grouped)), "cells")
    if not cells.isEmpty():
        links = grouped.toDF("a", "b").unionByName(_block_links(cells, bodies, weights, similarity))
        grouped = connected_components(links, "a", "b")
    named = in_groups(grouped).select("digest", "doc", "component")
    names = named.groupBy("component").agg(F.min("doc").alias("group"))
    per_text = staged(named.join(names, "component").select("digest", "group"), "groups")
    back = lambda column: F.when(F.col(column) != F.lit(NO_ID), F.col(column))
    return signed.join(per_text, "digest").select(back("doc").alias(doc_id), back("group").alias("group_id"), "digest")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their group; of repeated rows one stays."""
    grouped = near_duplicate_groups(docs, doc_id, text)
    first = grouped.where(F.col(doc_id).eqNullSafe(F.col("group_id"))).groupBy(order_key(doc_id).alias("doc")).agg(F.min("digest").alias("digest"))
    names = [f"c{i}" for i in range(len(docs.columns))]
    id_name, text_name = names[docs.columns.index(doc_id)], names[docs.columns.index(text)]
    rows = docs.toDF(*names).withColumns({"doc": order_key(id_name), "digest": F.substring(F.unhex(F.sha2(F.coalesce(F.col(text_name), F.lit("")), 256)), 1, 16)})
    kept = rows.join(first, ["doc", "digest"], "left_semi").dropDuplicates(["doc", "digest"])
    return kept.select(*names).toDF(*docs.columns)
