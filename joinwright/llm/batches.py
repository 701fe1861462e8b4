"""Documents, words and word windows inside Arrow batches.

A word is a run of bytes other than space and the controls tab to carriage
return.  Texts travel as UTF-8 bytes, whose ``split()`` cuts at exactly those
characters.  Word and window identities are 64-bit hashes: SipHash for a
word, a polynomial over the word hashes for a window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 22
FIRST_KEY = "first-word-key-0"
SECOND_KEY = "second-word-key1"
_MULTIPLIER = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
NO_ID = -(1 << 63)


def order_key(doc_id: str | Column) -> Column:
    """A non-null long that orders documents by id, null ids first.  Ids must be whole numbers."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(column.cast("long"), F.lit(NO_ID))


def keyed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (order key), ``body`` (hash of the text) and ``text`` as bytes, nulls as empty.

    ``doc`` and ``body`` together name a document, so repeated rows are one
    document and two texts under one id are two.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    return docs.select(order_key(doc_id).alias("doc"), F.xxhash64(raw).alias("body"), raw.cast("binary").alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(int(start), int(end - start))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch, nulls as empty."""
    return [t or b"" for t in batch.column(column).to_pylist()]


class Words:
    """All words of a list of texts in one sequence, with the bounds of each text."""

    def __init__(self, texts: list[bytes]):
        lists = [t.split() for t in texts]
        self.counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts
        self.words = np.array([*chain.from_iterable(lists), None], dtype=object)[:-1]

    def hashes(self, key: str = FIRST_KEY) -> np.ndarray:
        return pd.util.hash_array(self.words, hash_key=key, categorize=False) if len(self.words) else np.empty(0, np.uint64)

    def owners(self) -> np.ndarray:
        """For each word the position of its text in the list."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Positions where a window of ``size`` words lies within one text."""
        left = np.repeat(self.ends, self.counts) - np.arange(len(self.words))
        return np.flatnonzero(left >= size)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value of each word over each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.ends] - sums[self.starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` successive values, by doubling."""
    total = len(hashes) - size + 1
    if total <= 0:
        return np.empty(0, np.uint64)
    power, width, done, result = hashes, 1, 0, None
    while True:
        if size & width:
            if result is None:
                result = power
            else:
                factor = np.uint64(pow(_MULTIPLIER, width, 1 << 64))
                both = len(hashes) - done - width + 1
                result = result[:both] * factor + power[done : done + both]
            done += width
        if done == size:
            return mix(result[:total])
        factor = np.uint64(pow(_MULTIPLIER, width, 1 << 64))
        power = power[:-width] * factor + power[width:]
        width *= 2


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` beginning at one of ``starts``."""
    edges = np.zeros(total + size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:total] > 0
