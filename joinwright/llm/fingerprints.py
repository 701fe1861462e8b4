"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text is kept modulo two primes.  Any span's hash
then follows from two prefixes, so spans are compared without reading them, and
the longest extension that two positions have in common is found by binary
search.  A fingerprint holds the least hashes among all spans of 16 code points and
among those of 3; two fingerprints agree in about the share of spans their texts
share.  Texts are compared by the longer spans, or by the shorter ones if either text
has under 64 code points and thus few longer spans.

Null texts are empty; the empty text has a fingerprint of its own.  Rows with a
null id come first in document order.  Repeated rows each give a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import NO_ID, keyed_texts, mix, text_slices

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525117)
#: Code points in a span, and in one by which short texts are compared.
SPAN = 16
SHORT_SPAN = 3
#: Code points from which a text is not short.
SHORT_TEXT = 4 * SPAN
SIZE = 64
_DIGITS = 8
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(which: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept and grown as longer texts come."""
    held = _POWERS.get(which)
    if held is None or len(held[0]) < length:
        size, prime = max(1 << 15, 1 << length.bit_length()), PRIMES[which]
        tables = []
        for base in (BASES[which], pow(BASES[which], -1, prime)):
            table = np.ones(1, np.uint64)
            while len(table) < size:
                table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
            tables.append(table)
        held = _POWERS[which] = (tables[0], tables[1])
    return held


class Prefixes:
    """Prefix hashes of a text, by code point."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.sums = []
        for which, prime in enumerate(PRIMES):
            terms = points * _powers(which, self.length)[0][: self.length] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    def spans(self, size: int) -> np.ndarray:
        """The hash of the span of ``size`` code points at every position."""
        parts = []
        for which, prime in enumerate(PRIMES):
            sums, prime = self.sums[which], np.uint64(prime)
            away = (sums[size:] + prime - sums[: len(sums) - size]) % prime
            parts.append(away * _powers(which, self.length + 1)[1][: len(away)] % prime)
        return mix((parts[0] << np.uint64(31)) ^ parts[1])

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of one span; equal spans at any places have equal hashes."""
        return tuple(
            (int(self.sums[which][end]) - int(self.sums[which][start])) * int(_powers(which, self.length + 1)[1][start]) % prime
            for which, prime in enumerate(PRIMES)
        )


def common_extension(a: Prefixes, b: Prefixes, i: int = 0, j: int = 0) -> int:
    """How far the texts agree from ``i`` in one and ``j`` in the other."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _least(prefixes: Prefixes, span: int) -> str:
    """The least hashes of all spans in rising order, eight hexadecimal digits each."""
    values = (prefixes.spans(min(span, prefixes.length)) >> np.uint64(32)).astype(np.uint32)
    least = np.unique(values[values < (4 * SIZE << 32) // max(len(values), 4 * SIZE + 1)])
    if len(least) < SIZE:
        least = np.unique(values)
    return least[:SIZE].astype(">u4").tobytes().hex()


def fingerprint(prefixes: Prefixes) -> str:
    """The least hashes of long spans, a full stop and those of short spans; a short text has no long ones."""
    return f"{_least(prefixes, SPAN) if prefixes.length >= SHORT_TEXT else ''}.{_least(prefixes, SHORT_SPAN)}"


def likeness(a: str, b: str) -> float:
    """The share of common spans that two fingerprints show, from 0 to 1."""
    parts = [x.split(".") for x in (a, b)]
    which = 0 if all(long for long, _ in parts) else 1
    left, right = ({x[which][i : i + _DIGITS] for i in range(0, len(x[which]), _DIGITS)} for x in parts)
    least = sorted(left | right)[:SIZE]
    return sum(v in left and v in right for v in least) / len(least)


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents in sorted runs, each run ending with a lent copy of the row that follows it.

    Runs are id ranges between approximate quantiles, one per shuffle
    partition, so the only rows moved twice are their first ones.  The last
    run borrows the first document.  Columns: ``run, lent, doc, body, text``.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, doc_id, text)
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(texts.approxQuantile("doc", [i / runs for i in range(1, runs)], 0.1 / runs))) if runs > 1 else []
    inf = float("inf")
    bucketizer = Bucketizer(splits=[-inf, *(cuts or [0.0]), inf], inputCol="doc", outputCol="run")
    placed = bucketizer.transform(texts).withColumn("run", F.col("run").cast("int"))
    heads = sorted((r["run"], r["doc"]) for r in placed.groupBy("run").agg(F.min("doc").alias("doc")).collect())
    if not heads:
        return placed.select("run", F.lit(False).alias("lent"), "doc", "body", "text")
    borrowers = [heads[-1][0], *(run for run, _ in heads[:-1])]
    lent = spark.createDataFrame([(doc, run) for (_, doc), run in zip(heads, borrowers)], "doc long, borrower int")
    places = F.array(F.struct("run", F.lit(False).alias("lent")), F.struct(F.col("borrower").alias("run"), F.lit(True).alias("lent")))
    copies = placed.join(F.broadcast(lent), "doc", "left")
    copies = copies.select("doc", "body", "text", F.explode(F.when(F.col("borrower").isNull(), F.slice(places, 1, 1)).otherwise(places)).alias("place"))
    return copies.select("place.run", "place.lent", "doc", "body", "text").repartition("run").sortWithinPartitions("run", "lent", "doc", "body")


def _described(text: str) -> tuple[str, Prefixes, str]:
    prefixes = Prefixes(text)
    return text, prefixes, fingerprint(prefixes)


def _compare(pairs: list[tuple[int, str, str]]) -> Iterator[tuple]:
    """Fingerprints of each text and its edited text, and its likeness to that and to the next text."""
    own = None
    for doc, text, following in pairs:
        if own is None or own[0] != text:
            own = _described(text)
        after = _described(following)
        cut = len(text) // 4
        edited, changed, mark = _described(text[: len(text) - cut] + following[:cut])
        yield doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), own[2], mark, likeness(own[2], mark), likeness(own[2], after[2]), common_extension(own[1], changed)
        own = after


_COMPARED = "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_prefix long"


def edit_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its last quarter replaced.

    The replacement is as many code points from the start of the next
    document by id (the first one after the last).  ``common_prefix`` is how
    far the text and its edited text agree.
    """
    names = [column.split()[0] for column in _COMPARED.split(", ")]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in text_slices(batches):
            pairs = []
            for row in zip(*(part.column(c).to_pylist() for c in ("run", "lent", "doc", "text"))):
                run, lent, doc, value = row[0], row[1], row[2], (row[3] or b"").decode()
                if held is not None and held[0] == run:
                    pairs.append((held[1], held[2], value))
                held = None if lent else (run, doc, value)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*_compare(pairs))], names)

    compared = with_next_text(docs, doc_id, text).mapInArrow(compare, _COMPARED)
    return compared.select(F.when(F.col("doc") != F.lit(NO_ID), F.col("doc")).alias(doc_id), *names[1:])
