"""Remove passages that repeat earlier text, exactly, with a count-min prefilter.

A window is ``size`` successive words of one document.  A word goes if it lies
in a window whose word sequence also starts earlier: in a document of smaller
id, or before it in the same document.

1. Every partition sketches the windows it holds and the sketches are merged.
   A window is counted under its least run of ``size // 2`` words, which equal
   windows share, so a sixth of the positions is counted for windows of 20.
   Counts can only be too high: collisions and longer contexts add to them.
2. A second pass takes the windows estimated to occur twice or more.  All but
   the first of equal windows are settled inside the task; the first ones are
   grouped exactly by a 96-bit hash.  A passage shared by a third of all
   documents therefore sends one row per task and window, not one per document.
3. Texts holding such windows are joined to what was found; all others are
   finished where they are read.

The sketch has a fixed size (``SKETCH_BITS``).  Past some billions of windows
it lets more windows through to the exact grouping and saves less, but never
loses one.

Null texts have no words.  Null ids come first in document order.  Repeated
rows (same id, same text) count as one document, and each gets its result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwright.llm import sketches
from joinwright.llm.batches import SECOND_KEY, Words, covered, keyed_texts, mix, rolling, text_slices, texts_of

WINDOW = 20
SKETCH_BITS = 27
SKETCH_ROWS = 4
_PLACE = np.uint64((1 << 28) - 1)
_FOUND_SCHEMA = "first long, second int, doc long, body long, start int, run int"
_READ_SCHEMA = "doc long, body long, text binary, n_words long, n_removed long, kept_sha256 string"


def _least_run(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each shorter run, and for each window the position of its least one (leftmost on ties)."""
    runs = rolling(hashes, size // 2)
    keys = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)
    span, width = size - size // 2 + 1, 1
    while width < span:
        step = min(width, span - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return runs, (keys & _PLACE).astype(np.int64)


def _cells(runs: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of a run in each row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield (mix(runs ^ np.uint64(0x5851F42D4C957F2D * row & (1 << 64) - 1)) >> np.uint64(64 - bits)).astype(np.int64)


def _bits(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (plane[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0


def _set_bits(plane: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of rising, distinct cells."""
    if len(cells):
        at = cells >> 3
        heads = np.flatnonzero(np.diff(at, prepend=-1))
        plane[at[heads]] |= np.bitwise_or.reduceat((128 >> (cells & 7)).astype(np.uint8), heads)


def _merge_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two sketches of bit planes [row, seen once / seen again, cells], counts ending at two."""
    out = left | right
    out[:, 1] |= left[:, 0] & right[:, 0]
    return out


def repeated_run_sketch(texts: DataFrame, size: int = WINDOW, bits: int = SKETCH_BITS) -> np.ndarray:
    """Per sketch row, a bit for each cell counted twice or more over all texts."""
    shape = (SKETCH_ROWS, 2, (1 << bits) // 8)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.zeros(shape, np.uint8)
        for part in text_slices(batches):
            words = Words(texts_of(part))
            starts = words.window_starts(size)
            if not len(starts):
                continue
            runs, least = _least_run(words.hashes(), size)
            for row, cells in enumerate(_cells(runs[np.unique(least[starts])], bits)):
                cells, seen = np.unique(cells, return_counts=True)
                _set_bits(planes[row, 1], cells[(seen > 1) | _bits(planes[row, 0], cells)])
                _set_bits(planes[row, 0], cells)
        yield from sketches.emit(planes)

    parts = texts.select("text").mapInArrow(build, sketches.BLOCK_SCHEMA)
    return sketches.merged(parts, shape, np.uint8, _merge_counts)[:, 1]


def _estimator(sketch, size: int, bits: int) -> Callable[[Words], tuple[np.ndarray, np.ndarray]]:
    """Word hashes, and the starts of the windows estimated to occur twice or more."""

    def estimate(words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = words.window_starts(size), words.hashes()
        if not len(starts):
            return hashes, starts
        runs, least = _least_run(hashes, size)
        often = np.ones(len(runs), bool)
        for row, cells in enumerate(_cells(runs, bits)):
            often &= _bits(sketch.value[row], cells)
        return hashes, starts[often[least[starts]]]

    return estimate


def _candidates(estimate, size: int):
    """Rows of the exact grouping: first windows by hash; later ones of the same task as settled runs."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 23):
            doc, body = (part.column(c).to_numpy() for c in ("doc", "body"))
            order = np.lexsort((body, doc))
            doc, body = doc[order], body[order]
            texts = texts_of(part)
            words = Words([texts[i] for i in order])
            hashes, starts = estimate(words)
            if not len(starts):
                continue
            first = rolling(hashes, size)[starts]
            second = (rolling(words.hashes(SECOND_KEY), size)[starts] >> np.uint64(33)).astype(np.int32)
            owner = words.owners()[starts]
            place = starts - words.starts[owner]
            by_hash = np.lexsort((starts, second, first))
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(first[by_hash]) != 0) | (np.diff(second[by_hash]) != 0)
            head = by_hash[np.flatnonzero(new)[np.cumsum(new) - 1]]
            same = (doc[owner[by_hash]] == doc[owner[head]]) & (body[owner[by_hash]] == body[owner[head]]) & (place[by_hash] == place[head])
            settled = np.zeros(len(starts), bool)
            settled[by_hash[~same]] = True
            open_ = np.zeros(len(starts), bool)
            open_[by_hash[new]] = True
            later = np.flatnonzero(settled)
            joined = np.diff(starts[later], prepend=-9) != 1
            joined |= np.diff(owner[later], prepend=-9) != 0
            heads = np.flatnonzero(joined)
            runs = np.diff(np.append(heads, len(later)))
            rows, later = np.flatnonzero(open_), later[heads]
            at = np.concatenate([rows, later])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([first[rows].view(np.int64), mix(first[later]).view(np.int64)])),
                    pa.array(np.concatenate([second[rows], np.zeros(len(later), np.int32)]), mask=np.arange(len(at)) >= len(rows)),
                    pa.array(doc[owner[at]]),
                    pa.array(body[owner[at]]),
                    pa.array(place[at].astype(np.int32)),
                    pa.array(np.concatenate([np.ones(len(rows)), runs]).astype(np.int32)),
                ],
                ["first", "second", "doc", "body", "start", "run"],
            )

    return find


def _digest(words: np.ndarray) -> str:
    return hashlib.sha256(b" ".join(words.tolist())).hexdigest()


def _reader(estimate):
    """Finish texts without repeated windows; pass the others on."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = texts_of(part)
            words = Words(texts)
            starts = estimate(words)[1]
            wanted = np.zeros(len(texts), bool)
            wanted[words.owners()[starts]] = True
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    part.column("body"),
                    pa.array([t if w else None for t, w in zip(texts, wanted)], pa.binary()),
                    pa.array(words.counts),
                    pa.array(np.zeros(len(texts), np.int64)),
                    pa.array([None if w else _digest(words.words[a:b]) for w, a, b in zip(wanted, words.starts, words.ends)], pa.string()),
                ],
                ["doc", "body", "text", "n_words", "n_removed", "kept_sha256"],
            )

    return read


def _removed(words: Words, found: pa.Array, size: int) -> np.ndarray:
    """Which words lie in one of the windows listed for each text."""
    lists = found.to_pylist()
    begins = [words.starts[i] + np.arange(x["start"], x["start"] + x["run"]) for i, xs in enumerate(lists) for x in xs or ()]
    return covered(np.concatenate(begins) if begins else np.empty(0, np.int64), size, len(words.words))


def _repeats(texts: DataFrame, estimate, size: int) -> DataFrame:
    """``doc, body, found``: per text the runs of windows that also start earlier."""
    rows = texts.mapInArrow(_candidates(estimate, size), _FOUND_SCHEMA)
    same = Window.partitionBy("first", "second").orderBy("doc", "body", "start")
    later = rows.withColumn("place", F.rank().over(same)).where((F.col("place") > 1) | F.col("second").isNull())
    return later.groupBy("doc", "body").agg(F.collect_list(F.struct("start", "run")).alias("found"))


def _prepared(texts: DataFrame, size: int, bits: int):
    sketch = texts.sparkSession.sparkContext.broadcast(repeated_run_sketch(texts, size, bits))
    return _estimator(sketch, size, bits)


def passage_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW, bits: int = SKETCH_BITS) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of the kept words joined by blanks."""
    texts = keyed_texts(docs, doc_id, text)
    estimate = _prepared(texts, size, bits)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(texts_of(part))
            gone = _removed(words, part.column("found"), size)
            removed = words.per_text(gone)
            known = part.column("kept_sha256").to_pylist()
            kept = [k or _digest(words.words[a:b][~gone[a:b]]) for k, a, b in zip(known, words.starts, words.ends)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("n_words"), pa.array(removed), pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "kept_sha256"])

    read = texts.mapInArrow(_reader(estimate), _READ_SCHEMA)
    joined = read.join(_repeats(texts, estimate, size), ["doc", "body"], "left")
    done = joined.mapInArrow(finish, "doc long, n_words long, n_removed long, kept_sha256 string")
    return done.select(F.when(F.col("doc") != F.lit(-(1 << 63)), F.col("doc")).alias(doc_id), "n_words", "n_removed", "kept_sha256")


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the flagged words; blanks and line breaks around kept words stay."""
    if not gone.any():
        return text
    marks = np.frombuffer(text, np.uint8)
    inside = ~((marks == 32) | ((marks >= 9) & (marks <= 13)))
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    keep, bounds = [], np.append(begins, len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    keep.append(text[: bounds[0]] if not gone[0] else b"")
    for a, b in zip(edges[::2], edges[1::2]):
        keep.append(text[bounds[a] : bounds[b]])
    return b"".join(keep)


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW, bits: int = SKETCH_BITS) -> DataFrame:
    """The same rows and columns, with repeated passages cut out of ``text``.

    Every row stays, also where nothing of its text is left.
    """
    texts = keyed_texts(docs, doc_id, text)
    found = _repeats(texts, _prepared(texts, size, bits), size)
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    rows = docs.toDF(*names)
    raw = F.coalesce(F.col(names[at]), F.lit(""))
    keyed = rows.select(*names, F.struct(F.coalesce(F.col(names[docs.columns.index(doc_id)]).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(raw).alias("body")).alias("key"))
    joined = keyed.join(found.select(F.struct("doc", "body").alias("key"), "found"), "key", "left").select(*names, "found")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, names[at]):
            texts = [t if t is None else t.encode() for t in part.column(names[at]).to_pylist()]
            words = Words([t or b"" for t in texts])
            gone = _removed(words, part.column("found"), size)
            new = [t if t is None else _cut(t, gone[a:b]) for t, a, b in zip(texts, words.starts, words.ends)]
            columns = [pa.array([t if t is None else t.decode() for t in new], pa.string()) if i == at else part.column(n) for i, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, rows.schema).toDF(*docs.columns)
