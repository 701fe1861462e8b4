"""A toxicity classifier that does not react to the mere mention of a group.

Texts are seen as sets of hashed runs of five bytes, which catch word stems in
any language.  A logistic regression is fitted on a bounded sample of labelled
texts.  Every sampled text that names a group is copied with the name swapped
for another of its kind, and the fit is penalised for any change of score
between the two, so weight on group names is lost unless labels demand it
everywhere.

Null and empty texts get the score of a text without any known run.  Repeated
rows get equal scores.  Without labels of both kinds every score is the share
of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm import sketches
from joinwright.llm.batches import mix, text_slices, texts_of

#: The largest number of labelled texts that are used for fitting.
TRAIN_ROWS = 20_000
FEATURES = 768
CELLS = 1 << 20
RUN = 5
#: Names within one line stand for groups of one kind and are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
    ("mujeres", "hombres"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen cells and the score of a text without any."""

    cells: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        owner, cell = present_cells(texts, self.cells)
        sums = np.bincount(owner, weights=self.weights[cell], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.base, -30, 30)))


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each run of bytes, and where each text ends; blanks keep runs within one text."""
    gap = b" " * (RUN - 1)
    ends = np.cumsum([len(t) + len(gap) for t in texts], dtype=np.int64)
    raw = np.frombuffer(gap.join([b"", *(t.lower() for t in texts), b""]) + gap, np.uint8)
    plain, total = np.where(raw <= 32, 32, raw).astype(np.uint64), int(ends[-1]) if len(ends) else 0
    value = plain[:total]
    for i in range(1, RUN):
        value = value << np.uint64(8) | plain[i : total + i]
    return (mix(value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32), ends


def present_cells(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and cell; with ``wanted`` (rising) the positions of those cells only."""
    cells, ends = _runs(texts)
    if wanted is None:
        at, names = np.arange(len(cells)), cells
    else:
        place = np.full(CELLS, -1, np.int32)
        place[wanted] = np.arange(len(wanted))
        found = place[cells]
        at = np.flatnonzero(found >= 0)
        names = found[at]
    owner = np.searchsorted(ends, at, side="right")
    pairs = np.unique(owner.astype(np.int64) * CELLS + names)
    return pairs // CELLS, pairs % CELLS


def swapper(terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
    """A function that swaps each group name for the next one of its kind, or gives None if there is none."""
    following = {a: b for kind in terms for a, b in zip(kind, (*kind[1:], kind[0]))}
    pattern = re.compile(r"\b(?:" + "|".join(map(re.escape, following)) + r")\b")

    def swapped(text: bytes) -> bytes | None:
        lower = text.decode().lower()
        new = pattern.sub(lambda m: following[m[0]], lower)
        return None if new == lower else new.encode()

    return swapped


def _fit(x: np.ndarray, y: np.ndarray, change: np.ndarray, l2: float, fairness: float) -> tuple[np.ndarray, float]:
    """Newton steps on log loss, squared weights and squared score changes of swapped texts."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    ridge = np.full(x.shape[1], l2 * len(x))
    ridge[-1] = 1e-6
    fixed = np.diag(ridge)
    if len(change):
        fixed[:-1, :-1] += fairness * len(x) / len(change) * (change.T @ change)
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + fixed @ weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + fixed
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    l2: float = 2e-4,
    fairness: float = 10.0,
) -> ToxicityModel:
    """Fit on all rows of ``labelled`` that have a label; the caller bounds their number."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), F.col(label).cast("int").alias("label"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((3, CELLS), np.int64)
        for part in text_slices(batches):
            label = part.column("label").to_numpy()
            owner, cell = present_cells(texts_of(part))
            for kind in (0, 1):
                seen[kind] += np.bincount(cell[label[owner] == kind], minlength=CELLS)
                seen[2, kind * (CELLS // 2)] += (label == kind).sum()
        yield from sketches.emit(seen)

    seen = sketches.merged(rows.mapInArrow(count, sketches.BLOCK_SCHEMA), (3, CELLS), np.int64, np.add)
    clean, toxic = int(seen[2, 0]), int(seen[2, CELLS // 2])
    if not clean or not toxic:
        share = min(max(toxic / max(clean + toxic, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    a, b = (seen[1] + 0.5) / (toxic + 1), (seen[0] + 0.5) / (clean + 1)
    worth = np.abs(a - b) * np.abs(np.log(a / b))
    cells = np.sort(np.argsort(-worth, kind="stable")[:FEATURES])
    swapped = swapper(terms)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = texts_of(part)
            others = [swapped(t) for t in texts]
            columns = []
            for group in (texts, [o or b"" for o in others]):
                flags = np.zeros((len(texts), len(cells)), np.uint8)
                flags[present_cells(group, cells)] = 1
                columns.append([np.packbits(f).tobytes() for f in flags])
            columns[1] = [c if o else None for c, o in zip(columns[1], others)]
            yield pa.RecordBatch.from_arrays([part.column("label"), *(pa.array(c, pa.binary()) for c in columns)], ["label", "own", "swapped"])

    def bits(values: list[bytes]) -> np.ndarray:
        packed = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -(-len(cells) // 8))
        return np.unpackbits(packed, axis=1)[:, : len(cells)].astype(np.float32)

    table = rows.mapInArrow(featurise, "label int, own binary, swapped binary").toArrow()
    own, other = table["own"].to_pylist(), table["swapped"].to_pylist()
    pairs = [(a, b) for a, b in zip(own, other) if b is not None]
    change = bits([a for a, _ in pairs]) - bits([b for _, b in pairs]) if pairs else np.empty((0, len(cells)))
    weights, base = _fit(bits(own), table["label"].to_numpy().astype(np.float32), change, l2, fairness)
    return ToxicityModel(cells, weights, base)


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAIN_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of their id; ``allowed`` is a condition on the id."""
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & allowed)
    chosen = known.select(doc_id, F.col(label).alias("label")).orderBy(F.xxhash64(doc_id), doc_id, "label").limit(rows)
    return docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("text", "label")


def with_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.scores(texts_of(part)), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", doc_id)
