"""Document quality rules as a short-circuit cascade.

Every rule looks at the texts that no earlier rule has rejected.  A sample is
run through all rules first, timing each one and counting what it rejects;
the rules then run in the order of rejections per second, so most junk is
gone before the costly rules start.  The order changes the work, never the
verdict: a document is kept if no rule rejects it.

Null and empty texts have no words and are rejected as too short.  Repeated
rows are judged each on its own.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import Words, covered, mix, rolling, text_slices, texts_of

SAMPLE_ROWS = 2000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_NOT_COUNTED = _BLANKS + bytes(range(0x80, 0xC0))
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = b"abcdefghijklmnopqrstuvwxyz"


def _chars(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words lying in windows of ``size`` words found twice or more in it."""
    starts = words.window_starts(size)
    if not len(starts):
        return np.zeros(len(words.counts), np.int64)
    keys = mix(rolling(words.hashes(), size)[starts] + words.owners()[starts].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys)
    equal = np.diff(keys[order]) == 0
    again = np.zeros(len(keys), bool)
    again[order] = np.concatenate([equal, [False]]) | np.concatenate([[False], equal])
    return words.per_text(covered(starts[again], size, len(words.words)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class Rule:
    """A name and a function that says of each text whether it is rejected."""

    name: str
    rejects: Callable[[list[bytes]], np.ndarray]


def _each(test: Callable[[bytes], bool]) -> Callable[[list[bytes]], np.ndarray]:
    return lambda texts: np.fromiter(map(test, texts), bool, len(texts))


def _too_short(text: bytes) -> bool:
    return len(text.split(None, MIN_WORDS)) < MIN_WORDS


def _repetitive(texts: list[bytes]) -> np.ndarray:
    words = Words(texts)
    return 100 * repeated_words(words) > MAX_REPEAT_PERCENT * words.counts


def _symbols(text: bytes) -> bool:
    return _chars(text, _SYMBOLS) > 0.2 * len(text.split())


def _shouting(text: bytes) -> bool:
    upper = _chars(text, _UPPER)
    return upper > 30 and upper > 0.4 * (upper + _chars(text, _LOWER))


def _exclaiming(text: bytes) -> bool:
    return text.count(b"!") > 0.25 * len(text.split())


def _odd_words(text: bytes) -> bool:
    words = len(text.split())
    return words > 0 and not 2 <= (len(text.translate(None, _NOT_COUNTED))) / words <= 20


def _same_lines(text: bytes) -> bool:
    return 2 * repeated_lines(text) > text.count(b"\n") + 1


RULES = (
    Rule("too_short", _each(_too_short)),
    Rule("repetitive", _repetitive),
    Rule("symbols", _each(_symbols)),
    Rule("shouting", _each(_shouting)),
    Rule("exclaiming", _each(_exclaiming)),
    Rule("odd_words", _each(_odd_words)),
    Rule("same_lines", _each(_same_lines)),
)


def first_rejection(texts: list[bytes], rules: Sequence[Rule]) -> np.ndarray:
    """Per text the position of the rule that rejects it first, or -1; later rules see survivors only."""
    verdict, alive = np.full(len(texts), -1), np.arange(len(texts))
    for at, rule in enumerate(rules):
        if not len(alive):
            break
        out = rule.rejects([texts[i] for i in alive])
        verdict[alive[out]] = at
        alive = alive[~out]
    return verdict


def ordered_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, measured on a sample of about ``sample_rows`` documents."""
    rules = list(rules)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for part in text_slices(batches):
            texts = texts_of(part)
            for at, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[at] += rule.rejects(texts).sum()
                seconds[at] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    total = docs.count()
    sample = docs.select(F.col(text).cast("binary").alias("text")).sample(min(1.0, sample_rows / max(total, 1)), seed=1)
    measured = sample.mapInArrow(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    rate = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in measured.collect()}
    return [rules[at] for at in sorted(range(len(rules)), key=lambda at: (-rate.get(at, 0.0), at))]


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` tells too few words or too many in repeated windows;
    ``rejected_by`` names the rule that rejected the document first.
    """
    order = ordered_rules(docs, text, rules)
    names = np.array([rule.name for rule in order] + [None], dtype=object)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = texts_of(part)
            words = Words(texts)
            repeats = repeated_words(words)
            failed = (words.counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words.counts)
            verdict = first_rejection(texts, order)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(words.counts),
                    pa.array([len(t.translate(None, _NOT_COUNTED)) for t in texts], pa.int64()),
                    pa.array([_chars(t, _SYMBOLS) for t in texts], pa.int64()),
                    pa.array([repeated_lines(t) for t in texts], pa.int64()),
                    pa.array(repeats),
                    pa.array(failed),
                    pa.array(~failed & (verdict < 0)),
                    pa.array(names[verdict].tolist(), pa.string()),
                ],
                ["id", *counts, "base_failed", "kept", "rejected_by"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean, rejected_by string"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", doc_id)


def good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    order = ordered_rules(docs, text, rules)
    names = [f"c{i}" for i in range(len(docs.columns))]
    column = names[docs.columns.index(text)]

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            texts = [t.encode() if t else b"" for t in part.column(column).to_pylist()]
            yield part.filter(pa.array(first_rejection(texts, order) < 0))

    rows = docs.toDF(*names)
    return rows.mapInArrow(keep, rows.schema).toDF(*docs.columns)
