"""SentencePiece encoding and decoding by suffix-array matching.

No piece holds a blank after a letter, so a text's pieces are those of its
words.  The distinct words of a batch are joined into one text whose suffixes
are sorted.  Every piece is looked up by binary search, which gives the range of
its occurrences; all occurrences are edges from their start to their end.  The
edges are sorted by end position and relaxed in that order.

Byte-pair models have no additive score: a piece may follow another only if
merging the characters of both leaves exactly these two.  For every prefix one
last piece meets this rule, and relaxing finds it, so the result is that of
merging.  Characters without a piece become byte pieces.

Null texts count as empty, and empty texts have no pieces.  Repeated rows are
encoded alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import text_slices

BATCH_BYTES = 1 << 19
MAX_CACHED_WORDS = 600_000
_NEVER = np.int64(1) << 40
_END = 0xFF


@dataclass(eq=False)
class PieceModel:
    """A byte-pair model as tables, small enough to broadcast.

    ``texts`` has each piece's bytes with plain blanks.  ``rank`` is the turn in
    which a piece is merged, -1 for single characters; ``left`` and ``right`` are
    the parts it is merged from.  ``pairs`` and ``merged`` map a pair of parts,
    as one rising number, to the rank of the piece they make.
    """

    texts: list[bytes]
    matched: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file; only byte-pair models that leave the text as it is are supported."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not rules.add_dummy_prefix or rules.remove_extra_whitespaces:
            raise ValueError(f"{path} is not a byte-pair model over unchanged text")
        names = [p.piece.replace("▁", " ") for p in proto.pieces]
        normal = {name: i for i, (name, p) in enumerate(zip(names, proto.pieces)) if p.type == 1}
        order = {i: turn for turn, i in enumerate(sorted(normal.values(), key=lambda i: (-proto.pieces[i].score, i)))}
        size = len(names)
        rank, left, right = np.full(size + 1, -1), np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
        matched, pairs = [], {}
        for name, i in normal.items():
            if len(name) > 1:
                parts = list(name)
                while len(parts) > 2:
                    turns = [order.get(normal.get(a + b, -1), size) for a, b in zip(parts, parts[1:])]
                    at = turns.index(min(turns))
                    if turns[at] >= order[i]:
                        break
                    parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if len(parts) > 2 or not all(p in normal for p in parts):
                    continue  # merging never makes this piece
                rank[i], left[i], right[i] = order[i], normal[parts[0]], normal[parts[1]]
            matched.append(i)
            for cut in range(1, len(name)):
                if name[:cut] in normal and name[cut:] in normal:
                    pairs[normal[name[:cut]] * (size + 1) + normal[name[cut:]]] = order[i]
        codes = np.array(sorted(pairs))
        texts = [name.encode() for name in names]
        byte_ids = np.zeros(256, np.int64)
        for i, piece in enumerate(proto.pieces):
            if piece.type == 6:
                value = int(piece.piece[3:5], 16)
                byte_ids[value], texts[i] = i, bytes([value])
        return cls(texts, np.array(matched), rank, left, right, codes, np.array([pairs[c] for c in codes]), byte_ids)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each piece, and 0 for a character without one."""
        return np.array([len(t) for t in self.texts] + [0], np.int32)

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest suffix that begins with each matched piece, to 16 bytes."""
        heads = [self.texts[i][:16] for i in self.matched]
        return np.array(heads, "S16"), np.array([h.ljust(16, b"\xff") for h in heads], "S16")

    @cached_property
    def paired(self) -> np.ndarray:
        """Flags by the low bits of a pair's number, false for most pairs that make no piece."""
        flags = np.zeros(1 << 22, bool)
        flags[self.pairs & (1 << 22) - 1] = True
        return flags

    def follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between two pieces; -1 before a piece is the start.

        The merges inside both pieces are undone, last one first.  The pieces
        at the boundary must never have a merge of their own that comes earlier.
        """
        result = np.ones(len(piece), bool)
        at = np.flatnonzero(before >= 0)
        x, y, limit = before[at], piece[at], np.full(len(at), _NEVER)
        while len(at):
            codes = x.astype(np.int64) * len(self.rank) + y
            bad = self.paired[codes & (1 << 22) - 1]
            maybe = np.flatnonzero(bad)
            place = np.minimum(np.searchsorted(self.pairs, codes[maybe]), len(self.pairs) - 1)
            bad[maybe] = (self.pairs[place] == codes[maybe]) & (2 * self.merged[place] < limit[maybe])
            result[at[bad]] = False
            a, b = self.rank[x], self.rank[y]
            go = ~bad & ((a >= 0) | (b >= 0))
            at, x, y, a, b = at[go], x[go], y[go], a[go], b[go]
            undo_left = a > b
            limit = np.where(undo_left, 2 * a, 2 * b + 1)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return result


def _keys(data: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
    """Eight bytes from each position as one number that sorts like them."""
    value = np.zeros(len(at), np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | data[at + shift + i].astype(np.uint64)
    return value


def _occurrences(model: PieceModel, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a piece begins, as piece and position, from the sorted suffixes."""
    first, second = _keys(data, starts, 0), _keys(data, starts, 8)
    order = np.lexsort((second, first))
    suffixes, first = starts[order], first[order]
    heads = np.empty((len(order), 2), ">u8")
    heads[:, 0], heads[:, 1] = first, second[order]
    heads = heads.view("S16").ravel()
    low, high = np.searchsorted(heads, model.bounds[0]), np.searchsorted(heads, model.bounds[1], side="right")
    found = np.flatnonzero(high > low)
    counts = (high - low)[found]
    piece = np.repeat(model.matched[found].astype(np.int32), counts)
    place = suffixes[np.arange(counts.sum()) + np.repeat(low[found] - np.cumsum(counts) + counts, counts)]
    long_ = np.flatnonzero(model.lengths[piece] > 16)
    if len(long_):
        texts = [model.texts[i] for i in piece[long_]]
        same = [data[p + 16 : p + len(t)].tobytes() == t[16:] for t, p in zip(texts, place[long_])]
        keep = np.ones(len(piece), bool)
        keep[long_[~np.array(same)]] = False
        piece, place = piece[keep], place[keep]
    return piece, place


def encode_words(model: PieceModel, words: list[bytes]) -> list[bytes]:
    """The piece ids of each word, as little-endian 32-bit integers."""
    joined = bytes([_END]).join(words) + bytes([_END]) * 33
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes + 1) - sizes - 1
    used = int(begins[-1] + sizes[-1])
    starts = np.flatnonzero((data[:used] & 0xC0 != 0x80) & (data[:used] != _END)).astype(np.int32)
    piece, start = _occurrences(model, data, starts)
    lengths, unknown = model.lengths, len(model.texts)
    width = 1 + (data[starts] >= 0xC0).astype(np.int32) + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    single = np.zeros(used + 1, bool)
    single[start[model.rank[piece] < 0]] = True
    lost = ~single[starts]
    end = np.concatenate([start + lengths[piece], starts[lost] + width[lost]])
    piece = np.concatenate([piece, np.full(lost.sum(), unknown, np.int32)])
    start = np.concatenate([start, starts[lost]])
    # Edges by how far into their word they end, so that all words relax side by side; long pieces first.
    depth = end - np.repeat(begins, sizes + 1)[end - 1]
    order = np.argsort((depth.astype(np.int64) << 40) + (end.astype(np.int64) << 8) - (end - start))
    piece, start, end, depth = piece[order], start[order], end[order], depth[order]
    last, back = np.full(used + 1, -2), np.zeros(used + 1, np.int64)
    last[begins] = -1
    new_end = np.flatnonzero(np.diff(end, prepend=-1))
    stop = np.append(new_end[1:], len(end))
    levels = np.flatnonzero(np.diff(depth[new_end], prepend=-1))
    for a, b in zip(levels, [*levels[1:], len(new_end)]):
        edge, until = new_end[a:b], stop[a:b]
        while len(edge):
            before = last[start[edge]]
            good = (before != -2) & model.follows(before, piece[edge])
            done = edge[good]
            last[end[done]], back[end[done]] = piece[done], start[done]
            edge, until = edge[~good] + 1, until[~good]
            edge, until = edge[edge < until], until[edge < until]
    # Walk back from the end of every word.
    word, at, steps = np.arange(len(words)), begins + sizes, []
    live = sizes > 0
    word, at = word[live], at[live]
    while len(word):
        steps.append((word, last[at], at))
        at = back[at]
        live = at > begins[word]
        word, at = word[live], at[live]
    if not steps:
        return [b""] * len(words)
    word, ids, at = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((at, word))
    word, ids, at = word[order], ids[order], at[order]
    if (ids == unknown).any():
        spread = np.where(ids == unknown, at - back[at], 1)
        which = np.repeat(np.arange(len(ids)), spread)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(spread) - spread, spread)
        ids = np.where(ids[which] == unknown, model.byte_ids[data[back[at[which]] + inside]], ids[which])
        word = word[which]
    flat = ids.astype("<u4").tobytes()
    bounds = 4 * np.searchsorted(word, np.arange(len(words) + 1))
    return [flat[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


class Encoder:
    """Encodes texts, keeping the pieces of words seen before."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def _words(self, text: str) -> list[str]:
        """Words without the blank before them; further blanks stay in front of their word."""
        parts = text.replace("▁", " ").split(" ")
        if "" not in parts:
            return parts
        words, blanks = [], 0
        for part in parts:
            if part:
                words.append(" " * blanks + part)
                blanks = 0
            else:
                blanks += 1
        return words + [" " * (blanks - 1)] * (blanks > 0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lists = [self._words(t) if t else [] for t in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        words = [*chain.from_iterable(lists)]
        ids = [*map(self.known.get, words)]
        missing = [i for i, x in enumerate(ids) if x is None]
        new = list({words[i] for i in missing})
        raw = [b" " + w.encode() for w in new]
        group = np.cumsum([len(w) + 1 for w in raw]) // BATCH_BYTES
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(heads, [*heads[1:], len(new)]):
            self.known.update(zip(new[a:b], encode_words(self.model, raw[a:b])))
        for i in missing:
            ids[i] = self.known[words[i]]
        ends = np.cumsum([0, *map(len, lists)]).tolist()
        return [np.frombuffer(b"".join(ids[a:b]), "<u4") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _encoder(model: PieceModel) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(model)


def decode(model: PieceModel, ids: Iterable[int]) -> str:
    """The text of a sequence of piece ids."""
    text = b"".join(map(model.texts.__getitem__, ids))
    return text[text[:1] == b" " :].decode(errors="replace")


def encoded(docs: DataFrame, model_file: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` for every row.

    ``restored`` tells whether decoding the ids gives the text back.  By default
    the model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.load(path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        encoder = _encoder(model)
        for part in text_slices(batches):
            texts = [(t or b"").decode() for t in part.column("text").to_pylist()]
            lists = encoder.encode(texts)
            counts = np.array([len(ids) for ids in lists], np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists).astype(np.int32)))
            same = [decode(model, x.tolist()) == t for x, t in zip(lists, texts)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts), ids, pa.array(same)], ["id", "n_pieces", "ids", "restored"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_pieces long, ids array<int>, restored boolean"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", doc_id)


def decoded(rows: DataFrame, model_file: str | None = None, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id, text`` for every row of piece ids; null ids give a null text."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = rows.sparkSession.sparkContext.broadcast(PieceModel.load(path))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x if x is None else decode(shared.value, x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    named = rows.select(F.col(doc_id).alias("id"), F.col(ids).alias("ids"))
    return named.mapInArrow(read, f"id {named.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", doc_id)
