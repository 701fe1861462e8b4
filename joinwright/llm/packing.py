"""Pack tokenised documents into training sequences of near-equal length.

Each task packs the documents it reads, so no text or token is shuffled.
Whole sequences are cut off long documents first.  The rest is dealt to
windows by Karmarkar-Karp multiway differencing: partial partitions with the
largest imbalance are merged, the fullest window of one with the emptiest of
the other.  If a window exceeds the capacity, one more window is used.  A
share of the tokens is cut into small grains beforehand, which lets the windows
come out near-equal and leaves most short documents in one piece.

Null and empty texts are the end token alone.  Repeated rows are packed each
on its own, null ids stay null.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import text_slices
from joinwright.llm.byte_tokens import LONG_RUN, SPLIT_PATTERN, longest_blank_run

CAPACITY = 2048
END_ID = 1
GRAIN = 96
GRAIN_SHARE = 0.15
GROUP_WINDOWS = 128
ROWS_AT_ONCE = 2048


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]):
    """The byte-pair encoding of a rank file and its added tokens, made once per worker."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=dict(added))


@lru_cache(maxsize=2)
def _tokenizer(rules: str):
    """The slower tokenizer of the vocabulary's JSON file, for texts that tiktoken cannot match."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(rules)


def vocabulary_rules(ranks_file: str) -> str:
    """The vocabulary's JSON file beside its ranks, or nothing if there is none."""
    path = os.path.splitext(ranks_file)[0] + ".json"
    if not os.path.exists(path):
        return ""
    with open(path, encoding="utf-8") as file:
        return file.read()


def added_tokens(rules: str) -> tuple[tuple[str, int], ...]:
    """Tokens that stand for a whole string."""
    return tuple((token["content"], token["id"]) for token in json.loads(rules)["added_tokens"]) if rules else ()


def token_ids(text: str, ranks: bytes, added: tuple[tuple[str, int], ...] = (), rules: str = "") -> bytes:
    """The ids of a text as little-endian 32-bit integers."""
    if rules and len(text) > LONG_RUN and longest_blank_run(text) > LONG_RUN:
        return np.array(_tokenizer(rules).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return np.array(_encoding(ranks, added).encode(text, allowed_special="all"), "<u4").tobytes()


def differencing(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal items to ``windows`` by multiway differencing: each item's window, and the window sums."""
    items = len(sizes)
    left, right = np.zeros(2 * items + 1, np.int64), np.zeros(2 * items + 1, np.int64)
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], nodes[0] = size, item + 1
        heap.append((-size, item, sums, nodes))
    heapq.heapify(heap)
    used = items
    for turn in range(items, 2 * items - 1):
        (_, _, a, a_nodes), (_, _, b, b_nodes) = heapq.heappop(heap), heapq.heappop(heap)
        sums, b_nodes = a + b[::-1], b_nodes[::-1]
        nodes = a_nodes + b_nodes
        both = np.flatnonzero((a_nodes > 0) & (b_nodes > 0))
        fresh = np.arange(used + 1, used + 1 + len(both))
        left[fresh], right[fresh], nodes[both] = a_nodes[both], b_nodes[both], fresh
        used += len(both)
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, nodes))
    window = np.zeros(used + 1, np.int64)
    nodes = heap[0][3]
    window[nodes] = np.arange(windows)
    for node in range(used, items, -1):
        window[left[node]] = window[right[node]] = window[node]
    dealt = window[1 : items + 1]
    return dealt, np.bincount(dealt, weights=sizes, minlength=windows).astype(np.int64)


def _grains(start: int, length: int, grain: int) -> Iterator[tuple[int, int]]:
    """Cut a span into near-equal parts of at most ``grain``."""
    parts = -(-length // grain)
    bounds = [start + length * i // parts for i in range(parts + 1)]
    return ((a, b - a) for a, b in zip(bounds, bounds[1:]))


def pack(lengths: np.ndarray, capacity: int = CAPACITY, grain: int = GRAIN) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, window, offset`` that hold every token once."""
    pieces, rest, window = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        whole = length // capacity
        pieces += [(doc, i * capacity, capacity, window + i, 0) for i in range(whole)]
        window += whole
        if length > whole * capacity:
            rest.append((doc, whole * capacity, length - whole * capacity))
    if not rest:
        return pieces
    total = sum(length for _, _, length in rest)
    # The ends of documents that are cut anyway become grains first, then the longest others.
    rest.sort(key=lambda x: (x[1] == 0, -x[2], x[0]))
    items, fine = [], 0
    for doc, start, length in rest:
        if fine < GRAIN_SHARE * total:
            items += [(doc, a, n) for a, n in _grains(start, length, grain)]
            fine += length
        else:
            items.append((doc, start, length))
    sizes = np.array([n for _, _, n in items])
    windows = -(-total // capacity)
    while True:
        dealt, sums = differencing(sizes, windows)
        if sums.max() <= capacity:
            break
        windows += 1
    filled = [0] * windows
    for (doc, start, length), at in zip(items, dealt.tolist()):
        pieces.append((doc, start, length, window + at, filled[at]))
        filled[at] += length
    return pieces


def _id_lists(pieces: list[bytes]) -> pa.Array:
    """The ids of each piece as a list."""
    bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in pieces])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(pieces), "<i4")))


def _digests(pieces: list[bytes]) -> pa.Array:
    return pa.array([zlib.crc32(p) for p in pieces], pa.int64())


def packed_sequences(docs: DataFrame, ranks_file: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_token: str | None = None) -> DataFrame:
    """One row per piece: its token ids, where it lies in its document and in which sequence.

    ``ranks_file`` is a byte-pair vocabulary as ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    A sequence is the ``ids`` of its pieces by ``offset``.  Documents end with
    ``end_token``, one of the vocabulary's added tokens, or with id 1 if none is named.
    """
    return _packed(docs, ranks_file, doc_id, text, capacity, "ids", "array<int>", _id_lists, end_token)


def packed_digests(docs: DataFrame, ranks_file: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``packed_sequences`` with a digest in place of the ids, to compare packings.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit
    integers.
    """
    return _packed(docs, ranks_file, doc_id, text, capacity, "ids_crc32", "long", _digests)


def _packed(docs: DataFrame, ranks_file: str | None, doc_id: str, text: str, capacity: int, content: str, kind: str, made: Callable[[list[bytes]], pa.Array], end_token: str | None = None) -> DataFrame:
    """Pack the documents; the column ``content`` is made from the ids of each piece."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast((file.read(), vocabulary_rules(path)))
    added = added_tokens(ranks.value[1])
    end = np.array([END_ID if end_token is None else dict(added)[end_token]], "<u4").tobytes()
    columns = {"start": "long", "length": "long", content: kind, "doc_tokens": "long", "sequence_id": "long", "offset": "long"}

    def pack_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        ids: list = []
        held: list[bytes] = []
        loose = 0

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal base
            lengths = np.array([len(x) // 4 for x in held])
            pieces = pack(lengths, capacity)
            doc, start, length, window, offset = (np.array(x, np.int64) for x in zip(*pieces))
            keys, first = pa.array(ids, schema_type), base
            base += int(window.max()) + 1
            for at in range(0, len(pieces), ROWS_AT_ONCE):
                now = slice(at, at + ROWS_AT_ONCE)
                values = made([held[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces[now]])
                places = map(pa.array, (lengths[doc[now]], first + window[now], offset[now]))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(doc[now])), pa.array(start[now]), pa.array(length[now]), values, *places], ["id", *columns])

        for part in text_slices(batches):
            schema_type = part.schema.field("id").type
            for key, value in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                ids.append(key)
                held.append(token_ids((value or b"").decode(), ranks.value[0], added, ranks.value[1]) + end)
                loose += len(held[-1]) // 4 % capacity
                if loose >= GROUP_WINDOWS * capacity or len(held) >= 50 * GROUP_WINDOWS:
                    yield from emit()
                    ids, held, loose = [], [], 0
        if held:
            yield from emit()

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} {t}' for c, t in columns.items())}"
    return rows.mapInArrow(pack_tasks, schema).withColumnRenamed("id", doc_id)
