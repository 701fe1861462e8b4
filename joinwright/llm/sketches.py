"""Fixed-size sketches built per partition and merged across the cluster.

A task emits its sketch in blocks; each block is merged as a stream, so a
merging task holds one copy of its blocks however many partitions there are.
The merged sketch has a size fixed by a parameter and is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 64
BLOCK_SCHEMA = "block int, data binary"


def _packed(block: int, part: np.ndarray) -> pa.RecordBatch:
    data = pa.compress(np.ascontiguousarray(part).tobytes(), codec="zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], ["block", "data"])


def _unpacked(data: bytes, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    size = int(np.prod(shape)) * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True), dtype).reshape(shape)


def emit(sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks of a sketch, cut along its last axis."""
    for block, part in enumerate(np.split(sketch, BLOCKS, axis=-1)):
        if part.any():
            yield _packed(block, part)


def merged(parts: DataFrame, shape: tuple[int, ...], dtype: type, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Merge the blocks emitted by all partitions into one array of ``shape``."""
    block_shape = (*shape[:-1], shape[-1] // BLOCKS)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = _unpacked(data.as_py(), block_shape, dtype)
                held[block] = merge(held[block], part) if block in held else part
        for block, part in held.items():
            yield _packed(block, part)

    whole = np.zeros(shape, dtype)
    width = block_shape[-1]
    for row in parts.repartition("block").mapInArrow(combine, BLOCK_SCHEMA).collect():
        whole[..., row["block"] * width : (row["block"] + 1) * width] = _unpacked(bytes(row["data"]), block_shape, dtype)
    return whole
