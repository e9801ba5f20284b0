"""Large arrays of counters that tasks fill on their own and Spark adds up block by block."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
SCHEMA = "block int, counts binary"


def packed(counts: np.ndarray) -> bytes:
    """Counters in as few bytes as their largest value needs, compressed: most are 0 or small."""
    return zlib.compress(counts.astype(np.min_scalar_type(int(counts.max()))).tobytes(), 1)


def unpacked(raw: bytes) -> np.ndarray:
    data = zlib.decompress(raw)
    return np.frombuffer(data, f"<u{len(data) // BLOCK}").astype(np.int64)


def blocks(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The blocks that hold any count; the array's length is a multiple of the block size."""
    for k in range(len(counts) // BLOCK):
        part = counts[k * BLOCK : (k + 1) * BLOCK]
        if part.any():
            yield k, packed(part)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, raw in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[k] = total.get(k, 0) + unpacked(raw)
    for k, part in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed(part)])], names=["block", "counts"])


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' blocks ``(block, counts)``: ``size`` counters, however large the input."""
    counts = np.zeros(size, np.int64)
    for k, raw in parts.repartition(16, "block").mapInArrow(_add, SCHEMA).toLocalIterator():
        counts[k * BLOCK : (k + 1) * BLOCK] = unpacked(raw)
    return counts
