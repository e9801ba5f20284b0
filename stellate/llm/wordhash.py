"""64-bit hashes of words and word runs, computed for many texts at once with numpy.

Words are runs of anything but the ASCII blanks (space, tab, line feed, vertical tab, form feed, carriage return).
A word's hash depends on its bytes alone, so equal words hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed in one go; the temporary arrays of a segment stay in the processor's cache.
SEGMENT = 1 << 17
#: Texts of a column that are copied out of it in one go.
ROWS = 500
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, SEGMENT + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), SEGMENT + 1)
_STEP = _powers(0xD6E8FEB86659FD93, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of one segment."""
    blank = np.concatenate(([True], _BLANK[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    up, down = (_UP, _DOWN) if len(data) <= SEGMENT else (_powers(_BASE, len(data)), None)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    back = down[starts] if down is not None else _powers(pow(_BASE, -1, 2**64), len(data))[starts]
    return starts, ends, mix((total[ends] - total[starts]) * back + (ends - starts).astype(np.uint64))


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of the words of ``text``; segments are cut at blanks."""
    data, parts, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(data):
        end = at + SEGMENT
        if end < len(data):
            back = np.flatnonzero(_BLANK[data[at:end]][::-1][: 1 << 16])
            if len(back):
                end -= int(back[0])
            else:
                rest = np.flatnonzero(_BLANK[data[end:]])
                end = end + int(rest[0]) if len(rest) else len(data)
        starts, ends, hashes = _segment(data[at:end])
        parts.append((starts + at, ends + at, hashes))
        at = end
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; element i starts at word i."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:m].copy()
    for k in range(1, n):
        total += hashes[k : k + m] * _STEP[k]
    return mix(total + np.uint64(n))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    out = np.sort(hashes)
    return out[np.concatenate(([True], out[1:] != out[:-1]))] if len(out) else out


def chunks(texts: list[bytes | None], limit: int = SEGMENT) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Consecutive texts joined by a blank, ``limit`` bytes or one long text at a time.

    Yields (first row, end row, joined bytes, byte offset of each text and of the end).
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > limit:
            yield _joined(texts, first, i)
            first, size = i, 0
        size += n
    if first < len(texts):
        yield _joined(texts, first, len(texts))


def _joined(texts: list[bytes | None], first: int, end: int) -> tuple[int, int, bytes, np.ndarray]:
    part = [t or b"" for t in texts[first:end]]
    return first, end, b" ".join(part), np.cumsum([0, *(len(t) + 1 for t in part)])


def batch_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of an Arrow string column: its row and the hashes of its words (null: none).

    ``lower`` turns A to Z into a to z first and leaves all other letters as they are.
    """
    for at in range(0, len(column), ROWS):
        texts = column.slice(at, ROWS).cast(pa.binary()).to_pylist()
        for first, end, joined, offsets in chunks(texts):
            starts, _, hashes = words_of(joined.lower() if lower else joined)
            cuts = np.searchsorted(starts, offsets)
            for row in range(first, end):
                yield at + row, hashes[cuts[row - first] : cuts[row - first + 1]]


def anchors(runs: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive runs the position of the smallest hash, the leftmost of equals.

    The choice depends on the words of the window alone: two texts that share it share the chosen run.
    """
    if len(runs) < window:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.arange(len(views)) + views.argmin(axis=1)
