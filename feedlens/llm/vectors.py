"""Text columns as NumPy arrays: bytes, words and hashes without per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: blank and the ASCII controls from tab to return.
SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
PIECE_BYTES = 1 << 21

_rng = np.random.default_rng(20240229)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
# A random value per byte; capital letters share those of small ones, separators count nothing.
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACES] = 0
_ANY_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes of text, so that working
    arrays stay small; a longer text is a run of its own."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_string())
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array, kind: pa.DataType = pa.large_string()) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes end to end, and where each row begins and the last ends.
    A null counts as an empty text. ``kind`` may be large binary for bytes that are no text."""
    array = pc.fill_null(column.cast(kind), "")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers. Those for a usual piece are kept; longer ones are made anew, so
    that one long text doesn't leave its tables in the worker."""
    if len(_powers[kind]) >= n:
        return _powers[kind][:n]
    steps = np.full(max(n, PIECE_BYTES), _ODD if kind == "up" else _INVERSE)
    steps[0] = 1
    powers = np.cumprod(steps)
    if n <= PIECE_BYTES:
        _powers[kind] = powers
    return powers[:n]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where words begin; a word never spans two rows."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = inside[at]
    return np.flatnonzero(first)


def sequence_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to the next that doesn't depend on the place."""
    sums = np.add.reduceat(values * _power("up", len(values)), starts)
    return mix(sums * _power("down", len(values))[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the exact bytes from each start to the next, or to the end."""
    return sequence_hashes(_ANY_BYTE[data], starts)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z lower-cased, and where each row's words begin and end."""
    starts = word_starts(data, offsets)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    return sequence_hashes(_BYTE[data], starts), rows


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` bytes that start at each place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ANY_BYTE[data] * _power("up", len(data)), out=sums[1:])
    count = max(0, len(data) - n + 1)
    return mix((sums[n:] - sums[:count]) * _power("down", len(data))[:count])
