"""Words of whole Arrow text columns as numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII bytes; ASCII letters
count in lower case. Texts are cut into slices of a few megabytes so that a
task's memory does not depend on how many rows Arrow hands over at once; a
single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
IN_WORD = (_byte >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((_byte >= 48) & (_byte <= 57))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts in `column` stay near `limit` bytes."""
    _, offsets = text_bytes(batch.column(column))
    at, rows = 0, batch.num_rows
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.dtype(np.int64 if wide else np.int32)
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row bounds of all runs of `inside` bytes; no run crosses two rows.

    The words of row i are those numbered bounds[i] up to bounds[i + 1].
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    held = np.concatenate(([False], inside[data], [False]))
    first, last = held[1:-1] & ~held[:-2], held[1:-1] & ~held[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] |= held[1:-1][cuts]
    last[cuts - 1] |= held[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base to the powers 0 .. count - 1, modulo 2**64; the table of a slice's size is kept for the next slice."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES if count <= SLICE_BYTES + 1 else count) + 1, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 2 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
#: Byte values of two independent hashes that tell capitals apart.
EXACT_CODES = (_CODES, mix(np.arange(1001, 1257, dtype=np.uint64)))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES[LOWER]) -> np.ndarray:
    """A 64-bit hash of each span, from one running sum over all bytes.

    `codes` maps a byte to its value in the sum: by default A-Z count as a-z.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column, and the row bounds in them."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = spans(data, offsets)
    return hashes(data, starts, ends), bounds


def windows(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every `size` consecutive words of each row, and the row bounds in them.

    A row of fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(bounds)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(lengths)))
    rows = np.repeat(np.arange(len(counts)), lengths)
    starts = bounds[rows] + np.arange(out[-1]) - out[rows]
    ends = np.minimum(starts + size, bounds[rows + 1])
    result = np.zeros(len(starts), np.uint64)
    for step in range(size):
        at = starts + step
        live = at < ends
        result[live] = mix(result[live] * _BASE + values[at[live]] + np.uint64(step + 1))
    return result, out
