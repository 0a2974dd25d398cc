"""Words of many texts at once, as positions in one byte buffer.

Tasks receive texts as Arrow batches whose UTF-8 bytes lie back to back. The
helpers here find and hash all words of a batch with numpy, so no Python runs
per word. A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white-space characters that end a word, for SQL functions.
WHITE_SPACE = " \t\n\x0b\f\r"
#: A word, as a Java and Python pattern.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at once; a single longer text is handled alone.
BLOCK_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it can be divided out again
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about BLOCK_BYTES of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and the offset at which each text starts (one more
    offset ends the last). Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text
    (one more entry holds their total)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    begins, stops = np.ones(len(data), bool), np.ones(len(data), bool)
    begins[1:], stops[:-1] = space[:-1], space[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges], stops[edges - 1] = True, True
    starts = np.flatnonzero(begins & ~space)
    ends = np.flatnonzero(stops & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Prefix sums of byte * base**position give the hash of any stretch of
    bytes by one subtraction; dividing by base**start makes it independent of
    where the word stands.
    """
    out = np.empty(len(starts), np.uint64)
    step = 1 << 16
    for i in range(0, len(starts), step):
        s, e = starts[i : i + step], ends[i : i + step]
        part = data[s[0] : e[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_BASE, len(part)), out=sums[1:])
        inverse = _powers(_BASE_INVERSE, int(s[-1] - s[0]) + 1)
        out[i : i + step] = mix((sums[e - s[0]] - sums[s - s[0]]) * inverse[s - s[0]])
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, width):
        out *= np.uint64(_BASE)
        out += hashes[i : i + count]
    return mix(out)


def windows_inside(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows over all words of a block lie within a single text."""
    total = int(bounds[-1])
    inside = np.ones(max(0, total - width + 1), bool)
    for back in range(1, width):  # windows that start fewer than width words before a text's end
        at = bounds[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside
