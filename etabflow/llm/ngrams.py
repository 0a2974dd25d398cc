"""Character n-grams of many texts at once, hashed into a fixed range."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from etabflow.llm.words import WHITE_SPACE

#: Positions handled at once, so that a very long text needs little more memory
#: than its own bytes take.
PIECE = 1 << 19

_SPACES = bytes(32 if chr(b) in WHITE_SPACE else b for b in range(256))


def ngrams(texts: Sequence[str | None], lengths: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of the texts' words in lower case, hashed below 2**bits, and
    the text that each is from, in pieces. An n-gram has ``lengths`` bytes and
    may begin and end with the space beside a word."""
    parts = [(t or "").lower().encode().translate(_SPACES) for t in texts]
    ends = np.cumsum([0] + [len(p) + 1 for p in parts])
    data = np.frombuffer(b" ".join([b"", *parts, b"", b""]), np.uint8)
    del parts
    total = int(ends[-1])
    for start in range(0, total, PIECE):
        stop = min(start + PIECE, total)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.clip(ends, start, stop)))
        for length in lengths:
            count = max(0, min(stop, total + 2 - length) - start)
            code, valid = np.zeros(count, np.uint64), np.ones(count, bool)
            for i in range(length):
                byte = data[start + i : start + i + count]
                code = code * np.uint64(257) + byte
                if 0 < i < length - 1:
                    valid &= byte != 32
            code = (code[valid] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            yield code.astype(np.int32), owner[:count][valid]


def mean_weights(texts: Sequence[str | None], weights: np.ndarray, lengths: Sequence[int], bits: int) -> np.ndarray:
    """The mean weight of each text's n-grams, 0 for a text without any."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for grams, owner in ngrams(texts, lengths, bits):
        sums += np.bincount(owner, weights[grams], minlength=len(texts))
        counts += np.bincount(owner, minlength=len(texts))
    return sums / np.maximum(counts, 1)


def bag(text: str | None, lengths: Sequence[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct n-grams and the share of each."""
    pieces = [np.unique(grams, return_counts=True) for grams, _ in ngrams([text], lengths, bits)]
    grams, place = np.unique(np.concatenate([p[0] for p in pieces]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([p[1] for p in pieces]), minlength=len(grams))
    return grams, (counts / max(1, counts.sum())).astype(np.float32)
